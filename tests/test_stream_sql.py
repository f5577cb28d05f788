import pytest

from cardrisk.plans import streams as S
from tests.compare import assert_same_rows

CASES = [
    (S.stream_ingest, S.STREAM_INGEST_SQL),
    (S.stream_quarantine, S.STREAM_QUARANTINE_SQL),
    (S.feed_partition_stats, S.FEED_PARTITION_STATS_SQL),
    (S.stream_dedup, S.STREAM_DEDUP_SQL),
    (S.live_upsert, S.LIVE_UPSERT_SQL),
    (S.stream_late_records, S.STREAM_LATE_RECORDS_SQL),
    (S.stream_window_summary, S.STREAM_WINDOW_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)
