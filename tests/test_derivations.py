import pytest

from cardrisk.plans import derivations as D
from tests.compare import assert_same_rows

CASES = [
    (D.event_time, D.EVENT_TIME_SQL),
    (D.customer_age, D.CUSTOMER_AGE_SQL),
    (D.timestamp_format, D.TIMESTAMP_FORMAT_SQL),
    (D.geo_distance, D.GEO_DISTANCE_SQL),
    (D.sql_distance, D.GEO_DISTANCE_SQL),
    (D.live_normalize, D.LIVE_NORMALIZE_SQL),
    (D.live_enrich, D.LIVE_ENRICH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)
