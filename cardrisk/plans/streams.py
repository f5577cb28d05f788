"""Stream jobs run over a folder's feed table until it is exhausted.

Each function starts the streaming query with an available-now trigger on the
`feed_messages.parquet` table of `data_dir`, waits for it, and returns the
table the stream wrote, so the result is the stream's final output over the
whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import forest as RF
from ..sources import tables
from ..sources.runs import new_run_dir
from ..streaming import dedup, ingest, monitor, scoring
from ..streaming.feed import INGESTED_COLUMNS, QUARANTINE_COLUMNS, read_feed_stream
from .training import train_models

FEED_TABLE = "feed_messages.parquet*"  # one file, or a folder of several


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, f"{data_dir.rstrip('/')}/{FEED_TABLE}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _ingest(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    run = new_run_dir(spark, "feed")
    live, quarantine = f"{run}/live", f"{run}/quarantine"
    _run(ingest.ingest_stream(_feed(spark, data_dir), live, quarantine, f"{run}/checkpoint"))
    return live, quarantine


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    live, _ = _ingest(spark, data_dir)
    return ingest.read_batched_table(spark, live, INGESTED_COLUMNS)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    _, quarantine = _ingest(spark, data_dir)
    return ingest.read_batched_table(spark, quarantine, QUARANTINE_COLUMNS)


def _dedup(spark: SparkSession, data_dir: str) -> str:
    run = new_run_dir(spark, "dedup")
    _run(dedup.dedup_stream(_feed(spark, data_dir), f"{run}/table", f"{run}/checkpoint"))
    dedup.read_deduplicated(spark, f"{run}/table").write.parquet(f"{run}/merged")
    return f"{run}/merged"


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_dedup(spark, data_dir))


def live_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "upsert")
    _run(dedup.upsert_stream(_feed(spark, data_dir), f"{run}/table", f"{run}/checkpoint"))
    return dedup.read_upserted(spark, f"{run}/table")


def stream_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly windows of the de-duplicated feed, those still open at its end included."""
    rows_table = _dedup(spark, data_dir)
    run = new_run_dir(spark, "windows")
    rows = spark.readStream.schema(spark.read.parquet(rows_table).schema).parquet(rows_table)
    _run(monitor.window_stream(rows, f"{run}/table", f"{run}/checkpoint"))
    monitor.close_windows(spark, f"{run}/table")
    return monitor.read_windows(spark, f"{run}/table")


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "late")
    _run(monitor.late_stream(_feed(spark, data_dir), f"{run}/table", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table")


def _score(spark: SparkSession, data_dir: str) -> str:
    _, model_dir = train_models(spark, data_dir)
    encoding, forest = RF.load_models(model_dir)
    run = new_run_dir(spark, "stream-score")
    _run(scoring.score_stream(_feed(spark, data_dir), tables.cardholders(spark, data_dir), encoding, forest,
                              f"{run}/table", f"{run}/checkpoint"))
    return f"{run}/table"


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.read_predictions(spark, _score(spark, data_dir))


def stream_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = _score(spark, data_dir)
    run = new_run_dir(spark, "stream-summary")
    source = spark.readStream.schema(spark.read.parquet(predictions).schema).parquet(predictions)
    _run(scoring.summary_stream(source, f"{run}/table", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table")


def feed_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.partition_stats(tables.feed_messages(spark, data_dir))


_KIND = "(CASE WHEN json_valid(value) THEN json_type(value) END)"
_NUMBER = r"-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?"


def _member(name: str) -> str:
    return (f"CASE WHEN json_type(value, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN regexp_extract(value, '\"{name}\"\\s*:\\s*({_NUMBER})', 1) "
            f"ELSE json_extract_string(value, '$.{name}') END")


_LIVE = ("trans_num", "category", "cc_num", "first", "last", "merch_lat", "merch_long", "merchant", "amt",
         "trans_time", "unix_time")
_DECODED = ("decoded AS (SELECT partition, \"offset\", timestamp, "
            + ", ".join(f"{_member(c)} AS {c}" for c in _LIVE)
            + f" FROM (SELECT * FROM feed_messages WHERE value IS NOT NULL AND json_valid(value)) v"
            + f" WHERE {_KIND} = 'OBJECT')")
_FIELDS = ", ".join(_LIVE)

STREAM_INGEST_SQL = f"WITH {_DECODED} SELECT partition, \"offset\", {_FIELDS} FROM decoded"

STREAM_QUARANTINE_SQL = f"""
SELECT partition, "offset", timestamp, value,
       CASE WHEN value IS NULL THEN 'null_value' WHEN NOT json_valid(value) THEN 'not_json'
            ELSE 'not_object' END AS reason
FROM feed_messages
WHERE value IS NULL OR NOT json_valid(value) OR {_KIND} <> 'OBJECT'"""

FEED_PARTITION_STATS_SQL = f"""
SELECT topic, partition, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL OR NOT json_valid(value) OR {_KIND} <> 'OBJECT') AS malformed,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM feed_messages GROUP BY topic, partition"""

STREAM_DEDUP_SQL = f"""
WITH {_DECODED}
SELECT {_FIELDS} FROM (
  SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY timestamp, partition, "offset") AS n
  FROM decoded WHERE trans_num IS NOT NULL) WHERE n = 1"""

LIVE_UPSERT_SQL = f"""
WITH {_DECODED}
SELECT trans_num, partition, "offset", {', '.join(c for c in _LIVE if c != 'trans_num')} FROM (
  SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS n
  FROM decoded WHERE trans_num IS NOT NULL) WHERE n = 1"""

_EVENT = ("(CASE WHEN regexp_full_match(trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') "
          "THEN try_strptime(replace(trans_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)")

STREAM_LATE_RECORDS_SQL = f"""
WITH {_DECODED},
timed AS (SELECT partition, "offset", trans_num, CAST({_EVENT} AS TIMESTAMPTZ) AS event_time,
                 timestamp AS broker_time FROM decoded)
SELECT partition, "offset", trans_num, event_time, broker_time,
       CAST(floor((epoch_us(broker_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM timed
WHERE event_time IS NOT NULL AND epoch_us(broker_time) - epoch_us(event_time) > 3600000000"""

STREAM_WINDOW_SUMMARY_SQL = f"""
WITH {_DECODED},
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY timestamp, partition, "offset") AS n
    FROM decoded WHERE trans_num IS NOT NULL) WHERE n = 1),
timed AS (SELECT category, {_EVENT} AS event_time,
                 CASE WHEN regexp_full_match(trim(amt), '-?[0-9]+[.][0-9]{{1,2}}')
                      THEN CAST(trim(amt) AS DECIMAL(12,2)) END AS amt
          FROM firsts)
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       category, count(*) AS transactions, CAST(coalesce(sum(amt), 0) AS DECIMAL(22,2)) AS amount
FROM timed WHERE event_time IS NOT NULL GROUP BY 1, 2, 3"""
