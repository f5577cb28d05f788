"""Feed monitoring: hourly volumes by event time, late records, partition health."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.parsing import parse_amount, utc_instant, utc_wall_clock
from .batches import MERGE_EVERY, read_batches, write_batch
from .feed import OK, decode_feed

LATENESS_DAYS = 14
WINDOW = "1 hour"
MONEY_SUM = "decimal(22,2)"


WINDOW_SCHEMA = f"window_start timestamp_ntz, window_end timestamp_ntz, category string, transactions bigint, amount {MONEY_SUM}"


def hourly_summary(rows: DataFrame) -> DataFrame:
    """Transactions and amount per one-hour event-time window and category.

    The wall-clock trans_time is windowed as a UTC instant; window bounds are
    returned as wall-clock times.
    """
    timed = rows.withColumn("event_time", utc_instant("trans_time")).where(F.col("event_time").isNotNull())
    return (timed.groupBy(F.window("event_time", WINDOW).alias("w"), F.col("category"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.coalesce(F.sum(parse_amount("amt")), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("amount"))
            .select(utc_wall_clock("w.start").alias("window_start"), utc_wall_clock("w.end").alias("window_end"),
                    "category", "transactions", "amount"))


def add_up(parts: DataFrame) -> DataFrame:
    """One row per window and category from the sums of several batches."""
    return (parts.groupBy("window_start", "window_end", "category")
            .agg(F.sum("transactions").alias("transactions"), F.sum("amount").cast(MONEY_SUM).alias("amount")))


def _emit(spark: SparkSession, table: str, days: list | None, before=None) -> None:
    """Write the windows of some days (None: all) that end by `before` (None: all), in place of what those days held."""
    windows = add_up(read_batches(spark, f"{table}/sums", WINDOW_SCHEMA)).withColumn("day", F.to_date("window_start"))
    if days is not None:
        windows = windows.where(F.col("day").isin(days))
    if before is not None:
        windows = windows.where(F.col("window_end") <= F.lit(before))
    (windows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{table}/windows"))


def window_stream(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                  lateness_days: int = LATENESS_DAYS, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Write each window once event time has passed its end by the lateness allowance.

    A row that comes still later corrects its window: the sums of all batches are
    kept, and the days that a batch touches are written anew from them.
    `close_windows` writes those still open; read the table with `read_windows`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(hourly_summary(batch), f"{table}/sums", WINDOW_SCHEMA, checkpoint, batch_id, add_up, merge_every)
        sums = read_batches(spark, f"{table}/sums", WINDOW_SCHEMA)
        last = sums.agg(F.max("window_end")).head()[0]
        if last is None:
            return
        closed = last - timedelta(days=lateness_days)
        day = F.to_date("window_start")
        touched = {r[0] for r in hourly_summary(batch).select(day).distinct().collect()}
        done = read_windows(spark, table).agg(F.max("window_end")).head()[0] if batch_id else None
        due = sums.where(F.col("window_end") <= F.lit(closed))
        due = due if done is None else due.where((F.col("window_end") > F.lit(done)) | day.isin(list(touched)))
        _emit(spark, table, [r[0] for r in due.select(day).distinct().collect()], closed)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def close_windows(spark: SparkSession, table: str) -> None:
    """Write all windows, when the feed has ended."""
    _emit(spark, table, None)


def read_windows(spark: SparkSession, table: str) -> DataFrame:
    """The windows written so far."""
    return spark.read.schema(WINDOW_SCHEMA).parquet(f"{table}/windows").drop("day")


LATE_AFTER_SECONDS = 3600


def late_records(records: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Well-formed records that reached the broker long after the transaction."""
    d = decode_feed(records).where(F.col("status") == OK)
    d = d.withColumn("event_time", utc_instant("trans_time"))
    gap = F.unix_micros("timestamp") - F.unix_micros("event_time")
    return (d.where(F.col("event_time").isNotNull() & (gap > late_after_seconds * 1_000_000))
            .select("partition", "offset", "trans_num", "event_time", F.col("timestamp").alias("broker_time"),
                    F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


def late_stream(records: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (late_records(records).writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def partition_stats(records: DataFrame) -> DataFrame:
    """Per topic and partition: counts, malformed records, offsets and broker times."""
    d = decode_feed(records)
    return d.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("status") != OK, 1)).alias("malformed"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
