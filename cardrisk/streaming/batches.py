"""Tables that grow by one folder for each micro-batch and are merged as they grow.

A batch that is replayed after a failure replaces its own folder.  Every so many
batches the folders before are merged into one, in a new version of the table, so
reading does not slow down with the number of batches.  Merging leaves the current
batch out: it may be a replay whose first attempt is still there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.versions import latest_version, new_version, publish

MERGE_EVERY = 100


def _read(spark: SparkSession, version: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, source string, batch long").parquet(version)


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Rows of all batches, merged or not."""
    return _read(spark, latest_version(spark, table), schema).drop("source", "batch")


def write_batch(rows: DataFrame, table: str, schema: str, checkpoint: str, batch_id: int,
                merge: Callable[[DataFrame], DataFrame], every: int = MERGE_EVERY) -> None:
    """Write a micro-batch, after merging the ones before it with `merge` when it is time."""
    spark = rows.sparkSession
    source = "s" + hashlib.md5(checkpoint.encode()).hexdigest()[:12]  # batch numbers start anew with each checkpoint
    try:
        version = latest_version(spark, table)
    except FileNotFoundError:
        version = new_version(table)
        publish(spark, table, version)
    if batch_id and batch_id % every == 0:
        before = _read(spark, version, schema).where((F.col("source") != source) | (F.col("batch") < batch_id))
        version = new_version(table)
        merge(before.drop("source", "batch")).write.parquet(f"{version}/source=merged/batch=0")
        publish(spark, table, version)
    rows.write.mode("overwrite").parquet(f"{version}/source={source}/batch={batch_id}")
