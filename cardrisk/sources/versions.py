"""Tables and models that are replaced together.

Each run writes into a folder of its own and, once everything is complete, names
that folder in one new row of `<root>/published`.  Readers follow the last row,
so they see the results of one complete run, also while the next one is being
written or after it has failed half-way.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "number long, version string"


def new_version(root: str) -> str:
    """Path of a fresh folder for one run; nobody reads it before `publish`."""
    return f"{root.rstrip('/')}/versions/{uuid.uuid4().hex[:12]}"


def _last(spark: SparkSession, root: str):
    """The last row of the log, or None."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root.rstrip('/')}/published")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return log.orderBy(F.desc("number"), F.desc("version")).head()


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make a complete version the one that `latest_version` finds; the row is committed as one file."""
    last = _last(spark, root)
    row = (last["number"] + 1 if last else 1, version.rpartition("/")[2])
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/published")


def latest_version(spark: SparkSession, root: str) -> str:
    """Folder of the last complete run; FileNotFoundError if none was completed."""
    last = _last(spark, root)
    if last is None:
        raise FileNotFoundError(f"nothing complete has been written to {root}")
    return f"{root.rstrip('/')}/versions/{last['version']}"


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job has written itself."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
