"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardrisk.sources.runs import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once as Parquet under the session's checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and their
    plans know how large the table is.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
