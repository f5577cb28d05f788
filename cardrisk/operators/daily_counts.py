"""Counts of feature values per day, kept beside the history they were counted from.

They add up to the vocabulary of the whole history, so a training run after a new
day counts that day alone.  Days whose values have changed since, for instance by
late transactions, are told by a checksum and counted anew.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .features import value_counts

SCHEMA = "column_name string, value string, count long, day string"
NO_DAY = "none"


def _stored(spark, store: str) -> DataFrame | None:
    try:
        return spark.read.schema(SCHEMA).parquet(store)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _code(column_name: Column, value: Column, times: Column) -> list[Column]:
    """What a value adds to its day: how often it occurs and both halves of its hash as often; nothing if NULL."""
    code = F.xxhash64(column_name, value)
    parts = times, times * F.shiftright(code, 32), times * code.bitwiseAND(F.lit(2**32 - 1))
    return [F.when(value.isNotNull(), p).otherwise(F.lit(0)) for p in parts]


def _checksums(rows: DataFrame, parts: list[Column]) -> dict[str, tuple]:
    """Sums of the `parts` for each day that has any value."""
    sums = rows.groupBy("day").agg(*[F.sum(p).alias(f"part{i}") for i, p in enumerate(parts)]).where("part0 > 0")
    return {NO_DAY if day is None else str(day): tuple(held) for day, *held in sums.collect()}


def refresh_counts(rows: DataFrame, store: str, columns, time_col: str = "trans_time") -> DataFrame:
    """(column_name, value, count) over all `rows`, counting only days that `store` lacks or holds otherwise.

    Rows without a time are a day of their own.  The driver holds one checksum for
    each day.  A new store takes one pass over the rows.
    """
    spark = rows.sparkSession
    dated = rows.withColumn("day", F.col(time_col).cast("date"))  # named as text once days are grouped
    name = F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY)).alias("day")

    def count(some: DataFrame) -> None:
        counts = value_counts(some, columns, by=("day",)).select("column_name", "value", "count", name)
        (counts.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(store))

    stored = _stored(spark, store)
    if stored is None:
        count(dated)
        stored = _stored(spark, store)
    else:
        each = [_code(F.lit(c), F.col(c).cast("string"), F.lit(1)) for c in columns]
        found = _checksums(dated, [reduce(add, parts) for parts in zip(*each)])
        known = _checksums(stored, _code(F.col("column_name"), F.col("value"), F.col("count")))
        changed = sorted(d for d, held in found.items() if known.get(d) != held)
        if changed:
            some = dated.where(name.isin(changed))
            if NO_DAY not in changed:  # lets the scan skip row groups of other days
                some = some.where((F.col(time_col) >= F.lit(changed[0]).cast("date"))
                                  & (F.col(time_col) < F.date_add(F.lit(changed[-1]).cast("date"), 1)))
            count(some)
        if not found:
            return value_counts(rows, columns)
        stored = _stored(spark, store).where(F.col("day").isin(list(found)))
    return stored.groupBy("column_name", "value").agg(F.sum("count").alias("count"))
