"""Relational database tables through Spark's JDBC source.

Connection details (URL, user, password, driver) are always the caller's
parameters.  Reads split the table into ranges of a numeric column so that
each range is one task; rows whose split column is NULL are read by a task of
their own, so none is lost or read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", **options) -> None:
    """Write `df` to `table`; the default mode replaces the table's rows."""
    df.write.mode(mode).options(**options).jdbc(url, table)


def read_jdbc(spark: SparkSession, url: str, table: str, split_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 4,
              **options) -> DataFrame:
    """Read a whole table, in `partitions` parallel ranges of `split_column`.

    Without bounds, they are taken from the table with one small query.
    """
    if split_column is None:
        return spark.read.options(**options).jdbc(url, table)
    if lower is None or upper is None:
        bounds = spark.read.options(**options).jdbc(
            url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b").first()
        lower, upper = bounds["lo"], bounds["hi"]
    if lower is None:
        return spark.read.options(**options).jdbc(url, table)
    predicates = range_predicates(split_column, int(lower), int(upper), partitions)
    return spark.read.options(**options).jdbc(url, table, predicates=predicates)


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses that split [lower, upper] into `partitions` ranges, plus NULLs.

    The first range is open below and the last open above, so values outside
    the bounds (rows added after the bounds were read) are still read once.
    """
    partitions = max(1, partitions)
    step = max(1, -(-(upper - lower + 1) // partitions))
    cuts = [lower + i * step for i in range(1, partitions)]
    clauses = []
    for i in range(partitions):
        lo = None if i == 0 else cuts[i - 1]
        hi = None if i == partitions - 1 else cuts[i]
        parts = ([f"{column} >= {lo}"] if lo is not None else []) + ([f"{column} < {hi}"] if hi is not None else [])
        clauses.append(" AND ".join(parts) if parts else f"{column} IS NOT NULL")
    clauses.append(f"{column} IS NULL")
    return clauses
