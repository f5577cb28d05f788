"""CSV files with a header line, bound to a fixed layout by position.

The header is skipped, never used for names.  Every field is read as text
(no type inference, so '007' stays '007'); quoted fields keep commas, doubled
quotes and line breaks; outer spaces are kept.  NULL and empty text are both
read back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import text_schema

_FORMAT = {"quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, header_names=None) -> None:
    """Write all columns as text with a header row, replacing `path`."""
    out = df.toDF(*header_names) if header_names else df
    (out.write.mode("overwrite").options(**_FORMAT)
     .option("header", True).option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a headered CSV binding `columns` by position, all as nullable text."""
    df = (spark.read.options(**_FORMAT).schema(text_schema(columns))
          .option("header", True).option("enforceSchema", True).option("multiLine", True)
          .option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])
