"""Decoding of feed payloads into the live transaction layout.

A record is well formed when its value is one JSON object.  Decoding is
JVM-side, and the same expressions serve batch and streaming DataFrames.
String members give their decoded text; number members give their literal text
as written.  JSON parsers normalise numbers (12.50 would become 12.5), so all
numbers of a payload are put in quotes before it is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.schemas import FEED_SCHEMA, LIVE_COLUMNS, PAYLOAD_SCHEMA

OK = "ok"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_OR_NUMBER = '"([^"]*+)"|(-?[0-9][0-9.eE+-]*+)'


def _quoted_numbers(value: Column) -> Column:
    """Valid JSON text with every number as a string.

    Escaped backslashes and quotes are hidden behind control characters, which
    valid JSON never holds, so a string ends at the next quote and no search has
    to step through its escapes.
    """
    hidden = F.replace(F.replace(value, F.lit("\\\\"), F.lit("\1")), F.lit('\\"'), F.lit("\2"))
    quoted = F.regexp_replace(hidden, _STRING_OR_NUMBER, '"$1$2"')
    return F.replace(F.replace(quoted, F.lit("\2"), F.lit('\\"')), F.lit("\1"), F.lit("\\\\"))


def decode_feed(records: DataFrame, payload: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Adds `status` (ok, null_value, not_json, not_object) and the payload fields.

    `payload` declares the members to read, all as text; of a repeated member the
    last counts.  A member that is an object or a list gives its JSON text with
    numbers in quotes.
    """
    value = F.col("value")
    out = records.withColumn("value", value.cast("string"))
    # A parser stops after the first value; only one complete value stands both before another member and alone in a list.
    before = F.from_json(F.concat(F.lit('{"v":'), value, F.lit(',"end":1}')), "end string", STRICT)["end"]
    listed = lambda text, kind: F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(kind), STRICT)
    objects = F.when(before.isNotNull(), listed(_quoted_numbers(value), payload))
    # A generated column is read as it is; a filter on a projected one would parse each value again.
    out = out.select("*", F.explode_outer(F.array(objects)).alias("_objects"))
    found = F.get("_objects", F.lit(0))
    status = (F.when(value.isNull(), F.lit("null_value"))
              .when((F.size("_objects") == 1) & found.isNotNull(), F.lit(OK))
              .when(before.isNotNull() & (F.size(listed(value, T.StringType())) == 1), F.lit("not_object"))
              .otherwise(F.lit("not_json")))
    out = out.withColumn("status", status)
    fields = {f.name: F.when(F.col("status") == OK, found[f.name]) for f in payload.fields}
    return out.withColumns(fields).drop("_objects")


INGESTED_COLUMNS = ("partition", "offset") + LIVE_COLUMNS
QUARANTINE_COLUMNS = ("partition", "offset", "timestamp", "value", "reason")


def decoded_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == OK).select(*INGESTED_COLUMNS)


def malformed_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") != OK).select(
        "partition", "offset", "timestamp", "value", F.col("status").alias("reason"))


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed records stored as Parquet files, read as a stream; `path` may be a pattern."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
