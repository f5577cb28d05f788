"""Column layouts of the raw inputs.

All raw fields are nullable text and bind by position: a file's header names
are never used to find a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Customer file, in file order.
CUSTOMER_COLUMNS = (
    "cc_num", "first", "last", "gender", "street", "city", "state", "zip",
    "lat", "long", "job", "dob",
)
# Labelled transaction history, in file order.
LABELLED_COLUMNS = (
    "cc_num", "first", "last", "trans_num", "trans_date", "trans_time", "unix_time",
    "category", "merchant", "amt", "merch_lat", "merch_long", "is_fraud",
)
# Live (unlabelled) transactions, in file order.
LIVE_COLUMNS = (
    "trans_num", "category", "cc_num", "first", "last", "merch_lat", "merch_long",
    "merchant", "amt", "trans_time", "unix_time",
)
# Records of the transaction message feed, as a Kafka source delivers them.
FEED_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Payload of a feed record: a JSON object whose members carry the live fields as text.
PAYLOAD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LIVE_COLUMNS])

# Enriched transaction history written by ingest, in column order.
HISTORY_COLUMNS = (
    "cc_num", "trans_num", "trans_time", "category", "merchant", "amt",
    "merch_lat", "merch_long", "distance", "age", "is_fraud",
)
HISTORY_SCHEMA = ("cc_num string, trans_num string, trans_time timestamp_ntz, category string, merchant string, amt decimal(12,2), "
                  "merch_lat double, merch_long double, distance double, age int, is_fraud int")
# Prediction table written by scoring, in column order.
PREDICTION_COLUMNS = (
    "cc_num", "trans_num", "trans_time", "category", "merchant", "merch_lat",
    "merch_long", "amt", "age", "is_fraud",
)


def text_schema(columns) -> T.StructType:
    """All-text schema for the given column names."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def bind_schema(df: DataFrame, columns) -> DataFrame:
    """Name a table's columns by position; fails if the width differs."""
    columns = list(columns)
    if len(df.columns) != len(columns):
        raise ValueError(f"expected {len(columns)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*columns)
