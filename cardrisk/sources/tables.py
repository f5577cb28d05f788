"""Loading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import CUSTOMER_COLUMNS, LABELLED_COLUMNS, LIVE_COLUMNS, bind_schema

_LAYOUTS = {
    "cardholders": CUSTOMER_COLUMNS,
    "card_txns": LABELLED_COLUMNS,
    "live_txns": LIVE_COLUMNS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`; raw inputs are bound by position.

    Binding is a rename projection, so Catalyst still prunes columns and pushes
    filters into the Parquet scan.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    layout = _LAYOUTS.get(name)
    return bind_schema(df, layout) if layout else df


def cardholders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cardholders")


def card_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_txns")


def live_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "live_txns")


def feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_messages")


def prediction_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prediction_log")
