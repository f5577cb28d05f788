"""Round trips through the file connectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import tables
from ..sources.csv import read_csv, write_csv
from ..sources.runs import new_run_dir
from ..sources.schemas import CUSTOMER_COLUMNS, LIVE_COLUMNS


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardholders written as CSV under other header names, read back by position."""
    path = new_run_dir(spark, "csv") + "/cardholders"
    headers = [f"field_{i}" for i in range(len(CUSTOMER_COLUMNS))]
    write_csv(tables.cardholders(spark, data_dir), path, headers)
    return read_csv(spark, path, CUSTOMER_COLUMNS)


def schema_bind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live transactions written as CSV with headers col_a..col_k, bound to the live layout."""
    path = new_run_dir(spark, "csv") + "/live"
    headers = [f"col_{chr(ord('a') + i)}" for i in range(len(LIVE_COLUMNS))]
    write_csv(tables.live_txns(spark, data_dir), path, headers)
    return read_csv(spark, path, LIVE_COLUMNS)


CSV_SCAN_SQL = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in CUSTOMER_COLUMNS) + " FROM cardholders"
SCHEMA_BIND_SQL = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in LIVE_COLUMNS) + " FROM live_txns"
