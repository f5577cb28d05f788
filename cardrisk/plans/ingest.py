"""Ingest: raw cardholders and labelled transactions to typed, enriched tables.

The job writes, under one output folder, in place of what earlier runs wrote:

* `customer`: the typed customer file;
* `fraud` and `nonfraud`: the enriched history.  The enrichment runs once and is
  written partitioned by label; the few fraud rows are then gathered into files
  of a useful size;
* `quarantine`: labelled rows that reach neither table, with the reason.

All tables of a run are published together, so a run that fails leaves the
earlier tables readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..operators.enrich import enrich_history, normalize_customers
from ..operators.joins import card_join
from ..operators.labels import union_labelled
from ..sources import tables
from ..sources.runs import new_run_dir
from ..sources.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, LABELLED_COLUMNS
from ..sources.versions import discard, latest_version, new_version, publish
from . import reference_sql as R


def quarantine_transactions(cardholders: DataFrame, txns: DataFrame, **join_options) -> DataFrame:
    """Labelled rows that ingest drops, with the first reason that applies.

    null_card, unknown_card (no cardholder with identical text) or bad_label
    (label not exactly '1' or '0').  Rows with unreadable times, amounts or
    coordinates are kept by ingest and so are not listed.
    """
    known = cardholders.select("cc_num").where(F.col("cc_num").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    join_options.setdefault("dim_rows", cardholders.count())
    j = card_join(txns, known, how="left", **join_options)
    reason = (F.when(F.col("cc_num").isNull(), F.lit("null_card"))
              .when(F.col("_known").isNull(), F.lit("unknown_card"))
              .when(~F.coalesce(F.col("is_fraud").isin("1", "0"), F.lit(False)), F.lit("bad_label")))
    return j.select(*LABELLED_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def table_paths(version: str) -> dict[str, str]:
    return {name: f"{version}/{name}" for name in ("customer", "fraud", "nonfraud", "quarantine")}


def stored_tables(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Paths of the tables of the last complete ingest into `out_dir`."""
    return table_paths(latest_version(spark, out_dir))


def ingest(cardholders: DataFrame, txns: DataFrame, out_dir: str, as_of: str = DEFAULT_AS_OF,
           with_quarantine: bool = True) -> dict[str, str]:
    """Run ingest into `out_dir` in place of an earlier run; returns the table paths."""
    spark, version = txns.sparkSession, new_version(out_dir)
    paths = table_paths(version)
    normalize_customers(cardholders).write.parquet(paths["customer"])
    write_labelled_tables(enrich_history(cardholders, txns, as_of), paths)
    if with_quarantine:
        quarantine_transactions(cardholders, txns).write.parquet(paths["quarantine"])
    publish(spark, out_dir, version)
    return paths


def write_labelled_tables(history: DataFrame, paths: dict[str, str]) -> None:
    """Write enriched history once by label, then the fraud rows, about one in a hundred, into few files."""
    spark = history.sparkSession
    history.write.partitionBy("is_fraud").parquet(paths["nonfraud"])
    fraud = spark.read.schema(HISTORY_SCHEMA).parquet(paths["nonfraud"]).where("is_fraud = 1")
    fraud.hint("rebalance").write.parquet(paths["fraud"])
    discard(spark, f"{paths['nonfraud']}/is_fraud=1")


def write_history(history: DataFrame, path: str) -> None:
    """Write enriched history partitioned by label, replacing the folder."""
    history.write.mode("overwrite").partitionBy("is_fraud").parquet(path)


def read_history(spark: SparkSession, path: str, label: int | None = None) -> DataFrame:
    """Read history written by `write_history`; a label prunes to one sub-folder."""
    df = spark.read.parquet(path)
    if label is not None:
        df = df.where(F.col("is_fraud") == label)
    return df.select(*HISTORY_COLUMNS)


def _inputs(spark: SparkSession, data_dir: str):
    return tables.cardholders(spark, data_dir), tables.card_txns(spark, data_dir)


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest into a fresh run folder and return both history tables."""
    cards, txns = _inputs(spark, data_dir)
    paths = ingest(cards, txns, new_run_dir(spark, "ingest"), with_quarantine=False)
    return read_labelled_tables(spark, paths)


def enriched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest rows, computed without writing them."""
    return enrich_history(*_inputs(spark, data_dir))


def fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows labelled exactly '1'; the label filter reaches the scan."""
    cards, txns = _inputs(spark, data_dir)
    return enrich_history(cards, txns.where(F.col("is_fraud") == "1"))


def nonfraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows labelled exactly '0'."""
    cards, txns = _inputs(spark, data_dir)
    return enrich_history(cards, txns.where(F.col("is_fraud") == "0"))


def history_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write history partitioned by label, then read only the fraud sub-folder."""
    path = new_run_dir(spark, "history") + "/history"
    write_history(enriched_history(spark, data_dir), path)
    return read_history(spark, path, label=1)


def customer_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_customers(tables.cardholders(spark, data_dir))


TRAINING_COLUMNS = ("trans_num", "cc_num", "category", "merchant", "distance", "amt", "age", "label")


def to_training_layout(history: DataFrame, *extra: str) -> DataFrame:
    """Seven training columns plus trans_num as the sampling and splitting key."""
    return history.select(
        "trans_num", "cc_num", "category", "merchant", "distance", "amt", "age",
        F.col("is_fraud").cast("int").alias("label"), *extra,
    )


def read_labelled_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The fraud and non-fraud tables written by `ingest`, read back as one."""
    fraud, nonfraud = (spark.read.schema(HISTORY_SCHEMA).parquet(paths[name]).select(*HISTORY_COLUMNS) for name in ("fraud", "nonfraud"))
    return union_labelled(nonfraud, fraud)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, then read the two labelled tables back in the training layout."""
    cards, txns = _inputs(spark, data_dir)
    paths = ingest(cards, txns, new_run_dir(spark, "ingest"), with_quarantine=False)
    return to_training_layout(read_labelled_tables(spark, paths))


def txn_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, which writes the quarantine table beside the history tables, and return it."""
    cards, txns = _inputs(spark, data_dir)
    paths = ingest(cards, txns, new_run_dir(spark, "ingest"), with_quarantine=True)
    return spark.read.parquet(paths["quarantine"])


HISTORY_COLS_SQL = ", ".join(HISTORY_COLUMNS)

INGEST_JOB_SQL = R.with_history(f"SELECT {HISTORY_COLS_SQL} FROM history")
FRAUD_HISTORY_SQL = R.with_history(f"SELECT {HISTORY_COLS_SQL} FROM history WHERE is_fraud = 1")
NONFRAUD_HISTORY_SQL = R.with_history(f"SELECT {HISTORY_COLS_SQL} FROM history WHERE is_fraud = 0")
TRAINING_ROWS_SQL = R.with_history(
    "SELECT trans_num, cc_num, category, merchant, distance, amt, age, is_fraud AS label FROM history")

CUSTOMER_NORMALIZE_SQL = f"""
SELECT cc_num, first, last, gender, street, city, state, zip,
       {R.degrees('lat')} AS lat, {R.degrees('long')} AS long, job,
       CASE WHEN regexp_full_match(dob,
              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?')
            THEN strftime(try_strptime(
                   CASE WHEN length(dob) = 10 THEN dob || ' 00:00:00'
                        ELSE substr(dob, 1, 10) || ' ' || substr(dob, 12, 8) END,
                   '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') END AS dob
FROM cardholders
"""

TXN_QUARANTINE_SQL = f"""
SELECT {', '.join(LABELLED_COLUMNS)},
       CASE WHEN cc_num IS NULL THEN 'null_card'
            WHEN cc_num NOT IN (SELECT cc_num FROM cardholders WHERE cc_num IS NOT NULL) THEN 'unknown_card'
            ELSE 'bad_label' END AS reason
FROM card_txns
WHERE cc_num IS NULL
   OR cc_num NOT IN (SELECT cc_num FROM cardholders WHERE cc_num IS NOT NULL)
   OR is_fraud IS NULL OR is_fraud NOT IN ('1', '0')
"""
