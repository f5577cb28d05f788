"""Monthly loads of labelled transactions, each added to the stored history without touching earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.enrich import enrich_history
from ..sources import tables
from ..sources.runs import new_run_dir
from ..sources.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from . import reference_sql as R

TABLES = {"fraud": 1, "nonfraud": 0}


def load_month(unix_time: str) -> Column:
    """First day of the UTC month of epoch seconds given as one to ten digits; null for any other text."""
    seconds = F.when(F.col(unix_time).rlike(r"\A[0-9]{1,10}\z"), F.col(unix_time)).try_cast("long")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int")), "month")


def add_loads(cardholders: DataFrame, txns: DataFrame, out_dir: str) -> None:
    """Add the loads that `txns` holds to the fraud and non-fraud tables under `out_dir`.

    Both tables have a folder per load.  A run replaces the folders of its own
    loads only, so running it again adds nothing and earlier loads are not rewritten.
    """
    history = enrich_history(cardholders, txns.withColumn("load", load_month("unix_time")), extra=("load",))
    for name, label in TABLES.items():
        # Rows of a load are gathered first, so that it gets few files of a useful size.
        (history.where(F.col("is_fraud") == label).hint("rebalance", "load")
         .write.partitionBy("load").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{out_dir}/{name}"))


def loaded_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both tables as one, with the load of each row."""
    fraud, nonfraud = (spark.read.schema(f"{HISTORY_SCHEMA}, load date").parquet(f"{out_dir}/{name}") for name in TABLES)
    return nonfraud.union(fraud).select(*HISTORY_COLUMNS, "load")


def load_report(history: DataFrame) -> DataFrame:
    """Rows, fraud and late rows that each load added, and the rows stored after it; loads without a month come last."""
    late = F.trunc(F.col("trans_time").cast("date"), "month") < F.col("load")
    added = history.groupBy("load").agg(F.count(F.lit(1)).alias("added"), F.count_if(F.col("is_fraud") == 1).alias("fraud"),
                                        F.count_if(late).alias("late"))
    so_far = Window.orderBy(F.col("load").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    return added.withColumn("total", F.sum("added").over(so_far))


def history_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add all loads of card_txns to the history under `out_dir` and report what each one added."""
    out_dir = out_dir or new_run_dir(spark, "loads")
    add_loads(tables.cardholders(spark, data_dir), tables.card_txns(spark, data_dir), out_dir)
    return load_report(loaded_history(spark, out_dir))


HISTORY_LOAD_JOB_SQL = f"""
WITH labelled AS (
  SELECT CASE WHEN regexp_full_match(unix_time, '[0-9]{{1,10}}')
              THEN CAST(date_trunc('month', DATE '1970-01-01' + CAST(CAST(unix_time AS BIGINT) // 86400 AS INTEGER)) AS DATE) END AS loaded,
         {R.event_time('trans_date', 'trans_time')} AS happened, is_fraud
  FROM card_txns JOIN (SELECT cc_num FROM cardholders) USING (cc_num) WHERE is_fraud IN ('1', '0')
)
SELECT loaded, count(*) AS added, count(*) FILTER (is_fraud = '1') AS fraud,
       count(*) FILTER (date_trunc('month', happened) < loaded) AS late,
       CAST(sum(count(*)) OVER (ORDER BY loaded NULLS LAST) AS BIGINT) AS total
FROM labelled GROUP BY loaded
"""
