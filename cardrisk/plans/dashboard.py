"""Dashboard tables over the predictions written by a scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_amount, utc_date
from ..sources import tables

MONEY_SUM = "decimal(22,2)"


def _flagged():
    return F.col("is_fraud") == 1.0


def summarize_predictions(predictions: DataFrame, day=None) -> DataFrame:
    """Transactions, flagged count, flagged rate and flagged amount per day and category.

    NULL predictions count as not flagged; unreadable amounts add nothing.
    """
    day = utc_date("trans_time") if day is None else day
    amt = parse_amount("amt") if dict(predictions.dtypes)["amt"] == "string" else F.col("amt")
    return (predictions.groupBy(day.alias("day"), F.col("category"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count(F.when(_flagged(), 1)).alias("flagged"),
                 F.coalesce(F.sum(F.when(_flagged(), amt)), F.lit(0).cast(MONEY_SUM))
                 .cast(MONEY_SUM).alias("flagged_amount"))
            .select("day", "category", "transactions", "flagged",
                    (F.col("flagged") / F.col("transactions")).cast("double").alias("flagged_rate"),
                    "flagged_amount"))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_predictions(tables.prediction_log(spark, data_dir))


def flagged_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with at least one flagged transaction, as an alert list."""
    p = tables.prediction_log(spark, data_dir).where(F.col("cc_num").isNotNull())
    flagged = _flagged()
    return (p.groupBy("cc_num")
            .agg(F.count(F.lit(1)).alias("scored"),
                 F.count(F.when(flagged, 1)).alias("flagged"),
                 F.coalesce(F.sum(F.when(flagged, parse_amount("amt"))), F.lit(0).cast(MONEY_SUM))
                 .cast(MONEY_SUM).alias("flagged_amount"),
                 F.min(F.when(flagged, F.col("trans_time"))).alias("first_flagged"),
                 F.max(F.when(flagged, F.col("trans_time"))).alias("last_flagged"))
            .where(F.col("flagged") > 0))


_AMT = ("(CASE WHEN regexp_full_match(trim(amt), '-?[0-9]+[.][0-9]{1,2}') "
        "THEN CAST(trim(amt) AS DECIMAL(12,2)) END)")

PREDICTION_SUMMARY_SQL = f"""
SELECT day, category, transactions, flagged, CAST(flagged AS DOUBLE) / transactions AS flagged_rate,
       flagged_amount FROM (
  SELECT CAST(timezone('UTC', trans_time) AS DATE) AS day, category, count(*) AS transactions,
         count(*) FILTER (WHERE is_fraud = 1.0) AS flagged,
         CAST(coalesce(sum(CASE WHEN is_fraud = 1.0 THEN {_AMT} END), 0) AS DECIMAL(22,2)) AS flagged_amount
  FROM prediction_log GROUP BY 1, 2)"""

FLAGGED_CARDS_SQL = f"""
SELECT cc_num, count(*) AS scored, count(*) FILTER (WHERE is_fraud = 1.0) AS flagged,
       CAST(coalesce(sum(CASE WHEN is_fraud = 1.0 THEN {_AMT} END), 0) AS DECIMAL(22,2)) AS flagged_amount,
       min(CASE WHEN is_fraud = 1.0 THEN trans_time END) AS first_flagged,
       max(CASE WHEN is_fraud = 1.0 THEN trans_time END) AS last_flagged
FROM prediction_log WHERE cc_num IS NOT NULL
GROUP BY cc_num HAVING count(*) FILTER (WHERE is_fraud = 1.0) > 0"""
