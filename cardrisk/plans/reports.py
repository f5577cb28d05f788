"""Analytic reports over the enriched labelled history.

All reports are single group-by aggregations: Spark pre-aggregates on the map
side, so a hot card, merchant or category is reduced to one partial row per
task before the shuffle.  Top-k reports sort and limit inside each partition
before merging (TakeOrderedAndProject), so no task sees more than k rows per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import date_before_t
from ..sources import tables
from .ingest import enriched_history
from . import reference_sql as R

MONEY_SUM = "decimal(22,2)"
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def _fraud() -> Column:
    return F.col("is_fraud") == 1


def _count_fraud() -> Column:
    return F.count(F.when(_fraud(), 1)).alias("fraud")


def _rate() -> Column:
    return (F.col("fraud") / F.col("transactions")).cast("double").alias("fraud_rate")


def _money(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)


def _rate_report(history: DataFrame, key: Column, *extra: Column) -> DataFrame:
    return (history.groupBy(key)
            .agg(F.count(F.lit(1)).alias("transactions"), _count_fraud(), *extra))


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    h = enriched_history(spark, data_dir)
    return _rate_report(
        h, F.col("category"),
        _money(F.col("amt")).alias("amount"),
        _money(F.when(_fraud(), F.col("amt"))).alias("fraud_amount"),
    ).select("category", "transactions", "fraud", _rate(), "amount", "fraud_amount")


def fraud_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    h = enriched_history(spark, data_dir)
    return _rate_report(
        h, F.col("merchant"),
        F.count_distinct("cc_num").alias("cards"),
        _money(F.col("amt")).alias("amount"),
    ).select("merchant", "transactions", "fraud", _rate(), "cards", "amount")


def fraud_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    h = enriched_history(spark, data_dir)
    return _rate_report(h, F.to_date("trans_time").alias("day"), _money(F.col("amt")).alias("amount")) \
        .select("day", "transactions", "fraud", _rate(), "amount")


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    h = enriched_history(spark, data_dir)
    return _rate_report(h, F.hour("trans_time").alias("hour")) \
        .select("hour", "transactions", "fraud", _rate())


# Band lower bounds, ascending; each band runs up to the next bound.
DISTANCE_BANDS_KM = (0, 10, 50, 100, 500, 1000)
AGE_BANDS = (0, 25, 35, 45, 55, 65, 75)
AMOUNT_BANDS = (0, 10, 50, 100, 250, 1000)


def _band_label(bounds, i) -> str:
    """Name of a band; ages are whole years, so theirs end one below the next bound."""
    if i == len(bounds) - 1:
        return f"{bounds[i]}+"
    return f"{bounds[i]}-{bounds[i + 1] - (bounds is AGE_BANDS)}"


def _band(value: Column, bounds, below=None):
    """(label, lower bound) columns for the band holding value."""
    label, low = F.lit("unknown"), F.lit(None)
    for i in range(len(bounds)):
        cond = value >= bounds[i]
        label = F.when(cond, F.lit(_band_label(bounds, i))).otherwise(label)
        low = F.when(cond, F.lit(bounds[i])).otherwise(low)
    if below is not None:
        label = F.when(value < bounds[0], F.lit(below)).otherwise(label)
    return label, low


def band_labels() -> dict[str, Column]:
    """The bands that a transaction falls into, by column name."""
    return {"distance_band": _band(F.col("distance"), DISTANCE_BANDS_KM)[0],
            "amount_band": _band(F.col("amt"), AMOUNT_BANDS, below="negative")[0],
            "age_band": _band(F.col("age"), AGE_BANDS)[0]}


def fraud_rate_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    h = enriched_history(spark, data_dir)
    label, low = _band(F.col("distance"), DISTANCE_BANDS_KM)
    return (h.groupBy(label.alias("band"), low.cast("double").alias("low_km"))
            .agg(F.count(F.lit(1)).alias("transactions"), _count_fraud())
            .select("band", "low_km", "transactions", "fraud", _rate()))


def fraud_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    h = enriched_history(spark, data_dir)
    label, low = _band(F.col("age"), AGE_BANDS)
    return (h.groupBy(label.alias("band"), low.cast("int").alias("low_age"))
            .agg(F.count(F.lit(1)).alias("transactions"), _count_fraud())
            .select("band", "low_age", "transactions", "fraud", _rate()))


def fraud_rate_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    h = enriched_history(spark, data_dir)
    label, _ = _band(F.col("amt"), AMOUNT_BANDS, below="negative")
    return (h.groupBy(label.alias("band"))
            .agg(F.count(F.lit(1)).alias("transactions"), _count_fraud(),
                 F.sum("amt").cast(MONEY_SUM).alias("amount"))
            .select("band", "transactions", "fraud", _rate(), "amount"))


def card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    h = enriched_history(spark, data_dir)
    return h.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("transactions"), _count_fraud(),
        _money(F.col("amt")).alias("amount"),
        F.avg("distance").alias("mean_distance"),
        F.count_distinct("merchant").alias("merchants"),
        F.min("trans_time").alias("first_time"),
        F.max("trans_time").alias("last_time"),
    )


def merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    h = enriched_history(spark, data_dir)
    return h.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("cc_num").alias("cards"),
        _count_fraud(),
        _money(F.col("amt")).alias("amount"),
        F.avg(F.col("amt").cast("double")).alias("mean_amount"),
        F.avg("distance").alias("mean_distance"),
        F.count_distinct("category").alias("categories"),
    )


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """First k rows in `order`, numbered from 1; the window sees only those k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_fraud_merchants(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    h = enriched_history(spark, data_dir).where(F.col("merchant").isNotNull())
    per = (h.groupBy("merchant").agg(_count_fraud(), F.count(F.lit(1)).alias("transactions"))
           .where(F.col("fraud") > 0))
    order = [F.col("fraud").desc(), F.col("transactions").desc(), F.col("merchant").asc()]
    return _ranked(per, order, k).select("rank", "merchant", "fraud", "transactions", _rate())


def top_cards_by_spend(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    h = enriched_history(spark, data_dir)
    per = (h.groupBy("cc_num").agg(F.sum("amt").cast(MONEY_SUM).alias("amount"),
                                   F.count(F.lit(1)).alias("transactions"), _count_fraud())
           .where(F.col("amount").isNotNull()))
    order = [F.col("amount").desc(), F.col("cc_num").asc()]
    return _ranked(per, order, k).select("rank", "cc_num", "amount", "transactions", "fraud")


def far_from_home(spark: SparkSession, data_dir: str, km: float = 500.0) -> DataFrame:
    return enriched_history(spark, data_dir).where(F.col("distance") > km)


def _quantiles(values: Column, probs=(0.5, 0.9, 0.99)) -> list[Column]:
    q = F.percentile_approx(values, list(probs), QUANTILE_ACCURACY)
    names = ("p50", "p90", "p99")
    return [q[i].alias(n) for i, n in enumerate(names)]


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    h = enriched_history(spark, data_dir).withColumn("_amt", F.col("amt").cast("double"))
    return h.groupBy("category").agg(F.count("_amt").alias("n"), *_quantiles(F.col("_amt")))


def distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    h = enriched_history(spark, data_dir)
    return h.groupBy("is_fraud").agg(F.count("distance").alias("n"), *_quantiles(F.col("distance")))


def distinct_cards_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.card_txns(spark, data_dir).withColumn("day", date_before_t("trans_date"))
    return (t.where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("cc_num", DISTINCT_RSD).cast("double").alias("approx_cards")))


def distinct_merchants_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.card_txns(spark, data_dir)
    return t.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("merchant", DISTINCT_RSD).cast("double").alias("approx_merchants"),
        F.approx_count_distinct("cc_num", DISTINCT_RSD).cast("double").alias("approx_cards"),
    )


_RATE = "CAST(fraud AS DOUBLE) / transactions AS fraud_rate"
_FRAUD = "count(*) FILTER (WHERE is_fraud = 1) AS fraud"
_MONEY = "CAST(coalesce(sum({c}), 0) AS DECIMAL(22,2))"

FRAUD_RATE_BY_CATEGORY_SQL = R.with_history(f"""
SELECT category, transactions, fraud, {_RATE}, amount, fraud_amount FROM (
  SELECT category, count(*) AS transactions, {_FRAUD},
         {_MONEY.format(c='amt')} AS amount,
         {_MONEY.format(c='CASE WHEN is_fraud = 1 THEN amt END')} AS fraud_amount
  FROM history GROUP BY category)""")

FRAUD_RATE_BY_MERCHANT_SQL = R.with_history(f"""
SELECT merchant, transactions, fraud, {_RATE}, cards, amount FROM (
  SELECT merchant, count(*) AS transactions, {_FRAUD}, count(DISTINCT cc_num) AS cards,
         {_MONEY.format(c='amt')} AS amount
  FROM history GROUP BY merchant)""")

FRAUD_RATE_BY_DAY_SQL = R.with_history(f"""
SELECT day, transactions, fraud, {_RATE}, amount FROM (
  SELECT CAST(trans_time AS DATE) AS day, count(*) AS transactions, {_FRAUD},
         {_MONEY.format(c='amt')} AS amount
  FROM history GROUP BY 1)""")

FRAUD_RATE_BY_HOUR_SQL = R.with_history(f"""
SELECT hour, transactions, fraud, {_RATE} FROM (
  SELECT CAST(hour(trans_time) AS INTEGER) AS hour, count(*) AS transactions, {_FRAUD}
  FROM history GROUP BY 1)""")


def _band_sql(value: str, bounds, below=None) -> tuple[str, str]:
    label = "CASE"
    low = "CASE"
    if below is not None:
        label += f" WHEN {value} < {bounds[0]} THEN '{below}'"
        low += f" WHEN {value} < {bounds[0]} THEN NULL"
    for i in reversed(range(len(bounds))):
        label += f" WHEN {value} >= {bounds[i]} THEN '{_band_label(bounds, i)}'"
        low += f" WHEN {value} >= {bounds[i]} THEN {bounds[i]}"
    return label + " ELSE 'unknown' END", low + " END"


_DIST_LABEL, _DIST_LOW = _band_sql("distance", DISTANCE_BANDS_KM)
_AGE_LABEL, _AGE_LOW = _band_sql("age", AGE_BANDS)
_AMT_LABEL, _ = _band_sql("amt", AMOUNT_BANDS, below="negative")

BANDS_SQL = {"distance_band": _DIST_LABEL, "amount_band": _AMT_LABEL, "age_band": _AGE_LABEL}

FRAUD_RATE_BY_DISTANCE_BAND_SQL = R.with_history(f"""
SELECT band, low_km, transactions, fraud, {_RATE} FROM (
  SELECT {_DIST_LABEL} AS band, CAST({_DIST_LOW} AS DOUBLE) AS low_km, count(*) AS transactions, {_FRAUD}
  FROM history GROUP BY 1, 2)""")

FRAUD_RATE_BY_AGE_BAND_SQL = R.with_history(f"""
SELECT band, low_age, transactions, fraud, {_RATE} FROM (
  SELECT {_AGE_LABEL} AS band, CAST({_AGE_LOW} AS INTEGER) AS low_age, count(*) AS transactions, {_FRAUD}
  FROM history GROUP BY 1, 2)""")

FRAUD_RATE_BY_AMOUNT_BAND_SQL = R.with_history(f"""
SELECT band, transactions, fraud, {_RATE}, amount FROM (
  SELECT {_AMT_LABEL} AS band, count(*) AS transactions, {_FRAUD},
         CAST(sum(amt) AS DECIMAL(22,2)) AS amount
  FROM history GROUP BY 1)""")

CARD_PROFILE_SQL = R.with_history(f"""
SELECT cc_num, count(*) AS transactions, {_FRAUD}, {_MONEY.format(c='amt')} AS amount,
       avg(distance) AS mean_distance, count(DISTINCT merchant) AS merchants,
       min(trans_time) AS first_time, max(trans_time) AS last_time
FROM history GROUP BY cc_num""")

MERCHANT_PROFILE_SQL = R.with_history(f"""
SELECT merchant, count(*) AS transactions, count(DISTINCT cc_num) AS cards, {_FRAUD},
       {_MONEY.format(c='amt')} AS amount, avg(CAST(amt AS DOUBLE)) AS mean_amount,
       avg(distance) AS mean_distance, count(DISTINCT category) AS categories
FROM history GROUP BY merchant""")

TOP_FRAUD_MERCHANTS_SQL = R.with_history(f"""
SELECT CAST(row_number() OVER (ORDER BY fraud DESC, transactions DESC, merchant) AS INTEGER) AS rank,
       merchant, fraud, transactions, {_RATE}
FROM (SELECT merchant, {_FRAUD}, count(*) AS transactions FROM history
      WHERE merchant IS NOT NULL GROUP BY merchant HAVING count(*) FILTER (WHERE is_fraud = 1) > 0)
ORDER BY rank LIMIT 20""")

TOP_CARDS_BY_SPEND_SQL = R.with_history(f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC, cc_num) AS INTEGER) AS rank,
       cc_num, amount, transactions, fraud
FROM (SELECT cc_num, CAST(sum(amt) AS DECIMAL(22,2)) AS amount, count(*) AS transactions, {_FRAUD}
      FROM history GROUP BY cc_num HAVING sum(amt) IS NOT NULL)
ORDER BY rank LIMIT 100""")

FAR_FROM_HOME_SQL = R.with_history("SELECT * FROM history WHERE distance > 500")
