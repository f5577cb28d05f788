"""Data-quality reports: what the raw inputs carry that the jobs cannot use.

These make silent losses visible: rows dropped by a join or a label filter,
repeated keys that multiply joined rows, and values that cannot be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import (
    AMOUNT, DECIMAL_NUMBER, TIME_OF_DAY, date_before_t, leading_date, parse_degrees,
)
from ..operators.joins import card_join
from ..operators.labels import route_name
from ..sources import tables
from ..sources.runs import checkpoint_root
from ..sources.schemas import CUSTOMER_COLUMNS, LABELLED_COLUMNS

# Parsing of a present value failed: it is text the rules do not accept.
_UNREADABLE_RULES = {
    "trans_date": lambda c: date_before_t(c).isNull(),
    "trans_time": lambda c: ~c.rlike(TIME_OF_DAY)
    | (F.substring(c, 1, 2).try_cast("int") > 23)
    | (F.substring(c, 4, 2).try_cast("int") > 59)
    | (F.substring(c, 7, 2).try_cast("int") > 59),
    "amt": lambda c: ~F.trim(c).rlike(AMOUNT),
    "merch_lat": lambda c: ~F.trim(c).rlike(DECIMAL_NUMBER),
    "merch_long": lambda c: ~F.trim(c).rlike(DECIMAL_NUMBER),
    "is_fraud": lambda c: ~c.isin("0", "1"),
    "cc_num": lambda c: ~c.rlike("^[0-9]+$"),
    "category": lambda c: c != F.trim(c),
    "merchant": lambda c: c != F.trim(c),
}


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.card_txns(spark, data_dir)
    return (t.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("rows"))
            .select("is_fraud", "rows", route_name("is_fraud").alias("route")))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """trans_num values on more than one row: exact repeats versus conflicting versions.

    Only the key column is shuffled to find repeated keys; whole rows are
    compared only for those keys, which a semi-join (broadcast when their
    count allows) picks out.
    """
    t = tables.card_txns(spark, data_dir).where(F.col("trans_num").isNotNull())
    repeated = (t.groupBy("trans_num").agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1))
    checkpoint_root(spark)
    repeated = repeated.checkpoint()
    rows = card_join(t, repeated.select("trans_num"), key="trans_num", how="left_semi")
    row_id = F.struct(*[F.col(c) for c in LABELLED_COLUMNS])
    versions = rows.groupBy("trans_num").agg(
        F.count_distinct(row_id).alias("versions"), F.count_distinct("is_fraud").alias("labels"))
    return card_join(versions, repeated, key="trans_num").select("trans_num", "rows", "versions", "labels")


def customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tables.cardholders(spark, data_dir).where(F.col("cc_num").isNotNull())
    return (c.groupBy("cc_num")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*[F.col(x) for x in CUSTOMER_COLUMNS])).alias("versions"),
                 F.count_distinct(F.struct("lat", "long")).alias("positions"))
            .where(F.col("rows") > 1))


def unknown_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers of either transaction table that match no cardholder."""
    cards = tables.cardholders(spark, data_dir)
    known = cards.select("cc_num").where(F.col("cc_num").isNotNull()).distinct()
    bound = cards.count()
    parts = []
    for source, df in (("card_txns", tables.card_txns(spark, data_dir)),
                       ("live_txns", tables.live_txns(spark, data_dir))):
        per_card = df.groupBy("cc_num").agg(F.count(F.lit(1)).alias("rows"))
        missing = card_join(per_card, known, how="left_anti", dim_rows=bound)
        parts.append(missing.select(F.lit(source).alias("source"), "cc_num", "rows"))
    return parts[0].unionByName(parts[1])


def value_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per checked column: NULL values and present values that cannot be read."""
    t = tables.card_txns(spark, data_dir)
    aggs = []
    for name, bad in _UNREADABLE_RULES.items():
        c = F.col(name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{name}__nulls"))
        aggs.append(F.count(F.when(c.isNotNull() & F.coalesce(bad(c), F.lit(True)), 1)).alias(f"{name}__bad"))
    wide = t.agg(*aggs)
    stacked = ", ".join(f"'{n}', `{n}__nulls`, `{n}__bad`" for n in _UNREADABLE_RULES)
    return wide.selectExpr(
        f"stack({len(_UNREADABLE_RULES)}, {stacked}) AS (column_name, nulls, unreadable)")


def customer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tables.cardholders(spark, data_dir)
    reason = (F.when(F.col("cc_num").isNull(), F.lit("null_card"))
              .when(parse_degrees("lat").isNull() | parse_degrees("long").isNull(), F.lit("bad_position"))
              .when(leading_date("dob").isNull(), F.lit("bad_dob")))
    return c.select(*CUSTOMER_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def category_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category in history versus live transactions.

    Both per-category counts are tiny (one row per category), so they are
    combined with a null-safe full outer join after aggregation; the one-row
    totals are attached with a broadcast join.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("category").agg(F.count(F.lit(1)).alias(name))

    h = counts(tables.card_txns(spark, data_dir), "history_rows")
    live = counts(tables.live_txns(spark, data_dir), "live_rows")
    j = h.join(live, h["category"].eqNullSafe(live["category"]), "full_outer").select(
        F.coalesce(h["category"], live["category"]).alias("category"),
        F.coalesce("history_rows", F.lit(0)).alias("history_rows"),
        F.coalesce("live_rows", F.lit(0)).alias("live_rows"))
    totals = j.agg(F.sum("history_rows").alias("_ht"), F.sum("live_rows").alias("_lt"), F.lit(1).alias("_k"))
    return (j.withColumn("_k", F.lit(1)).join(F.broadcast(totals), "_k").drop("_k")
            .withColumn("history_share", (F.col("history_rows") / F.col("_ht")).cast("double"))
            .withColumn("live_share", (F.col("live_rows") / F.col("_lt")).cast("double"))
            .withColumn("shift", F.col("live_share") - F.col("history_share"))
            .drop("_ht", "_lt"))


LABEL_COUNTS_SQL = """
SELECT is_fraud, count(*) AS rows,
       CASE WHEN is_fraud = '1' THEN 'fraud' WHEN is_fraud = '0' THEN 'nonfraud' ELSE 'none' END AS route
FROM card_txns GROUP BY is_fraud"""

DUPLICATE_TRANSACTIONS_SQL = f"""
SELECT trans_num, count(*) AS rows,
       count(DISTINCT struct_pack({', '.join(LABELLED_COLUMNS)})) AS versions,
       count(DISTINCT is_fraud) AS labels
FROM card_txns WHERE trans_num IS NOT NULL GROUP BY trans_num HAVING count(*) > 1"""

CUSTOMER_CONFLICTS_SQL = f"""
SELECT cc_num, count(*) AS rows,
       count(DISTINCT struct_pack({', '.join(CUSTOMER_COLUMNS)})) AS versions,
       count(DISTINCT struct_pack(lat, long)) AS positions
FROM cardholders WHERE cc_num IS NOT NULL GROUP BY cc_num HAVING count(*) > 1"""

UNKNOWN_CARDS_SQL = """
SELECT 'card_txns' AS source, cc_num, count(*) AS rows FROM card_txns
WHERE cc_num IS NULL OR cc_num NOT IN (SELECT cc_num FROM cardholders WHERE cc_num IS NOT NULL)
GROUP BY cc_num
UNION ALL
SELECT 'live_txns' AS source, cc_num, count(*) AS rows FROM live_txns
WHERE cc_num IS NULL OR cc_num NOT IN (SELECT cc_num FROM cardholders WHERE cc_num IS NOT NULL)
GROUP BY cc_num"""

_NUM = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"
_BAD_SQL = {
    "trans_date": "try_strptime(split_part(trans_date, 'T', 1), '%Y-%m-%d') IS NULL "
                  "OR NOT regexp_full_match(split_part(trans_date, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')",
    "trans_time": "NOT regexp_full_match(trans_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') "
                  "OR try_strptime(trans_time, '%H:%M:%S') IS NULL",
    "amt": "NOT regexp_full_match(trim(amt), '-?[0-9]+[.][0-9]{1,2}')",
    "merch_lat": f"NOT regexp_full_match(trim(merch_lat), {_NUM})",
    "merch_long": f"NOT regexp_full_match(trim(merch_long), {_NUM})",
    "is_fraud": "is_fraud NOT IN ('0', '1')",
    "cc_num": "NOT regexp_full_match(cc_num, '[0-9]+')",
    "category": "category <> trim(category)",
    "merchant": "merchant <> trim(merchant)",
}
VALUE_PROBLEMS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({rule})) AS unreadable FROM card_txns"
    for c, rule in _BAD_SQL.items())

CUSTOMER_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {', '.join(CUSTOMER_COLUMNS)},
    CASE WHEN cc_num IS NULL THEN 'null_card'
         WHEN lat IS NULL OR long IS NULL OR NOT regexp_full_match(trim(lat), {_NUM})
              OR NOT regexp_full_match(trim(long), {_NUM}) THEN 'bad_position'
         WHEN dob IS NULL OR NOT regexp_matches(dob, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              OR try_strptime(substr(dob, 1, 10), '%Y-%m-%d') IS NULL THEN 'bad_dob' END AS reason
  FROM cardholders) WHERE reason IS NOT NULL"""

CATEGORY_MIX_SHIFT_SQL = """
WITH h AS (SELECT category, count(*) AS n FROM card_txns GROUP BY category),
     l AS (SELECT category, count(*) AS n FROM live_txns GROUP BY category),
     j AS (SELECT coalesce(h.category, l.category) AS category, coalesce(h.n, 0) AS history_rows,
                  coalesce(l.n, 0) AS live_rows
           FROM h FULL OUTER JOIN l ON h.category IS NOT DISTINCT FROM l.category)
SELECT category, history_rows, live_rows,
       history_rows / (SELECT count(*) FROM card_txns) AS history_share,
       live_rows / (SELECT count(*) FROM live_txns) AS live_share,
       live_rows / (SELECT count(*) FROM live_txns) - history_rows / (SELECT count(*) FROM card_txns) AS shift
FROM j"""
