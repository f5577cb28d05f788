"""What a card's own past says about a transaction: behaviour, travel and where it was copied.

A card's rows are cut by time wherever an order over all of them is needed, with
what a later part needs carried on, so a busy card fills many tasks.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, pi
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from ..functions.parsing import event_time, parse_degrees
from ..functions.stretches import stretch, stretches_reached
from ..operators.joins import card_join
from ..sources import tables
from .ingest import ingest_job

SLOWEST = 1e-4  # km/h; at this speed the farthest journey takes longer than all years a timestamp can hold


def _before(*keys: str, order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def behaviour(history: DataFrame) -> DataFrame:
    """Each timed history row with what its card did at earlier seconds.

    Adds earlier (distinct transaction numbers), mean_amount, seconds_since the
    card's last earlier row, and new_merchant.  Labels play no part in them.
    """
    rows = history.where(F.col("trans_time").isNotNull())
    first_seen = rows.groupBy("cc_num", "trans_num").agg(F.min("trans_time").alias("trans_time"))
    amounts = rows.groupBy("cc_num", "trans_time").agg(F.sum("amt").alias("total"), F.count("amt").alias("priced"))
    new = (first_seen.where(F.col("trans_num").isNotNull()).groupBy("cc_num", "trans_time")
           .agg(F.count(F.lit(1)).alias("new")))
    moments = amounts.join(new, ["cc_num", "trans_time"], "left").withColumn("day", F.col("trans_time").cast("date"))
    sums = {c: F.sum(c) for c in ("new", "total", "priced")}
    days = moments.groupBy("cc_num", "day").agg(
        *[total.alias(c) for c, total in sums.items()], F.max("trans_time").alias("last"))
    past = _before("cc_num", order="day")
    days = days.select("cc_num", "day", F.max("last").over(past).alias("last_before"),
                       *[total.over(past).alias(f"{c}_before") for c, total in sums.items()])
    today = _before("cc_num", "day", order="trans_time")
    moments = moments.select("cc_num", "day", "trans_time", F.max("trans_time").over(today).alias("last"),
                             *[total.over(today).alias(c) for c, total in sums.items()])

    def so_far(c: str):
        return F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0))

    moments = moments.join(days, ["cc_num", "day"]).select(
        "cc_num", "trans_time", so_far("new").cast("bigint").alias("earlier"),
        F.try_divide(so_far("total").cast("double"), so_far("priced")).alias("mean_amount"),
        F.timestamp_diff("SECOND", F.coalesce("last", "last_before"), F.col("trans_time")).alias("seconds_since"))
    visited = (rows.where(F.col("merchant").isNotNull()).groupBy("cc_num", "merchant")
               .agg(F.min("trans_time").alias("first_visit")))
    return (rows.join(moments, ["cc_num", "trans_time"]).join(visited, ["cc_num", "merchant"], "left")
            .select("cc_num", "trans_num", "trans_time", "amt", "is_fraud", "earlier", "mean_amount", "seconds_since",
                    (F.col("first_visit") == F.col("trans_time")).alias("new_merchant")))


def card_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour features of the stored history."""
    return behaviour(ingest_job(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str, speed: float = 1000.0) -> DataFrame:
    """Consecutive transactions of a card that lie farther apart than `speed` km/h allows.

    Exact repeats count once.  Rows of one second are ordered by transaction
    number, then position.  In `reach` seconds any place on Earth can be reached,
    so a stretch of a card's time needs no rows from longer before it.
    """
    order = ["trans_time", "trans_num", "lat", "long"]
    rows = (tables.card_txns(spark, data_dir)
            .select("cc_num", event_time("trans_date", "trans_time").alias("trans_time"), "trans_num",
                    parse_degrees("merch_lat").alias("lat"), parse_degrees("merch_long").alias("long"))
            .dropna(subset=["cc_num", "trans_time", "lat", "long"]))
    reach = ceil(pi * EARTH_RADIUS_KM / max(speed, SLOWEST) * 3600) + 1
    length = 4 * reach  # a longer stretch repeats fewer rows, a shorter one spreads a busy card further
    seen = rows.withColumn("part", F.explode(stretches_reached("trans_time", length, reach)))
    past = Window.partitionBy("cc_num", "part").orderBy(*order)
    pairs = (seen.withColumns({f"previous_{c}": F.lag(c).over(past) for c in order})
             .where(F.col("part") == stretch("trans_time", length)))
    repeat = reduce(and_, [F.equal_null(c, f"previous_{c}") for c in order])
    return (pairs.where(~repeat).select(
                "cc_num", "trans_num", "trans_time", F.col("previous_trans_num").alias("previous_num"),
                F.col("previous_trans_time").alias("previous_time"),
                haversine_km(F.col("previous_lat"), F.col("previous_long"), F.col("lat"), F.col("long")).alias("km"),
                F.timestamp_diff("SECOND", F.col("previous_trans_time"), F.col("trans_time")).alias("seconds"))
            .where(F.col("km") > speed * F.col("seconds") / 3600))


def compromised_at(history: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant: cards with a genuine visit, and those whose first fraud followed one within `days` days."""
    rows = history.where(F.col("trans_time").isNotNull())
    first = rows.where("is_fraud = 1").groupBy("cc_num").agg(F.min("trans_time").alias("first_fraud"))
    visits = rows.where("is_fraud = 0 and merchant is not null").select("cc_num", "merchant", "trans_time")
    gap = F.timestamp_diff("SECOND", F.col("trans_time"), F.col("first_fraud"))
    per_card = (card_join(visits, first, how="left")
                .groupBy("merchant", "cc_num").agg(F.max(F.coalesce(gap.between(1, days * 86400), F.lit(False))).alias("hit")))
    return (per_card.groupBy("merchant").agg(F.count(F.lit(1)).alias("cards"), F.count_if("hit").alias("hit"))
            .withColumn("hit_share", (F.col("hit") / F.col("cards")).cast("double")))


def compromise_points(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Merchants of the stored history where cards were used shortly before their first fraud."""
    return compromised_at(ingest_job(spark, data_dir), days)
