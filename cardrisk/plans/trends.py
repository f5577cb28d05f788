"""How cards and merchants change over time: bursts of spending and weekly fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import event_time, parse_amount
from ..functions.stretches import seconds_of, stretch, stretches_reached
from ..sources import tables
from .ingest import enriched_history

SPAN = 3600
MONEY_SUM = "decimal(22,2)"


def card_velocity(spark: SparkSession, data_dir: str, block: int = 24 * SPAN) -> DataFrame:
    """Transactions and amount per card in the hour up to each of its event times.

    Repeats of a transaction number at one card and time count once, with the
    highest amount.  A card's times are cut into blocks of `block` seconds, each
    windowed with the hour before it, so a busy card fills many tasks.
    """
    rows = tables.card_txns(spark, data_dir).select(
        "cc_num", "trans_num", event_time("trans_date", "trans_time").alias("window_end"), parse_amount("amt").alias("amt"))
    rows = rows.where("cc_num is not null and window_end is not null")
    seen = (rows.withColumn("part", F.explode(stretches_reached("window_end", block, SPAN)))
            .repartition("cc_num", "part").withColumn("at", seconds_of("window_end")))
    card = Window.partitionBy("cc_num", "part")
    each = card.orderBy("at", "trans_num", F.desc_nulls_last("amt"))
    seen = seen.withColumns({"same_time": F.equal_null(F.lag("at").over(each), "at"), "last_num": F.lag("trans_num").over(each)})
    repeat = F.col("same_time") & F.coalesce(F.col("last_num") == F.col("trans_num"), F.lit(False))

    def in_hour(value):
        """Sum up to each time less the sum up to an hour before, so a crowded hour is not added up again for each time."""
        until, before = (F.sum(F.when(~repeat, value)).over(card.orderBy("at").rangeBetween(Window.unboundedPreceding, end))
                         for end in (0, -SPAN))
        return F.coalesce(until, F.lit(0)) - F.coalesce(before, F.lit(0))

    return (seen.withColumns({"transactions": in_hour(F.lit(1)), "amount": in_hour(F.col("amt")).cast(MONEY_SUM)})
            .where(~F.col("same_time") & (F.col("part") == stretch("window_end", block)))
            .select("cc_num", "window_end", "transactions", "amount"))


def merchant_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly fraud rate of each merchant beside its rate over all earlier weeks."""
    week = F.date_sub(F.next_day(F.col("trans_time").cast("date"), "Mon"), 7)
    weekly = (enriched_history(spark, data_dir).where("trans_time is not null").groupBy("merchant", week.alias("week"))
              .agg(F.count(F.lit(1)).alias("transactions"), F.count(F.when(F.col("is_fraud") == 1, 1)).alias("fraud")))
    before = Window.partitionBy("merchant").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    return weekly.select(
        "merchant", "week", "transactions", "fraud", (F.col("fraud") / F.col("transactions")).cast("double").alias("fraud_rate"),
        F.try_divide(F.sum("fraud").over(before), F.sum("transactions").over(before)).cast("double").alias("earlier_rate"))
