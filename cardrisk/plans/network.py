"""Risk that reaches cards and merchants over the payments that link them to known fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import card_join
from ..sources.runs import checkpoint_root
from .ingest import enriched_history


def payment_links(history: DataFrame) -> DataFrame:
    """(card, merchant, bad) once for each pair with a payment; bad is 1 if one of its payments was fraud."""
    return (history.where("merchant is not null").groupBy(F.col("cc_num").alias("card"), "merchant")
            .agg(F.max("is_fraud").alias("bad")))


def spread(links: DataFrame, own: DataFrame, source: str, target: str, risks: DataFrame, n: int) -> DataFrame:
    """Risk of each `target`: half its own bad share, half the mean risk of the `n` or fewer `source` it is linked to."""
    met = card_join(links.select("card", "merchant"), risks.select(source, "risk"), key=source, dim_rows=n)
    mean = met.groupBy(target).agg(F.avg("risk").alias("mean"))
    return own.join(mean, target).select(target, "links", "bad_share", ((F.col("bad_share") + F.col("mean")) / 2).alias("risk"))


def linked_risk(history: DataFrame, error: float = 1e-4) -> DataFrame:
    """One row per card and merchant: kind, name, links, bad_share, risk.

    risk is half of the own share of bad links plus half of the mean risk of all
    it is linked to, for all at once.  Risks start too low and grow; what a step
    from cards to merchants and back leaves missing is at most a quarter of what
    was missing before it.  So once no further card is reached and the largest
    change is below `error` times the smallest risk, every risk is that exact.
    An empty history gives no rows.
    """
    checkpoint_root(history.sparkSession)
    links = payment_links(history).checkpoint()

    def shares(side: str) -> DataFrame:
        return links.groupBy(side).agg(F.count(F.lit(1)).alias("links"), F.avg("bad").alias("bad_share")).checkpoint()

    cards, merchants = shares("card"), shares("merchant")
    n_cards, n_merchants = cards.count(), merchants.count()
    risks, reached = cards.withColumn("risk", F.col("bad_share") / 2), -1
    while True:
        passed = spread(links, merchants, "card", "merchant", risks, n_cards)
        new = spread(links, cards, "merchant", "card", passed, n_merchants)
        new = new.join(risks.select("card", F.col("risk").alias("before")), "card").checkpoint()
        seen = new.agg(F.count_if(F.col("risk") > 0).alias("reached"), F.max(F.col("risk") - F.col("before")).alias("change"),
                       F.min(F.when(F.col("risk") > 0, F.col("risk"))).alias("least")).head()
        risks = new.drop("before")
        if seen["reached"] == reached and (not reached or seen["change"] <= error * seen["least"]):
            break
        reached = seen["reached"]
    passed = spread(links, merchants, "card", "merchant", risks, n_cards)
    return (risks.select(F.lit("card").alias("kind"), F.col("card").alias("name"), "links", "bad_share", "risk")
            .union(passed.select(F.lit("merchant"), "merchant", "links", "bad_share", "risk")))


def network_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of every card and merchant of the labelled history."""
    return linked_risk(enriched_history(spark, data_dir))
