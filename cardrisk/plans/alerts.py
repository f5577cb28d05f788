"""Alerts: a compact classifier that flags fraud, and the daily queue it ranks for analysts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..operators import profiles as P
from ..operators.enrich import enrich_live
from ..sources import tables
from ..sources.runs import new_run_dir
from .training import fit, ingested, score_rows, stored_sides


def train_alerts(train_side: DataFrame, run_dir: str) -> P.CompactModel:
    """Fit the compact classifier and save it under `run_dir`."""
    model = P.fit_compact(train_side)
    P.save_compact(run_dir, model)
    return model


def caught_fraud(predictions: DataFrame, model: str, width: int) -> DataFrame:
    """One row: how many test rows a model flags, and how many of them are fraud."""
    flagged, fraud = F.col("prediction") == 1, F.col("label") == 1
    return (predictions.agg(F.count(F.lit(1)).alias("n"), F.count_if(fraud).alias("fraud"),
                            F.count_if(flagged).alias("flagged"), F.count_if(flagged & fraud).alias("caught"))
            .select(F.lit(model).alias("model"), F.lit(width).cast("bigint").alias("width"), "*",
                    F.try_divide("caught", "flagged").cast("double").alias("precision"),
                    F.try_divide("caught", "fraud").cast("double").alias("recall")))


def alert_train_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Held-out quality of the compact classifier beside the forest over one slot per card and merchant."""
    train_side, test_side = stored_sides(spark, ingested(spark, data_dir))
    compact = train_alerts(train_side, run_dir or new_run_dir(spark, "alerts"))
    wide = fit(train_side)
    found = [caught_fraud(score_rows(wide, test_side), "reference", wide.encoding.vector_width()),
             caught_fraud(P.predict_compact(compact, test_side), "compact", compact.encoding.vector_width())]
    return reduce(DataFrame.unionByName, found)


def alert_queue(model: P.CompactModel, enriched: DataFrame, size: int = 100) -> DataFrame:
    """The `size` likeliest frauds of each day, each transaction number once a day.

    Ties go to the larger amount, then to the smaller transaction and card number.
    """
    scored = P.predict_compact(model, enriched.where("trans_num is not null"))
    day = F.col("trans_time").cast("date").alias("day")
    best = F.min(F.struct((-F.col("fraud_probability")).alias("p"), (-F.col("amt")).alias("a"), "cc_num", "amt")).alias("best")
    once = scored.groupBy(day, "trans_num").agg(best)
    order = Window.partitionBy("day").orderBy("best.p", "best.a", "trans_num", "best.cc_num")
    return (once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
            .select("day", "rank", "trans_num", "best.cc_num", "best.amt", (-F.col("best.p")).alias("probability")))


def alert_queue_job(spark: SparkSession, data_dir: str, run_dir: str | None = None, size: int = 100,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rank live_txns with the classifier saved under `run_dir` (trained here if none is given) and store the queue."""
    if run_dir is None:
        run_dir = new_run_dir(spark, "alerts")
        train_alerts(stored_sides(spark, ingested(spark, data_dir))[0], run_dir)
    live = enrich_live(tables.cardholders(spark, data_dir), tables.live_txns(spark, data_dir), as_of)
    alert_queue(P.load_compact(run_dir, spark), live, size).write.mode("overwrite").parquet(f"{run_dir}/queue")
    return spark.read.parquet(f"{run_dir}/queue")
