"""A few learned numbers for each card and merchant, in place of a slot for each.

The profile table holds, for every value of a column, its share of fraud and
its mean amount over the training rows.  A training row must not see its own
label, so the rows are dealt into folds and each value has one entry per fold
left out, beside the entry over all rows that scoring uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.runs import checkpoint_root
from ..sources.versions import latest_version
from . import features as FE
from . import forest as RF
from .joins import card_join
from .sampling import rebalance, with_fold

PROFILED = ("cc_num", "merchant")
FOLDS = 5
ALL_ROWS = -1
#: Rows without fraud added to every value, so that a rare one does not look certain.
CALM_ROWS = 20
COLUMNS = FE.NUMERIC + tuple(f"{c}_{what}" for c in PROFILED for what in ("risk", "amount"))


@dataclass
class CompactModel:
    """Profiles, the encoding of category and numbers, and the forest over both."""
    profiles: DataFrame
    encoding: FE.Encoding
    forest: RandomForestClassificationModel


def fit_profiles(folded: DataFrame) -> DataFrame:
    """(column_name, value, left_out, risk, amount) from labelled rows with a fold."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in PROFILED)
    parts = (folded.selectExpr("fold", "label", "amt", f"stack({len(PROFILED)}, {pairs}) AS (column_name, value)")
             .where("value is not null").groupBy("column_name", "value", "fold")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("fraud"),
                  F.sum("amt").alias("total"), F.count("amt").alias("priced")))
    entries = F.array(*[F.lit(f) for f in range(ALL_ROWS, FOLDS)])
    return (parts.withColumn("left_out", F.explode(F.array_remove(entries, F.col("fold"))))
            .groupBy("column_name", "value", "left_out")
            .agg((F.sum("fraud") / (F.sum("rows") + CALM_ROWS)).cast("double").alias("risk"),
                 F.try_divide(F.sum("total").cast("double"), F.sum("priced")).alias("amount")))


def with_profiles(profiles: DataFrame, rows: DataFrame, left_out: str | None = None) -> DataFrame:
    """Adds `<column>_risk` and `<column>_amount`; 0 for null and unseen values.

    `left_out` names the column with a training row's fold; other rows use the
    entries over all training rows.
    """
    for c in PROFILED:
        entry = profiles.where(F.col("column_name") == c).select(
            F.col("value").alias(c), "left_out", F.col("risk").alias(f"{c}_risk"), F.col("amount").alias(f"{c}_amount"))
        if left_out:
            rows = card_join(rows, entry.withColumnRenamed("left_out", left_out), key=[c, left_out], how="left")
        else:
            rows = card_join(rows, entry.where(F.col("left_out") == ALL_ROWS).drop("left_out"), key=c, how="left")
        rows = rows.fillna(0.0, subset=[f"{c}_risk", f"{c}_amount"])
    return rows


def fit_compact(train_side: DataFrame, trees: int = 60, depth: int = 5, bins: int = 128, seed: int = RF.SEED) -> CompactModel:
    """Fit profiles on all training rows and the forest on the rebalanced ones."""
    checkpoint_root(train_side.sparkSession)
    folded = with_fold(train_side, FOLDS)
    profiles = fit_profiles(folded).checkpoint()
    encoding = FE.fit_encoding(train_side, categorical=("category",), numeric=COLUMNS)
    rows = with_profiles(profiles, rebalance(folded.where(FE.has_numbers())), "fold")
    rows = FE.encode(encoding, rows, dense=True).select("features", "label").checkpoint()
    forest = RF.train_forest(rows, trees, depth, bins, seed, binary=sum(encoding.block_widths()), width=encoding.vector_width())
    return CompactModel(profiles, encoding, forest)


def predict_compact(model: CompactModel, rows: DataFrame) -> DataFrame:
    """Adds fraud_probability and prediction to rows with distance, amount and age."""
    return RF.predict(model.forest, FE.encode(model.encoding, with_profiles(model.profiles, rows.where(FE.has_numbers())), dense=True))


def save_compact(run_dir: str, model: CompactModel) -> None:
    """Save profiles, encoding and forest together under one run folder, overwriting."""
    RF.save_models(run_dir, model.encoding, model.forest, profiles=model.profiles)


def load_compact(run_dir: str, spark: SparkSession | None = None) -> CompactModel:
    spark = spark or SparkSession.active()
    return CompactModel(spark.read.parquet(f"{latest_version(spark, run_dir)}/profiles"), *RF.load_models(run_dir, spark, RandomForestClassificationModel))
