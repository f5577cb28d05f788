"""Random-forest fraud classifiers: MLlib's for vectors of a fixed width, evaluation, and storage of both kinds."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.versions import latest_version, new_version, publish
from .features import Encoding, load_encoding, save_encoding
from .slot_forest import SlotForest

# Default forest: 20 trees of depth at most 3, 700 bins, seed 5043.
TREES = 20
DEPTH = 3
BINS = 700
SEED = 5043


def train_forest(rows: DataFrame, trees: int = TREES, depth: int = DEPTH, bins: int = BINS,
                 seed: int = SEED, label: str = "label", binary: int = 0, width: int = 0) -> RandomForestClassificationModel:
    """Binary gini forest; each tree fits a bootstrap sample of all rows, each split sees sqrt(width) features.

    The first `binary` of `width` slots hold only 0 or 1.  The learner takes that from
    the schema, so here alone the slots are listed in it; it would otherwise look for
    split points in each of them.
    """
    kinds = {"binary": [{"idx": i} for i in range(binary)], "numeric": [{"idx": i} for i in range(binary, width)]}
    if width:
        rows = rows.withColumn("features", F.col("features").alias(
            "features", metadata={"ml_attr": {"attrs": {k: v for k, v in kinds.items() if v}, "num_attrs": width}}))
    rf = RandomForestClassifier(
        featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth, maxBins=bins,
        impurity="gini", seed=seed, featureSubsetStrategy="auto", subsamplingRate=1.0,
        minInstancesPerNode=1, minInfoGain=0.0, bootstrap=True)
    return rf.fit(rows)


def predict(forest: RandomForestClassificationModel, encoded: DataFrame) -> DataFrame:
    """Adds fraud_probability (mean leaf fraud share over trees) and prediction."""
    out = forest.transform(encoded)
    return out.withColumn("fraud_probability", vector_to_array("probability")[1])


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, accuracy, test_error and the confusion counts."""
    p, y = F.col(prediction), F.col(label)

    def count_if(cond):
        return F.count(F.when(cond, 1))

    return df.agg(
        F.count(F.lit(1)).alias("n"),
        count_if(p == y).alias("_right"),
        count_if((p == 1) & (y == 1)).alias("tp"),
        count_if((p == 1) & (y == 0)).alias("fp"),
        count_if((p == 0) & (y == 0)).alias("tn"),
        count_if((p == 0) & (y == 1)).alias("fn"),
    ).select(
        "n",
        F.try_divide("_right", "n").cast("double").alias("accuracy"),
        (1 - F.try_divide("_right", "n")).cast("double").alias("test_error"),
        "tp", "fp", "tn", "fn",
    )


def save_models(run_dir: str, encoding: Encoding, forest: SlotForest | RandomForestClassificationModel, **tables: DataFrame) -> str:
    """Save the encoding, the forest and any `tables` together, in place of what `run_dir` held; returns their folder.

    They are published once all are complete, so a save that fails leaves the earlier models in use.
    """
    spark = encoding.vocabulary.sparkSession
    version = new_version(run_dir)
    save_encoding(encoding, f"{version}/encoding")
    for name, table in tables.items():
        table.write.parquet(f"{version}/{name}")
    forest.save(f"{version}/forest")
    publish(spark, run_dir, version)
    return version


def load_models(run_dir: str, spark: SparkSession | None = None,
                kind: type = SlotForest) -> tuple[Encoding, SlotForest | RandomForestClassificationModel]:
    """Load the encoding and the forest, of the given kind, of the last complete `save_models`."""
    spark = spark or SparkSession.active()
    root = latest_version(spark, run_dir)
    return load_encoding(spark, f"{root}/encoding"), kind.load(f"{root}/forest")
