"""Training and evaluation of the fraud classifier.

Order of work (each step sees only what it may):

1. split labelled rows 70/30 by a hash of trans_num;
2. fit the feature encoding on all training-side rows;
3. keep every fraud row and a 3.95% hash sample of non-fraud rows that have
   distance, amount and age, and fit the forest on them;
4. evaluate on the test side, at its natural fraud rate.

Training reads the fraud and non-fraud tables that ingest wrote, and counts of
feature values are kept per day beside them.  The rebalanced training set (every
fraud row plus 3.95% of the rest) is checkpointed to the shared checkpoint folder
before the forest's repeated passes so that a lost executor does not replay the
join.  Test predictions are checkpointed once and every metric is aggregated from
them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions.hashing import SAMPLE_SALT
from ..operators import features as FE
from ..operators import forest as RF
from ..operators import slot_forest as SF
from ..operators.daily_counts import refresh_counts
from ..operators.joins import card_join
from ..operators.sampling import NONFRAUD_RATE, rebalance, sample_rows, with_fold, with_side
from ..sources import tables
from ..sources.runs import checkpoint_root, new_run_dir
from .ingest import enriched_history, ingest, read_labelled_tables, stored_tables, to_training_layout


@dataclass
class Settings:
    encoding: str = "mixed"
    rate: float = NONFRAUD_RATE
    trees: int = RF.TREES
    depth: int = RF.DEPTH
    bins: int = RF.BINS
    seed: int = RF.SEED
    categorical: tuple[str, ...] = FE.CATEGORICAL


@dataclass
class Trained:
    encoding: FE.Encoding
    forest: SF.SlotForest
    settings: Settings
    fitted_rows: int


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training layout of the enriched history, with its train/test side."""
    return with_side(to_training_layout(enriched_history(spark, data_dir)))


@dataclass
class FittingRows:
    """Rebalanced rows in the places of an encoding, ready for one or more forests."""
    encoding: FE.Encoding
    rows: DataFrame
    points: list
    count: int


def fitting_rows(encoding: FE.Encoding, train_side: DataFrame, settings: Settings) -> FittingRows:
    """Rebalance the training side, encode and store it, and find the split points of its numbers."""
    checkpoint_root(train_side.sparkSession)
    parts = int(train_side.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = SF.numbered_draws(rebalance(train_side.where(FE.has_numbers()), settings.rate), ("trans_num", *FE.FEATURES, "label"), parts)
    rows = FE.with_places(encoding, drawn).select("places", "label", "draw").checkpoint()
    points = SF.split_points(rows, len(encoding.categorical), len(encoding.categorical + encoding.numeric), settings.bins)
    return FittingRows(encoding, rows, points, rows.count())


def grow(fitting: FittingRows, settings: Settings) -> Trained:
    """Fit the forest on stored rows."""
    forest = SF.fit(fitting.rows, fitting.encoding, fitting.points, settings.trees, settings.depth, settings.seed)
    return Trained(fitting.encoding, forest, settings, fitting.count)


def fit_forest(encoding: FE.Encoding, train_side: DataFrame, settings: Settings) -> Trained:
    """Rebalance the training side, encode it and fit the forest."""
    return grow(fitting_rows(encoding, train_side, settings), settings)


def fit(train_side: DataFrame, settings: Settings | None = None, counts: DataFrame | None = None) -> Trained:
    """Fit encoding and forest; `counts` may hold the training side's value counts already."""
    settings = settings or Settings()
    encoding = FE.fit_encoding(train_side, settings.encoding, settings.categorical, counts=counts)
    return fit_forest(encoding, train_side, settings)


def score_rows(models: Trained, rows: DataFrame) -> DataFrame:
    """Rows with distance, amount and age, plus probability and prediction."""
    return SF.predict(models.forest, FE.with_places(models.encoding, rows.where(FE.has_numbers())))


def placed(encoding: FE.Encoding, rows: DataFrame) -> DataFrame:
    """Rows with distance, amount and age in the places of an encoding: trans_num, label and places."""
    return FE.with_places(encoding, rows.where(FE.has_numbers())).select("trans_num", "label", "places")


def predicted(forest: SF.SlotForest, rows: DataFrame) -> DataFrame:
    """Predictions (trans_num, label, probability, prediction) for `placed` rows, checkpointed."""
    p = SF.predict(forest, rows).select("trans_num", "label", F.col("fraud_probability").alias("probability"), "prediction")
    checkpoint_root(p.sparkSession)
    return p.checkpoint()


def held_out(models: Trained, test_side: DataFrame) -> DataFrame:
    """Test predictions (trans_num, label, probability, prediction), checkpointed."""
    return predicted(models.forest, placed(models.encoding, test_side))


def _sides(spark, data_dir):
    rows = labelled_rows(spark, data_dir)
    return rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")


def _written(rows: DataFrame) -> DataFrame:
    """Rows that several fits read, written once to the shared folder."""
    path = new_run_dir(rows.sparkSession, "rows")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _written_sides(spark, data_dir):
    rows = _written(labelled_rows(spark, data_dir))
    return rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")


def stored_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test side of the tables that ingest wrote to `tables_dir`."""
    history = read_labelled_tables(spark, stored_tables(spark, tables_dir))
    rows = with_side(to_training_layout(history, "trans_time"))
    return rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")


def ingested(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> str:
    """Run ingest over the raw tables of `data_dir`; returns the folder with its tables."""
    out = new_run_dir(spark, "ingest")
    ingest(tables.cardholders(spark, data_dir), tables.card_txns(spark, data_dir), out, as_of, with_quarantine=False)
    return out


def train_stored(spark: SparkSession, tables_dir: str, run_dir: str,
                 settings: Settings | None = None) -> tuple[Trained, DataFrame]:
    """Fit on the tables that ingest wrote and save both models together; returns them and the test side."""
    settings = settings or Settings()
    train_side, test_side = stored_sides(spark, tables_dir)
    columns, _ = FE.encoding_columns(settings.encoding, settings.categorical)
    counts = refresh_counts(train_side, f"{tables_dir.rstrip('/')}/value_counts/{'-'.join(columns)}", columns)
    models = fit(train_side, settings, counts)
    RF.save_models(run_dir, models.encoding, models.forest)
    return models, test_side


def train_models(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                 settings: Settings | None = None) -> tuple[Trained, str]:
    """Ingest the raw tables, fit on the training side and save both models under one run folder."""
    run_dir = run_dir or new_run_dir(spark, "model")
    models, _ = train_stored(spark, ingested(spark, data_dir), run_dir, settings)
    return models, run_dir


def train(spark: SparkSession, data_dir: str, run_dir: str | None = None,
          settings: Settings | None = None, as_of: str = DEFAULT_AS_OF) -> tuple[Trained, DataFrame, str]:
    """As `train_models`, and return test predictions too; ages are those on the day `as_of`."""
    run_dir = run_dir or new_run_dir(spark, "model")
    models, test_side = train_stored(spark, ingested(spark, data_dir, as_of), run_dir, settings)
    return models, held_out(models, test_side), run_dir


def _spark_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


FIT_PARALLELISM = 3


def _each(spark: SparkSession, fn, items, parallelism: int = FIT_PARALLELISM) -> DataFrame:
    """Union of fn(item) over items, running independent fits as concurrent jobs.

    Each fit is a set of ordinary Spark jobs; like MLlib's CrossValidator, the
    driver submits up to `parallelism` of them at once so that small fits
    share the cluster instead of queueing.  Results keep the order of items.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(inheritable_thread_target(spark)(fn), items))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ----- queries -----------------------------------------------------------------


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, predictions, _ = train(spark, data_dir)
    return RF.confusion(predictions)


def row_sample(spark: SparkSession, data_dir: str, fraction: float = NONFRAUD_RATE) -> DataFrame:
    return sample_rows(tables.card_txns(spark, data_dir), fraction)


def class_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance(to_training_layout(enriched_history(spark, data_dir)))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(spark, data_dir).select("trans_num", "label", "side")


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    train_side, _ = _sides(spark, data_dir)
    return FE.vocabulary(train_side)


def _slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows, the training vocabulary (checkpointed: it is counted, joined
    and measured) and the width of each block."""
    rows = labelled_rows(spark, data_dir)
    checkpoint_root(spark)
    vocab = FE.vocabulary(rows.where(F.col("side") == "train")).checkpoint()
    widths = vocab.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("width"))
    return rows, vocab, widths


def _active_slots(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """(trans_num, column_name, value, slot) of each row and column; slot is NULL outside the vocabulary.

    Each column has its own join, so small vocabularies are broadcast however many cards there are.
    """
    for c in FE.CATEGORICAL:
        lookup = vocab.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("index").alias(f"{c}_slot"))
        rows = card_join(rows, lookup, key=c, how="left")
    triples = ", ".join(f"'{c}', `{c}`, `{c}_slot`" for c in FE.CATEGORICAL)
    return rows.selectExpr("trans_num", f"stack({len(FE.CATEGORICAL)}, {triples}) AS (column_name, value, slot)")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, vocab, widths = _slots(spark, data_dir)
    return (_active_slots(rows, vocab).join(F.broadcast(widths), "column_name", "left")
            .select("trans_num", "column_name", "value", "slot",
                    F.coalesce("width", F.lit(0)).alias("width")))


def _offsets(widths: DataFrame) -> DataFrame:
    """Block offset of each categorical column, in vector order (three rows)."""
    order = F.array_position(F.array(*[F.lit(c) for c in FE.CATEGORICAL]), F.col("column_name"))
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return widths.withColumn("offset", F.coalesce(F.sum("width").over(w), F.lit(0)).cast("int"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, vocab, widths = _slots(spark, data_dir)
    rows = rows.where(FE.has_numbers())
    layout = F.broadcast(_offsets(widths))
    total = layout.agg(F.sum("width").cast("int").alias("total"), F.lit(1).alias("_k"))
    cats = (_active_slots(rows, vocab).where(F.col("slot").isNotNull())
            .join(layout, "column_name")
            .select("trans_num", (F.col("offset") + F.col("slot")).cast("int").alias("slot"),
                    F.lit(1.0).alias("value")))
    nums = ", ".join(f"{i}, CAST(`{c}` AS DOUBLE)" for i, c in enumerate(FE.NUMERIC))
    numeric = (rows.selectExpr("trans_num", f"stack({len(FE.NUMERIC)}, {nums}) AS (pos, value)")
               .where(F.col("value") != 0)
               .withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
               .select("trans_num", (F.col("total") + F.col("pos")).cast("int").alias("slot"), "value"))
    return cats.unionByName(numeric)


def categorical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    train_side, _ = _sides(spark, data_dir)
    fit_rows = train_side.where(FE.has_numbers() & F.col("cc_num").isNotNull()
                                & F.col("category").isNotNull() & F.col("merchant").isNotNull())
    counts = fit_rows.agg(*[F.count_distinct(c).alias(c) for c in FE.FEATURES])
    widths = [f"(`{c}` - 1)" for c in FE.FEATURES]
    parts = []
    for i, c in enumerate(FE.FEATURES):
        offset = " + ".join(widths[:i]) or "0"
        parts.append(f"'{c}', CAST(`{c}` AS BIGINT), CAST(`{c}` - 1 AS BIGINT), CAST({offset} AS BIGINT)")
    return counts.selectExpr(
        f"stack({len(FE.FEATURES)}, {', '.join(parts)}) AS (column_name, values, block_width, offset)")


def forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    models, _ = train_models(spark, data_dir)
    f = models.forest
    rows = [(i, t.numNodes, t.depth, float(w)) for i, (t, w) in enumerate(zip(f.trees, f.treeWeights))]
    return _spark_rows(spark, rows, "tree int, nodes int, depth int, weight double")


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    _, predictions, _ = train(spark, data_dir)
    return predictions


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of a fixed rule (far and large) on the test side."""
    _, test_side = _sides(spark, data_dir)
    rule = F.when((F.col("distance") > 100) & (F.col("amt") > 200), 1).otherwise(0)
    return RF.confusion(test_side.withColumn("prediction", rule))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions before and after a save and a reload in a new session."""
    tables_dir, run_dir = ingested(spark, data_dir), new_run_dir(spark, "model")
    models, _ = train_stored(spark, tables_dir, run_dir)
    RF.save_models(run_dir, models.encoding, models.forest)
    other = spark.newSession()
    encoding, forest = RF.load_models(run_dir, other)
    _, test_side = stored_sides(other, tables_dir)
    rows = test_side.where(FE.has_numbers())
    first = SF.predict(models.forest, FE.with_places(models.encoding, rows)).select(
        "trans_num", "cc_num", "category", "merchant", "distance", "amt", "age",
        F.col("fraud_probability").alias("probability_before"),
        F.col("prediction").alias("prediction_before"))
    second = SF.predict(forest, FE.with_places(encoding, first))
    return second.select("trans_num", "probability_before",
                         F.col("fraud_probability").alias("probability_after"),
                         "prediction_before", F.col("prediction").alias("prediction_after"))


def _auc(predictions: DataFrame, metric: str) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                       metricName=metric, numBins=0)
    return ev.evaluate(predictions.withColumn("label", F.col("label").cast("double")))


def quality_summary(predictions: DataFrame) -> DataFrame:
    """n, positives, precision, recall, f1 and both curve areas of test predictions."""
    p, y = F.col("prediction"), F.col("label")
    counts = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(y == 1, 1)).alias("positives"),
        F.count(F.when((p == 1) & (y == 1), 1)).alias("tp"),
        F.count(F.when(p == 1, 1)).alias("flagged"))
    totals = counts.first()
    has_both = 0 < totals["positives"] < totals["n"]
    roc = _auc(predictions, "areaUnderROC") if has_both else None
    pr = _auc(predictions, "areaUnderPR") if has_both else None
    precision = F.when(F.col("flagged") > 0, F.col("tp") / F.col("flagged"))
    recall = F.when(F.col("positives") > 0, F.col("tp") / F.col("positives"))
    return counts.select(
        "n", "positives", precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
        .cast("double").alias("f1"),
        F.lit(roc).cast("double").alias("auc_roc"), F.lit(pr).cast("double").alias("auc_pr"))


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    _, predictions, _ = train(spark, data_dir)
    return quality_summary(predictions)


THRESHOLD_STEPS = 20  # thresholds k / 20 for k = 1 .. 19


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged rows, precision and recall at thresholds 0.05 .. 0.95.

    Each row is counted once, under the highest threshold it reaches; the
    per-threshold totals are suffix sums over at most 20 groups.
    """
    _, predictions, _ = train(spark, data_dir)
    steps, prob = THRESHOLD_STEPS, F.col("probability")
    k = F.floor(prob * steps).cast("int")
    k = F.when((k + 1) / F.lit(float(steps)) <= prob, k + 1).when(k / F.lit(float(steps)) > prob, k - 1).otherwise(k)
    per_step = predictions.groupBy(F.least(k, F.lit(steps - 1)).alias("k")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("label") == 1, 1)).alias("fraud"))
    grid = spark.range(1, steps).select(F.col("id").cast("int").alias("k"))
    positives = predictions.agg(F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
                                F.lit(1).alias("_k"))
    above = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sweep = (grid.join(F.broadcast(per_step), "k", "full_outer")
             .select("k", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("fraud", F.lit(0)).alias("fraud"))
             .withColumn("flagged", F.sum("rows").over(above))
             .withColumn("tp", F.sum("fraud").over(above))
             .where((F.col("k") >= 1) & (F.col("k") < steps)))
    return (sweep.withColumn("_k", F.lit(1)).join(F.broadcast(positives), "_k")
            .select((F.col("k") / F.lit(float(steps))).alias("threshold"),
                    F.col("flagged").cast("bigint").alias("flagged"), F.col("tp").cast("bigint").alias("tp"),
                    F.when(F.col("flagged") > 0, F.col("tp") / F.col("flagged")).cast("double").alias("precision"),
                    F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).cast("double")
                    .alias("recall")))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each input feature, summed over its slots."""
    models, _ = train_models(spark, data_dir)
    names = models.encoding.categorical + models.encoding.numeric
    rows = [(name, float(share)) for name, share in zip(names, models.forest.importances(len(names)))]
    return _spark_rows(spark, rows, "feature string, importance double")


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    _, predictions, _ = train(spark, data_dir)
    b = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return predictions.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
        F.avg(F.when(F.col("label") == 1, 1.0).otherwise(0.0)).alias("fraud_rate"))


def _recall(predictions: DataFrame) -> DataFrame:
    p, y = F.col("prediction"), F.col("label")
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        (F.count(F.when(p == y, 1)) / F.count(F.lit(1))).cast("double").alias("accuracy"),
        F.when(F.count(F.when(y == 1, 1)) > 0,
               F.count(F.when((p == 1) & (y == 1), 1)) / F.count(F.when(y == 1, 1))).cast("double")
        .alias("recall"),
        F.when(F.count(F.when(p == 1, 1)) > 0,
               F.count(F.when((p == 1) & (y == 1), 1)) / F.count(F.when(p == 1, 1))).cast("double")
        .alias("precision"),
        F.count(F.when(y == 1, 1)).alias("positives"),
        F.count(F.when(p == 1, 1)).alias("flagged"),
        F.count(F.when((p == 1) & (y == 1), 1)).alias("caught"))


def encoding_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    train_side, test_side = _written_sides(spark, data_dir)
    return _encoding_compare(spark, train_side, test_side)


def _encoding_compare(spark, train_side, test_side) -> DataFrame:

    def one(name: str) -> DataFrame:
        models = fit(train_side, Settings(encoding=name))
        predictions = held_out(models, test_side)
        width = models.encoding.vector_width()
        return _recall(predictions).select(F.lit(name).alias("encoding"), F.lit(width).cast("bigint").alias("width"),
                                           "n", "accuracy", "recall").checkpoint()

    return _each(spark, one, ["mixed", "categorical"])


def forest_grid_search(spark: SparkSession, data_dir: str, trees=(10, 20, 50), depths=(3, 5, 8)) -> DataFrame:
    train_side, test_side = _written_sides(spark, data_dir)
    return _grid(spark, train_side, test_side, trees, depths)


def _grid(spark, train_side, test_side, trees, depths) -> DataFrame:
    fitting = fitting_rows(FE.fit_encoding(train_side), train_side, Settings())
    test_rows = placed(fitting.encoding, test_side).checkpoint()  # encoded once for all forests

    def one(setting) -> DataFrame:
        t, d = setting
        predictions = predicted(grow(fitting, Settings(trees=t, depth=d)).forest, test_rows)
        totals = predictions.agg(F.count(F.lit(1)).alias("n"),
                                 F.count(F.when(F.col("label") == 1, 1)).alias("positives")).first()
        has_both = 0 < totals["positives"] < totals["n"]
        roc = _auc(predictions, "areaUnderROC") if has_both else None
        return _recall(predictions).select(
            F.lit(t).cast("int").alias("trees"), F.lit(d).cast("int").alias("depth"), "n", "accuracy",
            "recall", F.lit(roc).cast("double").alias("auc_roc")).checkpoint()

    settings = [(t, d) for t in trees for d in depths]
    return _each(spark, one, settings, len(settings))  # they share the stored rows, so all can grow at once


@dataclass
class SharedRows:
    """What the fits on different parts of one history share: value counts of each part and the rebalanced rows."""
    counts: DataFrame
    sample: DataFrame

    def fit(self, chosen: Column) -> Trained:
        """As `fit` on the rows of the `chosen` parts."""
        counts = self.counts.where(chosen).groupBy("column_name", "value").agg(F.sum("count").alias("count"))
        return fit(self.sample.where(chosen), counts=counts)


def shared_rows(rows: DataFrame, part: str) -> SharedRows:
    """Count values once for each value of the column `part` and store the rebalanced rows once."""
    return SharedRows(_written(FE.value_counts(rows, by=(part,))), _written(rebalance(rows.where(FE.has_numbers()))))


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    rows = _written(with_fold(to_training_layout(enriched_history(spark, data_dir)), folds))
    return _cross_validate(spark, rows, folds)


def _cross_validate(spark, rows, folds) -> DataFrame:
    shared = shared_rows(rows, "fold")

    def one(k: int) -> DataFrame:
        models = shared.fit(F.col("fold") != k)
        predictions = held_out(models, rows.where(F.col("fold") == k))
        return _recall(predictions).select(F.lit(k).cast("int").alias("fold"), "n", "positives",
                                           "accuracy", "recall").checkpoint()

    return _each(spark, one, list(range(folds)))


BACKTEST_CUTOFFS = ("2024-05-27", "2024-06-03", "2024-06-10", "2024-06-17")


def rolling_backtest(spark: SparkSession, data_dir: str, cutoffs=BACKTEST_CUTOFFS) -> DataFrame:
    """Train on history before each cutoff, score the following seven days."""
    history = enriched_history(spark, data_dir).where(F.col("trans_time").isNotNull())
    rows = _written(to_training_layout(history, "trans_time"))
    return _backtest(spark, rows, cutoffs)


def _backtest(spark, rows, cutoffs) -> DataFrame:
    ordered = sorted(cutoffs)
    passed = reduce(add, [(F.col("trans_time") >= F.lit(c).cast("timestamp_ntz")).cast("int") for c in ordered])
    shared = shared_rows(rows.withColumn("passed", passed).where(F.col("passed") < len(ordered)), "passed")

    def one(cutoff: str) -> DataFrame:
        start = F.lit(cutoff).cast("timestamp_ntz")
        end = (F.lit(cutoff).cast("date") + F.expr("INTERVAL 7 DAYS")).cast("timestamp_ntz")
        models = shared.fit(F.col("passed") <= ordered.index(cutoff))
        week = rows.where((F.col("trans_time") >= start) & (F.col("trans_time") < end))
        predictions = held_out(models, week)
        return _recall(predictions).select(
            F.lit(cutoff).cast("date").alias("cutoff"), F.col("n").alias("test_rows"),
            F.col("positives").alias("fraud"), "flagged", "caught", "accuracy").checkpoint()

    return _each(spark, one, list(cutoffs))


SWEEP_RATES = (0.01, 0.0395, 0.1, 0.25, 1.0)


def rebalance_sweep(spark: SparkSession, data_dir: str, rates=SWEEP_RATES) -> DataFrame:
    train_side, test_side = _written_sides(spark, data_dir)
    return _sweep(spark, train_side, test_side, rates)


def _sweep(spark, train_side, test_side, rates) -> DataFrame:
    encoding = FE.fit_encoding(train_side)
    test_rows = placed(encoding, test_side).checkpoint()  # encoded once for all forests

    def one(rate: float) -> DataFrame:
        models = fit_forest(encoding, train_side, Settings(rate=rate))
        predictions = predicted(models.forest, test_rows)
        return _recall(predictions).select(
            F.lit(rate).cast("double").alias("rate"),
            F.lit(models.fitted_rows).cast("bigint").alias("training_rows"),
            "n", "precision", "recall", "accuracy").checkpoint()

    return _each(spark, one, list(rates))


_HASH = "CAST(concat('0x', substr(md5(concat('{salt}', trans_num)), 1, 8)) AS BIGINT) / 4294967296"

ROW_SAMPLE_SQL = f"SELECT * FROM card_txns WHERE {_HASH.format(salt=SAMPLE_SALT)} < 0.0395"

_TRAINING = """
WITH {history},
rows AS (
  SELECT trans_num, cc_num, category, merchant, distance, amt, age, is_fraud AS label,
         CASE WHEN {split} < 0.7 THEN 'train' ELSE 'test' END AS side
  FROM history)
{select}"""


def _over_training_rows(select: str) -> str:
    from .reference_sql import ENRICHED_HISTORY
    return _TRAINING.format(history=ENRICHED_HISTORY.strip(), split=_HASH.format(salt="split:"), select=select)


CLASS_REBALANCE_SQL = _over_training_rows(
    "SELECT trans_num, cc_num, category, merchant, distance, amt, age, label FROM rows "
    f"WHERE label = 1 OR (label = 0 AND {_HASH.format(salt=SAMPLE_SALT)} < 0.0395)")

TRAIN_TEST_SPLIT_SQL = _over_training_rows("SELECT trans_num, label, side FROM rows")

_STACKED = """stacked AS (
  SELECT trans_num, side, 'cc_num' AS column_name, cc_num AS value FROM rows
  UNION ALL SELECT trans_num, side, 'category', category FROM rows
  UNION ALL SELECT trans_num, side, 'merchant', merchant FROM rows),
vocab AS (
  SELECT column_name, value, count(*) AS count,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS index
  FROM stacked WHERE side = 'train' AND value IS NOT NULL GROUP BY column_name, value)"""

STRING_INDEX_SQL = _over_training_rows(f", {_STACKED}\nSELECT column_name, value, count, index FROM vocab")

ONE_HOT_SQL = _over_training_rows(f""", {_STACKED},
widths AS (SELECT column_name, CAST(count(*) AS INTEGER) AS width FROM vocab GROUP BY column_name)
SELECT s.trans_num, s.column_name, s.value, v.index AS slot, coalesce(w.width, 0) AS width
FROM stacked s LEFT JOIN vocab v ON s.column_name = v.column_name AND s.value = v.value
LEFT JOIN widths w ON s.column_name = w.column_name""")

EVALUATE_ACCURACY_SQL = _over_training_rows("""
SELECT n, CAST(right_ AS DOUBLE) / n AS accuracy, 1 - CAST(right_ AS DOUBLE) / n AS test_error, tp, fp, tn, fn
FROM (SELECT count(*) AS n,
             count(*) FILTER (WHERE p = label) AS right_,
             count(*) FILTER (WHERE p = 1 AND label = 1) AS tp, count(*) FILTER (WHERE p = 1 AND label = 0) AS fp,
             count(*) FILTER (WHERE p = 0 AND label = 0) AS tn, count(*) FILTER (WHERE p = 0 AND label = 1) AS fn
      FROM (SELECT label, CASE WHEN distance > 100 AND amt > 200 THEN 1 ELSE 0 END AS p
            FROM rows WHERE side = 'test'))""")

CATEGORICAL_ENCODING_SQL = _over_training_rows("""
, fit AS (SELECT * FROM rows WHERE side = 'train' AND cc_num IS NOT NULL AND category IS NOT NULL
          AND merchant IS NOT NULL AND distance IS NOT NULL AND amt IS NOT NULL AND age IS NOT NULL),
c AS (SELECT count(DISTINCT cc_num) a, count(DISTINCT category) b, count(DISTINCT merchant) c,
             count(DISTINCT distance) d, count(DISTINCT amt) e, count(DISTINCT age) f FROM fit)
SELECT * FROM (
  SELECT 'cc_num' AS column_name, a AS values, a - 1 AS block_width, 0 AS offset FROM c
  UNION ALL SELECT 'category', b, b - 1, a - 1 FROM c
  UNION ALL SELECT 'merchant', c, c - 1, a - 1 + b - 1 FROM c
  UNION ALL SELECT 'distance', d, d - 1, a - 1 + b - 1 + c - 1 FROM c
  UNION ALL SELECT 'amt', e, e - 1, a - 1 + b - 1 + c - 1 + d - 1 FROM c
  UNION ALL SELECT 'age', f, f - 1, a - 1 + b - 1 + c - 1 + d - 1 + e - 1 FROM c)""")

_LAYOUT = """
widths AS (SELECT column_name, count(*) AS width FROM vocab GROUP BY column_name),
layout AS (
  SELECT column_name, width,
         CAST(CASE column_name WHEN 'cc_num' THEN 0
              WHEN 'category' THEN (SELECT width FROM widths WHERE column_name = 'cc_num')
              ELSE (SELECT sum(width) FROM widths WHERE column_name IN ('cc_num', 'category')) END AS INTEGER)
           AS "offset"
  FROM widths),
total AS (SELECT CAST(sum(width) AS INTEGER) AS total FROM widths)"""

ASSEMBLE_FEATURES_SQL = _over_training_rows(f""", {_STACKED},{_LAYOUT},
scored AS (SELECT * FROM rows WHERE distance IS NOT NULL AND amt IS NOT NULL AND age IS NOT NULL)
SELECT s.trans_num, CAST(l."offset" + v.index AS INTEGER) AS slot, 1.0 AS value
FROM (SELECT trans_num, 'cc_num' AS column_name, cc_num AS value FROM scored
      UNION ALL SELECT trans_num, 'category', category FROM scored
      UNION ALL SELECT trans_num, 'merchant', merchant FROM scored) s
JOIN vocab v ON s.column_name = v.column_name AND s.value = v.value
JOIN layout l ON s.column_name = l.column_name
UNION ALL
SELECT trans_num, CAST(total + pos AS INTEGER) AS slot, value FROM (
  SELECT trans_num, 0 AS pos, CAST(distance AS DOUBLE) AS value FROM scored
  UNION ALL SELECT trans_num, 1, CAST(amt AS DOUBLE) FROM scored
  UNION ALL SELECT trans_num, 2, CAST(age AS DOUBLE) FROM scored), total
WHERE value <> 0""")
