"""Scoring: live transactions through the saved encoding and forest.

Every matched transaction is returned, flagged or not.  Rows lacking
distance, amount or age cannot be encoded; they keep a NULL prediction in the
same pass instead of being split off and re-joined.  Unknown cards, merchants
and categories encode as all zeros, so scoring never fails on new values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions.parsing import parse_amount, parse_degrees
from ..operators import features as FE
from ..operators import forest as RF
from ..operators.enrich import card_dimension, enrich_history, enrich_live
from ..operators.joins import card_join
from ..operators.slot_forest import SlotForest, predict
from ..sources import tables
from ..sources.runs import checkpoint_root, new_run_dir
from ..sources.schemas import LIVE_COLUMNS, PREDICTION_COLUMNS
from .ingest import read_labelled_tables, stored_tables
from .training import ingested, labelled_rows, train_models, train_stored


def apply_models(enriched: DataFrame, encoding: FE.Encoding, forest: SlotForest) -> DataFrame:
    """Adds is_fraud: the predicted class as 1.0/0.0, NULL without numeric features."""
    scored = predict(forest, FE.with_places(encoding, enriched))
    return scored.withColumn("is_fraud", F.when(FE.has_numbers(), F.col("prediction")))


def score(cardholders: DataFrame, live: DataFrame, encoding: FE.Encoding,
          forest: SlotForest, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The predictions table for raw live transactions."""
    return apply_models(enrich_live(cardholders, live, as_of), encoding, forest).select(*PREDICTION_COLUMNS)


def write_predictions(predictions: DataFrame, path: str) -> None:
    predictions.write.mode("overwrite").parquet(path)


def score_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Score live_txns with the models saved under `run_dir` (trained here if none is given) and store the predictions."""
    run_dir = run_dir or train_models(spark, data_dir)[1]
    encoding, forest = RF.load_models(run_dir)
    path = f"{run_dir}/predictions"
    write_predictions(score(tables.cardholders(spark, data_dir), tables.live_txns(spark, data_dir),
                            encoding, forest), path)
    return spark.read.parquet(path)


def rescore_history(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Saved models applied to the whole labelled history: fraud caught per category."""
    if run_dir:
        history = enrich_history(tables.cardholders(spark, data_dir), tables.card_txns(spark, data_dir))
    else:
        tables_dir, run_dir = ingested(spark, data_dir), new_run_dir(spark, "model")
        train_stored(spark, tables_dir, run_dir)
        history = read_labelled_tables(spark, stored_tables(spark, tables_dir))
    encoding, forest = RF.load_models(run_dir)
    scored = apply_models(history.withColumnRenamed("is_fraud", "label"), encoding, forest)
    fraud, predicted = F.col("label") == 1, F.col("is_fraud")
    return (scored.groupBy("category").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(fraud, 1)).alias("fraud"),
                F.count(F.when(predicted.isNotNull(), 1)).alias("scored"),
                F.count(F.when(predicted == 1.0, 1)).alias("flagged"),
                F.count(F.when((predicted == 1.0) & fraud, 1)).alias("caught"))
            .withColumn("recall", F.when(F.col("fraud") > 0, F.col("caught") / F.col("fraud")).cast("double")))


def live_features(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Active vector slots of live rows under the saved (not refitted) encoding."""
    run_dir = run_dir or train_models(spark, data_dir)[1]
    encoding, _ = RF.load_models(run_dir)
    widths = encoding.block_widths()
    offsets = [sum(widths[:i]) for i in range(len(widths))]
    live = enrich_live(tables.cardholders(spark, data_dir), tables.live_txns(spark, data_dir))
    indexed = FE.with_indices(encoding, live.where(FE.has_numbers()))
    slots = [F.when(F.col(f"{c}_index") < w, (F.col(f"{c}_index") + o).cast("int"))
             for c, w, o in zip(encoding.categorical, widths, offsets)]
    return indexed.select(
        "trans_num",
        F.filter(F.array(*slots), lambda x: x.isNotNull()).alias("slots"),
        F.lit(encoding.vector_width()).cast("int").alias("width"),
        F.col("distance").cast("double").alias("distance"),
        F.col("amt").cast("double").alias("amt"),
        F.col("age").cast("double").alias("age"))


def quarantine_live(cardholders: DataFrame, live: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Live rows that get no prediction, with the first reason that applies.

    A row can be scored when its amount and merchant position parse and at
    least one listing of its card has a home position and an age.  That
    per-card fact is aggregated first, so the join adds no rows.
    """
    dim = card_dimension(cardholders, as_of)
    per_card = dim.where(F.col("cc_num").isNotNull()).groupBy("cc_num").agg(
        F.max(F.col("home_lat").isNotNull() & F.col("home_long").isNotNull() & F.col("age").isNotNull())
        .alias("_usable"))
    j = card_join(live, per_card, how="left", dim_rows=cardholders.count())
    features_ok = (parse_amount("amt").isNotNull() & parse_degrees("merch_lat").isNotNull()
                   & parse_degrees("merch_long").isNotNull() & F.col("_usable"))
    reason = (F.when(F.col("cc_num").isNull(), F.lit("null_card"))
              .when(F.col("_usable").isNull(), F.lit("unknown_card"))
              .when(~features_ok, F.lit("no_features")))
    return j.select(*LIVE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def live_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live quarantine table to its own folder and return it."""
    out = quarantine_live(tables.cardholders(spark, data_dir), tables.live_txns(spark, data_dir))
    path = new_run_dir(spark, "live-quarantine") + "/quarantine"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live values outside the training vocabulary, which encode as all zeros."""
    checkpoint_root(spark)
    vocab = FE.vocabulary(labelled_rows(spark, data_dir).where(F.col("side") == "train")) \
        .select("column_name", "value", F.lit(True).alias("_known")).checkpoint()
    live = FE.stacked_values(tables.live_txns(spark, data_dir))
    total = tables.live_txns(spark, data_dir).agg(F.count(F.lit(1)).alias("_total"), F.lit(1).alias("_k"))
    per_value = live.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    marked = card_join(per_value, vocab, key=["column_name", "value"], how="left")
    unseen = F.col("_known").isNull()
    per_column = marked.groupBy("column_name").agg(
        F.count(F.when(F.col("value").isNotNull(), 1)).alias("live_values"),
        F.count(F.when(F.col("value").isNotNull() & unseen, 1)).alias("unseen_values"),
        F.coalesce(F.sum(F.when(unseen, F.col("rows"))), F.lit(0)).alias("unseen_rows"))
    columns = spark.createDataFrame([(c,) for c in FE.CATEGORICAL], "column_name string")  # also without live rows
    per_column = columns.join(per_column, "column_name", "left").fillna(0)
    train_values = vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("train_values"))
    return (per_column.join(F.broadcast(train_values), "column_name", "left")
            .withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .select("column_name", F.coalesce("train_values", F.lit(0)).alias("train_values"),
                    "live_values", "unseen_values", F.col("unseen_rows").cast("bigint").alias("unseen_rows"),
                    F.try_divide("unseen_rows", "_total").cast("double").alias("unseen_share")))


LIVE_QUARANTINE_SQL = """
WITH dim AS (
  SELECT cc_num,
         bool_or({home_lat} IS NOT NULL AND {home_long} IS NOT NULL AND {age} IS NOT NULL) AS usable
  FROM cardholders WHERE cc_num IS NOT NULL GROUP BY cc_num)
SELECT * FROM (
  SELECT l.*, CASE WHEN l.cc_num IS NULL THEN 'null_card'
                   WHEN d.cc_num IS NULL THEN 'unknown_card'
                   WHEN {amt} IS NULL OR {mlat} IS NULL OR {mlong} IS NULL OR NOT d.usable THEN 'no_features'
              END AS reason
  FROM live_txns l LEFT JOIN dim d ON l.cc_num = d.cc_num) WHERE reason IS NOT NULL
"""


def _live_quarantine_sql() -> str:
    from . import reference_sql as R
    return LIVE_QUARANTINE_SQL.format(
        home_lat=R.degrees("lat"), home_long=R.degrees("long"), age=R.age("dob"),
        amt=R.amount("l.amt"), mlat=R.degrees("l.merch_lat"), mlong=R.degrees("l.merch_long"))


LIVE_QUARANTINE_SQL = _live_quarantine_sql()


def _vocabulary_sql(select: str) -> str:
    from .training import _STACKED, _over_training_rows
    return _over_training_rows(f", {_STACKED}\n{select}")


VOCABULARY_DRIFT_SQL = _vocabulary_sql("""
, live AS (SELECT 'cc_num' AS column_name, cc_num AS value FROM live_txns
           UNION ALL SELECT 'category', category FROM live_txns
           UNION ALL SELECT 'merchant', merchant FROM live_txns),
marked AS (SELECT l.column_name, l.value, v.value IS NOT NULL AS known
           FROM live l LEFT JOIN vocab v ON l.column_name = v.column_name AND l.value = v.value)
SELECT m.column_name,
       (SELECT count(*) FROM vocab v WHERE v.column_name = m.column_name) AS train_values,
       count(DISTINCT m.value) AS live_values,
       count(DISTINCT CASE WHEN NOT m.known THEN m.value END) AS unseen_values,
       count(*) FILTER (WHERE NOT m.known) AS unseen_rows,
       count(*) FILTER (WHERE NOT m.known) / (SELECT count(*) FROM live_txns) AS unseen_share
FROM marked m GROUP BY m.column_name""")


def _live_features_sql() -> str:
    from . import reference_sql as R
    from .derivations import LIVE_ENRICH_SQL
    from .training import _LAYOUT
    return _vocabulary_sql(f""",{_LAYOUT},
enriched AS ({LIVE_ENRICH_SQL.replace('WITH card_dim', 'WITH card_dim2').replace('JOIN card_dim c', 'JOIN card_dim2 c')}),
scored AS (SELECT * FROM enriched WHERE distance IS NOT NULL AND amt IS NOT NULL AND age IS NOT NULL)
SELECT s.trans_num,
       list_filter([
         (SELECT l."offset" + v.index FROM vocab v JOIN layout l USING (column_name)
          WHERE v.column_name = 'cc_num' AND v.value = s.cc_num),
         (SELECT l."offset" + v.index FROM vocab v JOIN layout l USING (column_name)
          WHERE v.column_name = 'category' AND v.value = s.category),
         (SELECT l."offset" + v.index FROM vocab v JOIN layout l USING (column_name)
          WHERE v.column_name = 'merchant' AND v.value = s.merchant)], lambda x: x IS NOT NULL) AS slots,
       (SELECT total FROM total) + 3 AS width,
       CAST(s.distance AS DOUBLE) AS distance, CAST(s.amt AS DOUBLE) AS amt, CAST(s.age AS DOUBLE) AS age
FROM scored s""")


LIVE_FEATURES_SQL = _live_features_sql()
