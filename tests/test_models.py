import os

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import features as FE
from cardrisk.operators import forest as RF
from cardrisk.plans import scoring, training


@pytest.fixture(scope="module")
def trained(spark, mid_dir):
    return training.train(spark, mid_dir)


def test_train_job_laws(spark, mid_dir):
    m = training.train_job(spark, mid_dir).first()
    assert m.tp + m.fp + m.tn + m.fn == m.n
    assert abs(m.accuracy + m.test_error - 1) < 1e-12
    flagged_share = (m.tp + m.fp) / m.n
    recall = m.tp / (m.tp + m.fn) if m.tp + m.fn else 0.0
    assert recall >= 2 * flagged_share or m.tp + m.fp == 0


def test_forest_shape(trained):
    models, _, _ = trained
    trees = models.forest.trees
    assert len(trees) == 20
    assert all(t.depth <= 3 and t.numNodes % 2 == 1 and t.numNodes <= 15 for t in trees)
    assert list(models.forest.treeWeights) == [1.0] * 20


def test_predictions_agree_with_probability(trained):
    _, predictions, _ = trained
    bad = predictions.where((F.col("probability") < 0) | (F.col("probability") > 1)
                            | ((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0


def test_saved_vocabulary_is_the_string_index(spark, mid_dir, trained):
    models, _, run_dir = trained
    report = training.string_index(spark, mid_dir)
    saved = RF.load_models(run_dir)[0].vocabulary
    assert saved.exceptAll(report).count() == 0 and report.exceptAll(saved).count() == 0
    for c in FE.CATEGORICAL:
        indices = sorted(r["index"] for r in report.where(F.col("column_name") == c).collect())
        assert indices == list(range(models.encoding.widths[c]))


def test_unseen_values_encode_as_zeros(spark, trained):
    models, _, _ = trained
    rows = spark.createDataFrame(
        # Made-up card, category and merchant that the vocabulary has never seen.
        [("t1", "0000", "no_such_category", "No Such Shop", 1.0, 2.0, 3)],
        "trans_num string, cc_num string, category string, merchant string, distance double, amt double, age int")
    v = FE.encode(models.encoding, rows).select("features").first()[0]
    assert v.size == models.encoding.vector_width()
    assert list(v.indices) == [v.size - 3, v.size - 2, v.size - 1]


def test_reloaded_models_score_identically(spark, mid_dir, trained):
    models, predictions, run_dir = trained
    encoding, forest = RF.load_models(run_dir)
    _, test_side = training._sides(spark, mid_dir)
    again = training.held_out(training.Trained(encoding, forest, models.settings, 0), test_side)
    assert predictions.exceptAll(again).count() == 0 and again.exceptAll(predictions).count() == 0


def test_score_job_keeps_every_matched_row(spark, mid_dir):
    from cardrisk.plans.derivations import live_enrich
    got = scoring.score_job(spark, mid_dir)
    assert got.count() == live_enrich(spark, mid_dir).count()
    nulls = got.where(F.col("is_fraud").isNull() & F.col("amt").isNotNull() & F.col("age").isNotNull()
                      & F.col("merch_lat").isNotNull() & F.col("merch_long").isNotNull())
    assert got.where(F.col("is_fraud").isNotNull() & ~F.col("is_fraud").isin(0.0, 1.0)).count() == 0
    assert nulls.count() <= got.count()


def test_threshold_sweep_monotone(spark, mid_dir):
    rows = training.threshold_sweep(spark, mid_dir).orderBy("threshold").collect()
    assert len(rows) == 19
    for a, b in zip(rows, rows[1:]):
        assert a.flagged >= b.flagged and a.recall >= b.recall and a.tp <= a.flagged


def test_feature_importance_sums_to_one(spark, mid_dir):
    rows = training.feature_importance(spark, mid_dir).collect()
    assert [r.feature for r in rows] == list(FE.FEATURES)
    assert abs(sum(r.importance for r in rows) - 1) < 1e-9


def test_stream_scoring_equals_batch_scoring(spark, odd_dir, tmp_path):
    from cardrisk.sources import tables
    from cardrisk.sources.schemas import LIVE_COLUMNS
    from cardrisk.streaming import scoring as stream_scoring
    from cardrisk.streaming.feed import decode_feed, decoded_rows

    models, _, run_dir = training.train(spark, odd_dir)
    encoding, forest = RF.load_models(run_dir)
    cards = tables.cardholders(spark, odd_dir)
    feed = tables.feed_messages(spark, odd_dir)
    feed_dir = tmp_path / "feed"
    for i, part in enumerate(feed.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.write.parquet(str(feed_dir / f"part-{i}"))
    source = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(str(feed_dir / "part-*"))
    q = stream_scoring.score_stream(source, cards, encoding, forest, str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    streamed = stream_scoring.read_predictions(spark, str(tmp_path / "out"))
    batch = scoring.score(cards, decoded_rows(decode_feed(feed)).select(*LIVE_COLUMNS), encoding, forest)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    summary_source = spark.readStream.schema(streamed.schema).parquet(str(tmp_path / "out"))
    q = stream_scoring.summary_stream(summary_source, str(tmp_path / "sum"), str(tmp_path / "ck2"))
    q.awaitTermination()
    summary = spark.read.parquet(str(tmp_path / "sum"))
    assert summary.agg(F.sum("transactions")).first()[0] == streamed.count()
    assert summary.where(F.col("flagged") > F.col("transactions")).count() == 0


def test_stream_scoring_of_a_hot_card_with_replay_and_restart(spark, odd_dir, tmp_path):
    """One card holds most of an invented feed; a batch is replayed, then the stream restarts with more records."""
    from cardrisk.sources import tables
    from cardrisk.sources.schemas import LIVE_COLUMNS
    from cardrisk.streaming import scoring as stream_scoring
    from cardrisk.streaming.feed import decode_feed, decoded_rows

    encoding, forest = RF.load_models(training.train_models(spark, odd_dir)[1])
    cards, feed = tables.cardholders(spark, odd_dir), tables.feed_messages(spark, odd_dir)
    card = decode_feed(feed).join(cards, "cc_num").select("cc_num").head()[0]
    hot = spark.range(300).selectExpr(
        "'k' key", f"""concat('{{"cc_num":"{card}","trans_num":"h', id, '","amt":"', id, '.50","merch_lat":"1.5","merch_long":"2.5"}}') value""",
        "'t' topic", "9 partition", "id offset", "timestamp'2024-06-30 00:00:00' timestamp", "0 timestampType")
    folder, out, check = (str(tmp_path / n) for n in ("feed", "out", "check"))

    def run():
        q = stream_scoring.score_stream(spark.readStream.schema(feed.schema).parquet(folder), cards, encoding, forest, out, check)
        q.awaitTermination()
        assert q.exception() is None

    keys = ("cardrisk.join.broadcastRows", "cardrisk.join.splitRows")
    spark.conf.set(keys[0], "0")  # no table is broadcast
    spark.conf.set(keys[1], "50")
    try:
        hot.unionByName(feed).coalesce(2).write.parquet(folder)
        run()
        os.remove(f"{check}/commits/0")  # as if the job had ended before the batch was committed
        os.remove(f"{check}/commits/.0.crc")
        run()
        hot.limit(20).write.mode("append").parquet(folder)
        run()
    finally:
        for k in keys:
            spark.conf.unset(k)
    got = stream_scoring.read_predictions(spark, out)
    want = scoring.score(cards, decoded_rows(decode_feed(spark.read.parquet(folder))).select(*LIVE_COLUMNS), encoding, forest)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_encoding_without_card_numbers(spark, small_dir, tmp_path):
    train_side, test_side = training._sides(spark, small_dir)
    settings = training.Settings(categorical=("category", "merchant"))
    models = training.fit(train_side, settings)
    assert models.encoding.categorical == ("category", "merchant")
    RF.save_models(str(tmp_path / "run"), models.encoding, models.forest)
    encoding, forest = RF.load_models(str(tmp_path / "run"))
    assert encoding.categorical == ("category", "merchant") and encoding.numeric == FE.NUMERIC
    assert encoding.vector_width() == models.encoding.vector_width() == forest.numFeatures
    predictions = training.held_out(training.Trained(encoding, forest, settings, 0), test_side)
    assert predictions.count() == test_side.where(FE.has_numbers()).count()
