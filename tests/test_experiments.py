import datetime

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import features as FE
from cardrisk.plans import scoring, training
from cardrisk.sources import tables


def test_grid_search_laws(spark, small_dir):
    rows = training.forest_grid_search(spark, small_dir).collect()
    assert len(rows) == 9 and len({r.n for r in rows}) == 1
    base = training.train_job(spark, small_dir).first()
    assert rows[0].n == base.n
    same = [r for r in rows if (r.trees, r.depth) == (20, 3)][0]
    assert same.accuracy == base.accuracy


@pytest.fixture
def encoded(monkeypatch):
    """A list that grows by one whenever rows are encoded."""
    calls, encode = [], FE.with_places
    monkeypatch.setattr(FE, "with_places", lambda *a: calls.append(1) or encode(*a))
    return calls


def test_grid_search_encodes_test_rows_once(spark, small_dir, encoded):
    sides = training._written_sides(spark, small_dir)
    assert training._grid(spark, *sides, (2, 3), (1, 2)).count() == 4
    assert len(encoded) == 2  # training rows and test rows


def test_cross_validation_folds(spark, small_dir):
    rows = training.cross_validate(spark, small_dir).collect()
    assert [r.fold for r in rows] == [0, 1, 2]
    assert all(0 <= r.accuracy <= 1 and r.positives <= r.n for r in rows)


@pytest.fixture
def counted(monkeypatch):
    """A list that grows by one whenever the values of rows are counted."""
    calls, count = [], FE.value_counts
    monkeypatch.setattr(FE, "value_counts", lambda *a, **k: calls.append(1) or count(*a, **k))
    return calls


def test_fits_on_parts_of_the_history_count_its_values_once(spark, small_dir, counted):
    rows = training._written(training.with_fold(training.to_training_layout(training.enriched_history(spark, small_dir), "trans_time")))
    found = training._cross_validate(spark, rows, 3).collect()
    assert len(counted) == 1
    training._backtest(spark, rows.where("trans_time is not null"), ("2024-06-10", "2024-05-27")).collect()
    assert len(counted) == 2
    for k, r in enumerate(found):  # as when each fit reads its own rows
        models = training.fit(rows.where(F.col("fold") != k))
        assert training._recall(training.held_out(models, rows.where(F.col("fold") == k))).first().accuracy == r.accuracy


def test_parts_before_a_cutoff_fit_the_same_forest(spark, small_dir):
    rows = training.to_training_layout(training.enriched_history(spark, small_dir), "trans_time").where("trans_time is not null")
    early = rows.where("trans_time < timestamp_ntz'2024-05-27'")
    shared = training.shared_rows(rows.withColumn("passed", F.expr("int(trans_time >= timestamp_ntz'2024-05-27')")), "passed")
    ours, plain = shared.fit(F.col("passed") <= 0), training.fit(early)
    assert ours.fitted_rows == plain.fitted_rows and ours.encoding.widths == plain.encoding.widths
    assert (ours.forest.place == plain.forest.place).all() and (ours.forest.fraud == plain.forest.fraud).all()


def test_backtest_scores_only_the_following_week(spark, small_dir):
    rows = training.rolling_backtest(spark, small_dir).collect()
    assert [r.cutoff for r in rows] == [datetime.date(2024, 5, 27), datetime.date(2024, 6, 3),
                                        datetime.date(2024, 6, 10), datetime.date(2024, 6, 17)]
    assert all(r.caught <= r.flagged <= r.test_rows and r.caught <= r.fraud for r in rows)


def test_rebalance_sweep_grows_with_rate(spark, small_dir):
    rows = training.rebalance_sweep(spark, small_dir).orderBy("rate").collect()
    sizes = [r.training_rows for r in rows]
    assert sizes == sorted(sizes) and len({r.n for r in rows}) == 1


def test_rebalance_sweep_encodes_test_rows_once(spark, small_dir, encoded):
    sides = training._written_sides(spark, small_dir)
    assert training._sweep(spark, *sides, (0.01, 0.1)).count() == 2
    assert len(encoded) == 3  # the rows of each rate and the test rows


def test_encoding_compare_widths(spark, small_dir):
    rows = {r.encoding: r for r in training.encoding_compare(spark, small_dir).collect()}
    assert rows["mixed"].n == rows["categorical"].n
    assert rows["categorical"].width > rows["mixed"].width


@pytest.mark.parametrize("query", [scoring.rescore_history, training.model_save_load])
def test_history_is_typed_and_joined_once(spark, small_dir, monkeypatch, query):
    read, card_txns = [], tables.card_txns
    monkeypatch.setattr(tables, "card_txns", lambda *a: read.append(1) or card_txns(*a))
    assert query(spark, small_dir).count() > 0
    assert len(read) == 1


def test_rescore_history_laws(spark, small_dir):
    rows = scoring.rescore_history(spark, small_dir)
    bad = rows.where((F.col("caught") > F.col("flagged")) | (F.col("flagged") > F.col("scored"))
                     | (F.col("scored") > F.col("rows")))
    assert bad.count() == 0
    from cardrisk.plans.ingest import enriched_history
    assert rows.agg(F.sum("rows")).first()[0] == enriched_history(spark, small_dir).count()
