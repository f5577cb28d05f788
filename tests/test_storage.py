import os

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import features as FE
from cardrisk.operators import forest as RF
from cardrisk.operators import daily_counts
from cardrisk.operators.daily_counts import refresh_counts
from cardrisk.operators.joins import card_join
from cardrisk.plans import ingest as I
from cardrisk.plans import training
from cardrisk.sources import versions


def test_a_failed_run_leaves_the_earlier_tables(spark, small_dir, tmp_path, monkeypatch):
    cards, txns = I._inputs(spark, small_dir)
    out = str(tmp_path / "run")
    with pytest.raises(FileNotFoundError):
        I.stored_tables(spark, out)
    I.ingest(cards, txns.where("is_fraud = '1'"), out)
    before = I.stored_tables(spark, out)

    def fail(*_):
        raise OSError("made up for the test: the store is full")

    monkeypatch.setattr(I, "quarantine_transactions", fail)
    with pytest.raises(OSError):
        I.ingest(cards, txns, out)
    assert I.stored_tables(spark, out) == before
    assert I.read_labelled_tables(spark, before).where("is_fraud = 0").count() == 0
    monkeypatch.undo()
    I.ingest(cards, txns, out)
    after = I.read_labelled_tables(spark, I.stored_tables(spark, out))
    assert after.count() == I.enriched_history(spark, small_dir).count()


def test_fraud_files_do_not_follow_scan_tasks(spark, small_dir, tmp_path):
    cards, txns = I._inputs(spark, small_dir)
    paths = I.ingest(cards, txns.repartition(40), str(tmp_path))
    files = lambda path: sum(f.endswith(".parquet") for _, _, names in os.walk(path) for f in names)
    assert files(paths["nonfraud"]) >= 20 and files(paths["fraud"]) <= 2


def test_half_saved_models_are_not_loaded(spark, small_dir, tmp_path, monkeypatch):
    run = str(tmp_path / "model")
    train_side, _ = training._sides(spark, small_dir)
    models = training.fit(train_side, training.Settings(trees=2))
    with pytest.raises(FileNotFoundError):
        RF.load_models(run, spark)
    RF.save_models(run, models.encoding, models.forest)
    other = training.fit(train_side, training.Settings(trees=3, categorical=("category",)))
    monkeypatch.setattr(RF, "publish", lambda *_: None)  # as if the job ended before that
    RF.save_models(run, other.encoding, other.forest)
    encoding, forest = RF.load_models(run, spark)
    assert encoding.categorical == FE.CATEGORICAL and forest.getNumTrees == 2
    monkeypatch.undo()
    RF.save_models(run, other.encoding, other.forest)
    encoding, forest = RF.load_models(run, spark)
    assert encoding.categorical == ("category",) and forest.getNumTrees == 3


def test_the_last_published_version_counts(spark, tmp_path):
    root = str(tmp_path)
    for _ in range(3):
        version = versions.new_version(root)
        versions.publish(spark, root, version)
        assert versions.latest_version(spark, root) == version


def made_up_history(spark, days):
    """Invented transactions: (day, rows) with cards and categories that repeat."""
    rows = [(f"{d}-{i}", None if d is None else f"{d} 10:00:00", f"card{i % 5}", None if i % 7 == 0 else f"c{i % 3}")
            for d, n in days for i in range(n)]
    return spark.createDataFrame(rows, "trans_num string, t string, cc_num string, category string").withColumn(
        "trans_time", F.to_timestamp_ntz("t"))


def test_a_new_day_is_counted_alone(spark, tmp_path):
    store, columns = str(tmp_path / "counts"), ("cc_num", "category")
    files = lambda: {d: sorted(os.listdir(f"{store}/{d}")) for d in os.listdir(store) if d.startswith("day=")}

    def check(days):
        rows = made_up_history(spark, days)
        got, want = refresh_counts(rows, store, columns), FE.value_counts(rows, columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        assert FE.indexed_values(got).exceptAll(FE.vocabulary(rows, columns)).count() == 0
        return files()

    days = [("2024-03-01", 20), ("2024-03-02", 11), (None, 4)]
    first = check(days)
    assert set(first) == {"day=2024-03-01", "day=2024-03-02", "day=none"}
    second = check([*days, ("2024-03-03", 9)])
    assert {d: f for d, f in second.items() if d != "day=2024-03-03"} == first and len(second) == 4
    third = check([("2024-03-01", 21), *days[1:], ("2024-03-03", 9)])  # one late row
    assert [d for d in third if third[d] != second[d]] == ["day=2024-03-01"]
    check(days[:1])  # days that are gone count no more
    assert refresh_counts(made_up_history(spark, days).where("false"), store, columns).count() == 0


def test_a_new_store_takes_one_pass_and_days_may_lose_their_values(spark, tmp_path, monkeypatch):
    store, columns, sums = str(tmp_path / "counts"), ("cc_num", "category"), []
    checksums = daily_counts._checksums
    monkeypatch.setattr(daily_counts, "_checksums", lambda *a: sums.append(1) or checksums(*a))
    rows = made_up_history(spark, [("2024-03-01", 20), ("2024-03-02", 11), (None, 4)])
    refresh_counts(rows, store, columns)
    assert not sums
    emptied = rows.withColumns({c: F.expr(f"if(t like '2024-03-02%', null, {c})") for c in columns})
    got, want = refresh_counts(emptied, store, columns), FE.value_counts(emptied, columns)
    assert sums and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dense_vectors_equal_sparse_ones(spark):
    rows = spark.createDataFrame([("a", 1.5), ("b", None), ("new", 0.0), (None, 2.0)], "category string, amt double")
    encoding = FE.fit_encoding(rows.where("category <> 'new'"), categorical=("category",), numeric=("amt",))
    vectors = [[str(r["features"].toArray()) for r in FE.encode(encoding, rows, dense=d).collect()] for d in (False, True)]
    assert vectors[0] == vectors[1] == ["[1.  0.  1.5]", "[ 0.  1. nan]", "[0. 0. 0.]", "[0. 0. 2.]"]


def test_schema_of_vectors_does_not_grow_with_cards(spark):
    sizes = []
    for n in (1_000, 100_000):
        rows = spark.range(n).selectExpr("id as trans_num", "cast(id as string) as cc_num", "1.5 as distance", "0 as amt", "30 as age")
        encoding = FE.fit_encoding(rows, categorical=("cc_num",))
        encoded = FE.encode(encoding, rows)
        sizes.append(len(encoded.schema.json()))
        v = encoded.where("cc_num = '7'").head()["features"]
        assert v.size == n + 3 and len(v.indices) == 3 and v[n] == 1.5 and v[n + 2] == 30
    assert sizes[0] == sizes[1]


def test_wide_tables_are_not_broadcast(spark):
    facts = spark.range(100).selectExpr("cast(id % 7 as string) as cc_num")
    narrow = spark.range(7).selectExpr("cast(id as string) as cc_num", "id as n")
    wide = narrow.withColumn("note", F.repeat(F.lit("x"), 10_000))
    plan = lambda dim, **o: card_join(facts, dim, broadcast_bytes=50_000, **o)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan(narrow) and "strategy=broadcast" in plan(narrow, dim_rows=7)
    for dim, options in ((wide, {}), (wide.withColumn("note", F.array("note")), {}), (narrow, {"dim_rows": 10_000})):
        assert "_cardrisk_salt" in plan(dim, **options)
    assert card_join(facts, wide, broadcast_bytes=50_000).count() == 100
