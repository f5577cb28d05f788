import pytest

from cardrisk.plans import ingest as I
from tests.compare import assert_same_rows

CASES = [
    (I.fraud_history, I.FRAUD_HISTORY_SQL),
    (I.nonfraud_history, I.NONFRAUD_HISTORY_SQL),
    (I.ingest_job, I.INGEST_JOB_SQL),
    (I.customer_normalize, I.CUSTOMER_NORMALIZE_SQL),
    (I.training_rows, I.TRAINING_ROWS_SQL),
    (I.txn_quarantine, I.TXN_QUARANTINE_SQL),
    (I.history_partitioned_write, I.FRAUD_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("query,sql", CASES[:2] + CASES[5:6], ids=["fraud", "nonfraud", "quarantine"])
def test_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_rerun_replaces_tables(spark, small_dir, tmp_path):
    cards, txns = I._inputs(spark, small_dir)
    out = str(tmp_path / "run")
    first = I.ingest(cards, txns, out)
    n = {k: spark.read.parquet(v).count() for k, v in first.items()}
    second = I.ingest(cards, txns, out)
    assert {k: spark.read.parquet(v).count() for k, v in second.items()} == n
    both = I.read_labelled_tables(spark, second)
    assert both.count() == I.enriched_history(spark, small_dir).count()
    assert both.where("is_fraud = 1").count() == spark.read.parquet(second["fraud"]).count()


def test_label_read_touches_one_folder(spark, small_dir, tmp_path):
    path = str(tmp_path / "history")
    I.write_history(I.enriched_history(spark, small_dir), path)
    df = I.read_history(spark, path, label=1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(is_fraud" in plan and "(is_fraud#" in plan
    assert df.count() == I.enriched_history(spark, small_dir).where("is_fraud = 1").count()
