import pytest

from cardrisk.plans import training as TR
from tests.compare import assert_same_rows

CASES = [
    (TR.row_sample, TR.ROW_SAMPLE_SQL),
    (TR.class_rebalance, TR.CLASS_REBALANCE_SQL),
    (TR.train_test_split, TR.TRAIN_TEST_SPLIT_SQL),
    (TR.string_index, TR.STRING_INDEX_SQL),
    (TR.one_hot, TR.ONE_HOT_SQL),
    (TR.evaluate_accuracy, TR.EVALUATE_ACCURACY_SQL),
    (TR.categorical_encoding, TR.CATEGORICAL_ENCODING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_live_quarantine(spark, odd_dir):
    from cardrisk.plans import scoring as S
    assert_same_rows(S.live_quarantine(spark, odd_dir), odd_dir, S.LIVE_QUARANTINE_SQL)


@pytest.mark.parametrize("name", ["assemble_features", "vocabulary_drift", "live_features"])
def test_vocabulary_based_queries(spark, odd_dir, name):
    from cardrisk.plans import scoring as S
    query = {"assemble_features": TR.assemble_features, "vocabulary_drift": S.vocabulary_drift,
             "live_features": S.live_features}[name]
    sql = {"assemble_features": TR.ASSEMBLE_FEATURES_SQL, "vocabulary_drift": S.VOCABULARY_DRIFT_SQL,
           "live_features": S.LIVE_FEATURES_SQL}[name]
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)
