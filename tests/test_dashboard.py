import pytest

from cardrisk.plans import dashboard as B
from cardrisk.plans import quality as Q
from tests.compare import assert_same_rows

CASES = [
    (B.prediction_summary, B.PREDICTION_SUMMARY_SQL),
    (B.flagged_cards, B.FLAGGED_CARDS_SQL),
    (Q.category_mix_shift, Q.CATEGORY_MIX_SHIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)
