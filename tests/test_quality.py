import pytest

from cardrisk.plans import quality as Q
from tests.compare import assert_same_rows

CASES = [
    (Q.label_counts, Q.LABEL_COUNTS_SQL),
    (Q.duplicate_transactions, Q.DUPLICATE_TRANSACTIONS_SQL),
    (Q.customer_conflicts, Q.CUSTOMER_CONFLICTS_SQL),
    (Q.unknown_cards, Q.UNKNOWN_CARDS_SQL),
    (Q.value_problems, Q.VALUE_PROBLEMS_SQL),
    (Q.customer_quarantine, Q.CUSTOMER_QUARANTINE_SQL),
    (Q.category_mix_shift, Q.CATEGORY_MIX_SHIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)
