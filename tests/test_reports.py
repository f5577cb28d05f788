import pytest
from pyspark.sql import functions as F

from cardrisk.plans import reports as P
from tests.compare import assert_same_rows, duck

CASES = [
    (P.fraud_rate_by_category, P.FRAUD_RATE_BY_CATEGORY_SQL),
    (P.fraud_rate_by_merchant, P.FRAUD_RATE_BY_MERCHANT_SQL),
    (P.fraud_rate_by_day, P.FRAUD_RATE_BY_DAY_SQL),
    (P.fraud_rate_by_hour, P.FRAUD_RATE_BY_HOUR_SQL),
    (P.fraud_rate_by_distance_band, P.FRAUD_RATE_BY_DISTANCE_BAND_SQL),
    (P.fraud_rate_by_age_band, P.FRAUD_RATE_BY_AGE_BAND_SQL),
    (P.fraud_rate_by_amount_band, P.FRAUD_RATE_BY_AMOUNT_BAND_SQL),
    (P.card_profile, P.CARD_PROFILE_SQL),
    (P.merchant_profile, P.MERCHANT_PROFILE_SQL),
    (P.top_fraud_merchants, P.TOP_FRAUD_MERCHANTS_SQL),
    (P.top_cards_by_spend, P.TOP_CARDS_BY_SPEND_SQL),
    (P.far_from_home, P.FAR_FROM_HOME_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_quantiles_rank_error(spark, odd_dir):
    from cardrisk.plans.ingest import enriched_history
    h = enriched_history(spark, odd_dir).toPandas()
    got = P.amount_quantiles(spark, odd_dir).toPandas()
    for _, row in got.iterrows():
        vals = h[(h.category == row.category) if row.category is not None else h.category.isna()]["amt"]
        vals = vals.dropna().astype(float)
        assert row.n == len(vals)
        if len(vals) == 0:
            continue
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (vals < v).sum() <= (p + 0.01) * len(vals)
            assert (vals <= v).sum() >= (p - 0.01) * len(vals)
        assert row.p50 <= row.p90 <= row.p99


def test_distinct_estimates_within_five_percent(spark, odd_dir):
    got = {r.day: r for r in P.distinct_cards_per_day(spark, odd_dir).collect()}
    exact = duck(odd_dir).execute(
        "SELECT CAST(split_part(trans_date, 'T', 1) AS DATE) d, count(*), count(DISTINCT cc_num) "
        "FROM card_txns WHERE regexp_full_match(split_part(trans_date, 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, rows, cards in exact:
        assert got[day].rows == rows
        assert abs(got[day].approx_cards - cards) <= 0.05 * cards
    cats = P.distinct_merchants_per_category(spark, odd_dir)
    assert cats.agg(F.sum("rows")).first()[0] == duck(odd_dir).execute("SELECT count(*) FROM card_txns").fetchone()[0]


def test_age_band_names(spark, mid_dir):
    names = {r.low_age: r.band for r in P.fraud_rate_by_age_band(spark, mid_dir).collect()}
    want = {0: "0-24", 25: "25-34", 35: "35-44", 45: "45-54", 55: "55-64", 65: "65-74", 75: "75+", None: "unknown"}
    assert names == {low: want[low] for low in names} and len(names) > 4
