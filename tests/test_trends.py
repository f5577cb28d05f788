import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardrisk.functions.parsing import event_time, parse_amount
from cardrisk.plans import trends
from cardrisk.plans.ingest import enriched_history
from cardrisk.sources import tables
from cardrisk.sources.schemas import LABELLED_COLUMNS

HOUR = dt.timedelta(hours=1)


def velocity(spark, folder):
    """Transactions and amount in the hour up to each time of a card, from going through all rows."""
    rows = tables.card_txns(spark, folder).select(
        "cc_num", "trans_num", event_time("trans_date", "trans_time").alias("t"), parse_amount("amt").alias("amt")).collect()
    cards = defaultdict(dict)
    for i, r in enumerate(rows):
        if r.cc_num is not None and r.t is not None:
            key = (r.t, r.trans_num if r.trans_num is not None else i)
            amounts = [a for a in (cards[r.cc_num].get(key), r.amt) if a is not None]
            cards[r.cc_num][key] = max(amounts) if amounts else None
    want = {}
    for card, found in cards.items():
        for end in {t for t, _ in found}:
            held = [a for (t, _), a in found.items() if end - HOUR < t <= end]
            want[card, end] = (len(held), sum((a for a in held if a is not None), Decimal("0.00")))
    return want


def found_velocity(df):
    rows = df.collect()
    got = {(r.cc_num, r.window_end): (r.transactions, r.amount) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("block", [24 * 3600, 3600])
def test_velocity_equals_brute_force(spark, odd_dir, block):
    assert found_velocity(trends.card_velocity(spark, odd_dir, block)) == velocity(spark, odd_dir)


def test_velocity_of_odd_rows(spark, tmp_path):
    """Made-up payments around midnight and a skipped hour: resent, without a number, card or readable amount."""
    rows = [("1", str(k % 7) if k % 5 else None, "2024-03-10", f"{k % 4:02}:{k * 7 % 60:02}:00", f"{k}.50" if k % 3 else "?")
            for k in range(60)]
    rows += [("1", n, "2024-03-09", t, a) for n in ("x", None) for t in ("23:00:00", "23:00:01", "23:59:59") for a in ("1.00", "2.00", None)]
    rows += [(None, "y", "2024-03-09", "23:00:00", "1.00"), ("2", "z", "2024-03-09", "24:61:00", "1.00"), ("2", None, "2024-03-09", "12:00:00", "")]
    named = [dict(zip(("cc_num", "trans_num", "trans_date", "trans_time", "amt"), r)) for r in rows + rows[:20]]
    spark.createDataFrame(named, ", ".join(f"{c} string" for c in LABELLED_COLUMNS)).write.parquet(f"{tmp_path}/card_txns.parquet")
    want = velocity(spark, str(tmp_path))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert found_velocity(trends.card_velocity(spark, str(tmp_path))) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_velocity_moves_rows_once(spark, small_dir):
    plan = trends.card_velocity(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("FileScan") == 1 and "hashpartitioning(cc_num" in plan


def test_trend_equals_brute_force(spark, odd_dir):
    weeks = defaultdict(lambda: [0, 0])
    for r in enriched_history(spark, odd_dir).where("trans_time is not null").select("merchant", "trans_time", "is_fraud").collect():
        day = r.trans_time.date()
        held = weeks[r.merchant, day - dt.timedelta(days=day.weekday())]
        held[0] += 1
        held[1] += r.is_fraud == 1
    got = trends.merchant_fraud_trend(spark, odd_dir).collect()
    assert {(r.merchant, r.week): [r.transactions, r.fraud] for r in got} == weeks and len(got) == len(weeks)
    for r in got:
        past = [v for (m, w), v in weeks.items() if m == r.merchant and w < r.week]
        assert r.fraud_rate == pytest.approx(r.fraud / r.transactions)
        assert r.earlier_rate == (pytest.approx(sum(f for _, f in past) / sum(n for n, _ in past)) if past else None)
