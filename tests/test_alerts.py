from collections import defaultdict

import pytest

from cardrisk.operators import profiles as P
from cardrisk.plans import alerts
from cardrisk.plans.derivations import live_enrich


@pytest.fixture(scope="module")
def run_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("alerts"))


@pytest.fixture(scope="module")
def quality(spark, large_dir, run_dir):
    found = alerts.alert_train_job(spark, large_dir, run_dir).collect()
    return {r.model: r for r in found}


def test_compact_model_catches_fraud(quality):
    wide, compact = quality["reference"], quality["compact"]
    assert (wide.n, wide.fraud) == (compact.n, compact.fraud) and compact.fraud >= 100
    assert compact.recall > 0.05 and compact.precision > 3 * compact.fraud / compact.n
    assert compact.width < 100 < wide.width


def test_queue_equals_ranking_every_row(spark, odd_dir, run_dir, quality):
    rows = live_enrich(spark, odd_dir).where("trans_num is not null")
    days = defaultdict(list)
    for r in P.predict_compact(P.load_compact(run_dir, spark), rows).collect():
        days[r.trans_time and r.trans_time.date()].append((-r.fraud_probability, -r.amt, r.trans_num, r.cc_num))
    want = set()
    for day, found in days.items():
        listed = {}
        for p, amt, num, card in sorted(found):
            if num not in listed and len(listed) < 30:
                listed[num] = (day, len(listed) + 1, num, card, -amt)
        want |= set(listed.values())
    got = alerts.alert_queue_job(spark, odd_dir, run_dir, size=30).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    assert all(0 <= r.probability <= 1 for r in got)


def test_profiles_leave_out_a_rows_own_fold(spark):
    rows = spark.createDataFrame(
        [(0, 1, 10.0, "a", "m"), (1, 0, 30.0, "a", None), (1, 0, None, "b", "m")],
        "fold int, label int, amt double, cc_num string, merchant string")
    profiles = P.fit_profiles(rows)
    seen = {(r.fold, r.cc_num): (r.cc_num_risk, r.cc_num_amount) for r in P.with_profiles(profiles, rows, "fold").collect()}
    assert seen == {(0, "a"): (0.0, 30.0), (1, "a"): (1 / 21, 10.0), (1, "b"): (0.0, 0.0)}
    r = P.with_profiles(profiles, rows.where("merchant is null")).first()
    assert (r.cc_num_risk, r.cc_num_amount, r.merchant_risk, r.merchant_amount) == (1 / 22, 20.0, 0.0, 0.0)
