from collections import defaultdict

import numpy as np
import pytest

from cardrisk.plans.ingest import enriched_history
from cardrisk.plans.network import linked_risk, network_risk


def solved(pairs):
    """Risks from the linear equations of all cards and merchants; pairs maps (card, merchant) to 0 or 1."""
    near = defaultdict(dict)
    for (card, merchant), bad in pairs.items():
        near["card", card]["merchant", merchant] = bad
        near["merchant", merchant]["card", card] = bad
    at = {node: i for i, node in enumerate(near)}
    own = np.array([sum(near[n].values()) / len(near[n]) for n in at])
    mean = np.zeros((len(at), len(at)))
    for n, linked in near.items():
        for m in linked:
            mean[at[n], at[m]] = 1 / len(linked)
    risk = np.linalg.solve(np.eye(len(at)) - mean / 2, own / 2)
    return {n: (len(near[n]), own[i], risk[i]) for n, i in at.items()}


def check(got, pairs):
    want = solved(pairs)
    assert len(got) == len(want)
    for r in got:
        links, own, risk = want[r.kind, r.name]
        assert (r.links, r.bad_share) == (links, pytest.approx(own)) and r.risk == pytest.approx(risk, rel=1e-3, abs=1e-15)


@pytest.mark.parametrize("size", ["odd_dir", "small_dir"])
def test_risk_solves_the_equations(spark, request, size):
    folder, pairs = request.getfixturevalue(size), {}
    for r in enriched_history(spark, folder).where("merchant is not null").collect():
        pairs[r.cc_num, r.merchant] = max(pairs.get((r.cc_num, r.merchant), 0), r.is_fraud)
    check(network_risk(spark, folder).collect(), pairs)


def test_long_chains_and_calm_groups(spark):
    """Made-up payments: a chain far from its one fraud, and a group without any."""
    chain = [(f"c{i}", f"m{i + k}", 0) for i in range(8) for k in (0, 1)] + [("c0", "m0", 1)]
    rows = chain + [("x", "y", 0), ("x", "y", 0), ("x", None, 1)]
    df = spark.createDataFrame(rows, "cc_num string, merchant string, is_fraud int")
    pairs = {}
    for card, merchant, bad in rows:
        if merchant:
            pairs[card, merchant] = max(bad, pairs.get((card, merchant), 0))
    got = linked_risk(df).collect()
    check(got, pairs)
    assert {r.name for r in got if r.risk == 0} == {"x", "y"}
    assert linked_risk(df.where("is_fraud > 1")).count() == 0
    assert {r.risk for r in linked_risk(df.where("is_fraud = 0")).collect()} == {0.0}
