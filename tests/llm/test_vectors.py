import numpy as np
import pytest

from cardrisk.llm.lattice import Lattice, near_vectors, nearest_point


def made_up(spark):
    """Groups of vectors around 0.93 cosine, copies, one dense group, and odd vectors."""
    draw = np.random.default_rng(2)
    rows = []
    for k in range(60):
        x = draw.normal(size=24)
        x /= np.linalg.norm(x)
        for c in draw.uniform(0.9, 0.999, 5 if k else 60):
            y = draw.normal(size=24)
            y -= (x @ y) * x
            rows.append((c * x + np.sqrt(1 - c * c) * y / np.linalg.norm(y)) * draw.uniform(0.1, 9))
        rows += [x] * (k % 4)
    rows = [([float(v) for v in x], i % 2) for i, x in enumerate(rows)]
    rows += [(None, 1), ([], 1), ([0.0] * 24, 1), ([None] + [1.0] * 23, 1), ([float("nan")] * 24, 1),
             ([float("inf")] * 24, 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1), ([1.0, 2.0], None), ([1.0, 2.0], None)]
    return spark.createDataFrame([(i, x, p, "clash") for i, (x, p) in enumerate(rows)],
                                 "vec_id long, embedding array<float>, label int, part string")


@pytest.mark.parametrize("block", [256, 8])
def test_links_equal_brute_force(spark, block):
    df = made_up(spark)
    rows = df.collect()
    sound = [r for r in rows if r.label is not None and r.embedding and None not in r.embedding
             and np.isfinite(r.embedding).all() and any(r.embedding)]
    links, root = {r.vec_id: 0 for r in rows}, {r.vec_id: r.vec_id for r in rows}
    for a in sound:
        for b in sound:
            if a.vec_id < b.vec_id and a.label == b.label and len(a.embedding) == len(b.embedding):
                x, y = np.array(a.embedding, float), np.array(b.embedding, float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                    links[a.vec_id] += 1
                    links[b.vec_id] += 1
                    low, high = sorted((root[a.vec_id], root[b.vec_id]))
                    root = {i: low if r == high else r for i, r in root.items()}
    got = near_vectors(df, lattice=Lattice(tables=8), block=block).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (links[i], root[i]) for i in links}
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert near_vectors(df.where("vec_id < 0")).count() == 0


def test_nearest_lattice_point():
    x = np.random.default_rng(1).normal(size=(500, 8)) * 2
    p = nearest_point(x)
    doubled = 2 * p
    assert (doubled == np.rint(doubled)).all() and (p.sum(axis=1) % 2 == 0).all()
    assert np.isin(np.abs(doubled % 2).sum(axis=1), (0, 8)).all()
    assert (((x - p) ** 2).sum(axis=1) <= 1 + 1e-9).all()  # no place is farther than 1 from the lattice
