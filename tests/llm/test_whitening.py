import numpy as np
import pytest

from cardrisk.llm.whitening import whiten

DRAW = np.random.default_rng(4)
ODD = [None, [], [None, 1.0, 2.0, 3.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [1.0, 2.0]]


def frame(spark, vectors, kind="double"):
    """Vectors with ids 5, 10, 15 ..., and a column whose name the operator also uses."""
    return spark.createDataFrame([(5 * (i + 1), v, "clash") for i, v in enumerate(vectors)],
                                 f"vec_id long, embedding array<{kind}>, vector string")


@pytest.mark.parametrize("block_values", [1 << 20, 100])
def test_equals_a_local_decomposition(spark, block_values):
    x = DRAW.normal(size=(300, 4)) @ DRAW.normal(size=(4, 4)) + 1e5
    rows = [*x.tolist(), *ODD, *x[:20].tolist()]  # the last ones are copies
    got, fit = whiten(frame(spark, rows), components=3, block_values=block_values)
    used = np.concatenate([x, x[:20]])
    centred = used - used.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(used))
    expected = (centred @ directions / np.sqrt(variances))[:, ::-1][:, :3]
    found = {r.vec_id: r.whitened for r in got.collect()}
    ids = [5 * (i + 1) for i in [*range(300), *range(306, 326)]]
    assert sorted(found) == ids and fit.n == 320
    z = np.array([found[i] for i in ids])
    assert np.abs(np.abs(z) - np.abs(expected)).max() < 1e-6
    assert np.allclose(fit.explained, variances[::-1][:3] / variances.sum(), rtol=1e-9) and fit.identity_error < 1e-9


def test_whole_numbers_have_exact_sums(spark):
    got, fit = whiten(frame(spark, [[2**40 + i, 7] for i in range(10)], "long"))
    assert fit.sums == [10 * 2**40 + 45, 70]
    rows = sorted((r.vec_id, r.vector, r.whitened) for r in got.collect())
    assert rows[0][1] == [2**40, 7] and len(rows) == 10
    assert all(r[2][1] == 0 for r in rows)  # a dimension that never varies
    assert np.isclose(abs(rows[0][2][0]), 4.5 / np.std(range(10)))


def test_few_or_no_vectors(spark):
    assert [r.whitened for r in whiten(frame(spark, [[1.0, 2.0]]))[0].collect()] == [[0.0, 0.0]]
    for rows in (ODD[:5], []):
        got, fit = whiten(frame(spark, rows))
        assert got.count() == 0 and fit.n == 0


def test_repeated_ids_keep_their_own_rows(spark):
    df = frame(spark, [[1.0, 0.0], [2.0, 1.0], [4.0, 0.0]])
    assert whiten(df.unionAll(df))[0].count() == 6
