import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cardrisk.llm.mixing import mix_sources
from cardrisk.llm.quality import Settings, fit_quality, keep_good, score_quality
from tests.llm.rows import frame, mixed_texts, prose


def shares(sizes, weights, share, cap):
    """Targets by filling sources one after another until none is above its cap."""
    left, target, open_ = share * sum(sizes.values()), {}, dict(weights)
    while open_:
        level = left / sum(open_.values())
        full = [s for s, w in open_.items() if level * w >= cap * sizes[s]]
        if not full:
            return target | {s: level * w for s, w in open_.items()}
        for s in full:
            target[s] = cap * sizes[s]
            left -= target[s]
            del open_[s]
    return target


@pytest.mark.parametrize("limits", [{}, {"broadcast_sources": 0}])
def test_sources_reach_their_targets(spark, limits):
    texts = mixed_texts() + [prose(i, 40) for i in range(400)]
    docs = frame(spark, texts, source=["b", None, "B", "b", "", "é", "b", "b", "b"])
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += size[r.doc_id]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    target = shares(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    rows = mix_sources(docs, **limits).collect()
    taken = defaultdict(int)
    for r in rows:
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[r.source]) and r.target == pytest.approx(target[r.source])
        assert r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert len(rows) == len(size)
    for s in sizes:
        assert abs(taken[s] - target[s]) <= max(size[r.doc_id] for r in rows if r.source == s)
    again = mix_sources(docs.repartition(5), **limits).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}


def test_classifier_finds_held_out_junk(spark):
    good = [prose(i, 60) for i in range(300)]
    junk = [" | ".join(prose(1000 + i, 60).split()) for i in range(150)]
    docs = frame(spark, good + junk + [None, "", " "])
    labels = spark.createDataFrame([(3 * (i + 1), int(i < 300)) for i in range(450) if i % 3], "doc_id long, quality int")
    model = fit_quality(docs, labels, settings=Settings(bits=14))
    score = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(score) == 453 and all(0 <= x <= 1 for x in score.values())
    held = [(score[3 * (i + 1)] > 0.5, i < 300) for i in range(450) if not i % 3]
    assert np.mean([a == b for a, b in held]) > 0.97
    again = fit_quality(docs.repartition(7), labels, settings=Settings(bits=14))
    assert np.array_equal(model.weights, again.weights)
    kept = keep_good(docs, model, 0.5)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in score.items() if x >= 0.5}


def test_without_labels_all_texts_score_alike(spark):
    docs = frame(spark, ["a", None])
    labels = spark.createDataFrame([(3, None)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()} == {0.5}
    assert mix_sources(docs.where("doc_id < 0")).count() == 0
