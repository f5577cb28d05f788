import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardrisk.llm.repeats import Passages, Scale, repeated_windows, same_passages
from cardrisk.llm.suffix_sort import remove_repeated_strings, repeated_strings, sort_suffixes
from cardrisk.llm.suffix_trees import deep_nodes, remove_repeated_passages
from cardrisk.llm.texts import documents_text
from tests.llm.rows import frame, mixed_texts, prose


def texts():
    """Copies, shared passages of many lengths in different surroundings, and texts that repeat themselves."""
    pick = random.Random(4)
    shared = prose(77, 90)
    out = mixed_texts()
    for k in range(60):
        a = pick.randrange(0, 40)
        out.append(prose(200 + k, pick.randrange(0, 30)) + " " + " ".join(shared.split()[a:a + pick.randrange(20, 50)]) + " " + prose(300 + k, 9))
    return out + ["ab " * 300, "x" * 900, "x" * 200, "x" * 201, "é" * 150, prose(5, 40) + "\n" + prose(5, 40), ("1 2 3 4 5 6 7 " * 20).strip()]


def removed(units, width):
    """Which units of each text lie in a window that starts anywhere else too."""
    seen = Counter(tuple(u[i:i + width]) for u in units.values() for i in range(len(u) - width + 1))
    out = {}
    for k, u in units.items():
        gone = [False] * len(u)
        for i in range(len(u) - width + 1):
            if seen[tuple(u[i:i + width])] > 1:
                gone[i:i + width] = [True] * width
        out[k] = gone
    return out


@pytest.mark.parametrize("width, seed", [(200, 32), (40, 12)])
def test_repeated_strings_equal_brute_force(spark, width, seed):
    docs = frame(spark, texts())
    data = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    want = removed(data, width)
    rows = remove_repeated_strings(docs, width, seed).collect()
    assert len(rows) == len(data)
    for r in rows:
        gone, raw = want[r.doc_id], data[r.doc_id]
        assert bytes(r.kept) == bytes(b for b, g in zip(raw, gone) if not g)
        assert (r.n_bytes, r.n_removed) == (len(raw), sum(gone))
        assert [i for s in r.spans for i in range(s.start, s.start + s.length)] == [i for i, g in enumerate(gone) if g]
        assert len(r.spans) == sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


@pytest.mark.parametrize("width, seed", [(35, 8), (12, 4)])
def test_repeated_passages_equal_brute_force(spark, width, seed):
    docs = frame(spark, texts())
    words = {r.doc_id: (r.text or "").encode().split() for r in docs.collect()}
    want = removed(words, width)
    rows = remove_repeated_passages(docs, width, seed).collect()
    assert len(rows) == len(words)
    for r in rows:
        gone = want[r.doc_id]
        assert (r.n_words, r.n_removed) == (len(gone), sum(gone))
        assert r.kept.encode() == b" ".join(w for w, g in zip(words[r.doc_id], gone) if not g)


@pytest.mark.parametrize("scale, mark", [(Scale("byte", 40, 12), repeated_strings(40)), (Scale("word", 12, 4), deep_nodes(12))])
def test_crowded_anchors_give_the_same_windows(spark, scale, mark):
    docs = documents_text(frame(spark, texts()))

    def found(crowd):
        return {(r.doc_id, s.start + k) for r in repeated_windows(docs, scale, mark, crowd).collect()
                for s in r.runs for k in range(s.windows)}

    assert found(0) == found(3) == found(256) != set()


@pytest.mark.parametrize("scale", [Scale("byte", 40, 12), Scale("word", 12, 4)])
def test_nothing_recurs_unless_the_suffixes_say_so(spark, scale):
    docs = documents_text(frame(spark, texts()))
    assert repeated_windows(docs, scale, lambda p, at, group: np.zeros(len(at), dtype=bool)).count() == 0


def test_passages_are_compared_in_full():
    texts = ["aa b cc d", "aa  b\tcc e", "aa b cx d", "a ab cc d"]
    for scale, units in ((Scale("word", 3, 1), [t.split() for t in texts]), (Scale("byte", 5, 1), texts)):
        p = Passages(pa.array(texts), scale)
        flat = [u for t in units for u in t]
        places = range(len(flat) - scale.width + 1)
        a, b = np.array([(i, j) for i in places for j in places]).T
        want = [flat[i:i + scale.width] == flat[j:j + scale.width] for i, j in zip(a, b)]
        assert same_passages(p, a, b, scale.width).tolist() == want


def test_suffixes_are_sorted():
    pick = np.random.default_rng(3)
    text = "".join(pick.choice(list("ab"), 3000))
    p = Passages(pa.array([text]), Scale("byte", 30, 5))
    at = pick.permutation(2900)
    group = np.sort(pick.integers(0, 9, 2900))
    order = sort_suffixes(p, at, group, 30)
    assert sorted(order.tolist()) == list(range(2900)) and (group[order] == group).all()
    keys = [(int(group[i]), text[at[i]:at[i] + 30]) for i in order]
    assert keys == sorted(keys)


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where("doc_id < 0")
    assert remove_repeated_strings(none).count() == remove_repeated_passages(none).count() == 0
