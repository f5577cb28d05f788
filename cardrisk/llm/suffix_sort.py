"""Removing repeated byte strings by a suffix sort that compares hashes.

Prefix hashes tell in one step whether two suffixes agree over any length, so a
binary search finds how far they agree, and the next byte orders them.  Merge
sort then needs a logarithmic number of steps for each comparison, and equal
strings end up side by side, where their bytes are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardrisk.llm.repeats import Passages, Scale, covered, repeated_windows, same_passages
from cardrisk.llm.texts import documents_text, raw, slices


def common_length(p: Passages, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Number of bytes, at most `width`, over which the suffixes at a and b agree."""
    whole = p.hashes(a, width) == p.hashes(b, width)
    same = np.where(whole, width, 0)
    differ = np.flatnonzero(~whole)
    step = 1 << (width.bit_length() - 1)
    while step and len(differ):
        longer = differ[same[differ] + step <= width]
        at, to = a[longer] + same[longer], b[longer] + same[longer]
        same[longer[p.hashes(at, step) == p.hashes(to, step)]] += step
        step >>= 1
    return same


def sort_suffixes(p: Passages, at: np.ndarray, group: np.ndarray, width: int) -> np.ndarray:
    """Order of the suffixes at `at` by their first `width` bytes, each group (ascending) on its own.

    All groups are merged together, runs of 1, 2, 4 ... suffixes at a time: a suffix
    moves behind those of the neighbouring run that come before it.
    """
    n = len(at)
    first = np.searchsorted(group, group)
    size = np.searchsorted(group, group, side="right") - first
    place, order = np.arange(n) - first, np.arange(n)
    run = 1
    while len(busy := np.flatnonzero(size > run)):  # groups that are not yet one sorted run
        head, end, nth = first[busy], size[busy], place[busy]
        mine = nth // run * run
        other = np.where(nth // run % 2 == 0, mine + run, mine - run)
        low, high = head + np.minimum(other, end), head + np.minimum(other + run, end)
        begin, left, suffix = low.copy(), other > mine, at[order[busy]]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            a, b = suffix[open_], at[order[middle]]
            same = common_length(p, a, b, width)
            last = len(p.data) - 1
            x, y = p.data[np.minimum(a + same, last)], p.data[np.minimum(b + same, last)]
            before = np.where(same == width, ~left[open_], y < x)  # equal suffixes keep their order
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        moved = order.copy()
        moved[head + np.minimum(mine, other) + (nth - mine) + (low - begin)] = order[busy]
        order = moved
        run *= 2
    return order


def repeated_strings(width: int):
    """Marks suffixes whose first `width` bytes also start another suffix of the group."""
    def mark(p: Passages, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), dtype=bool)
        order = sort_suffixes(p, at, group, width)
        a, b = order[:-1], order[1:]
        close = np.flatnonzero(group[a] == group[b])
        close = close[p.hashes(at[a[close]], width) == p.hashes(at[b[close]], width)]
        equal = close[same_passages(p, at[a[close]], at[b[close]], width)]
        out[a[equal]] = out[b[equal]] = True
        return out

    return mark


def remove_repeated_strings(docs: DataFrame, width: int = 200, seed: int = 32, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, spans, kept.

    A byte of the UTF-8 text is removed when it lies in a string of `width` bytes
    that also starts anywhere else, in another document or the same.  `spans` lists
    the removed runs as (start, length), and `kept` holds the bytes that are left,
    which can part a character.  A null text counts as empty.
    """
    scale = Scale("byte", width, seed)
    texts = documents_text(docs, id_col, text_col)
    runs = repeated_windows(texts, scale, repeated_strings(width))

    def clean(batches):
        for batch in slices(batches):
            data, bounds = raw(batch["text"])
            gone = covered(batch["runs"], bounds, width)
            kept, spans = [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                edge = np.flatnonzero(np.diff(gone[a:b].view(np.int8), prepend=0, append=0))
                kept.append(data[a:b][~gone[a:b]].tobytes() if len(edge) else data[a:b].tobytes())
                spans.append([{"start": s, "length": e - s} for s, e in edge.reshape(-1, 2).tolist()])
            removed = np.diff(np.append(0, np.cumsum(gone))[bounds])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans, kind), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return texts.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        clean, "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, length: long>>, kept binary")
