"""Finding passages that occur more than once, without comparing documents.

A passage is `width` consecutive units (bytes or words) of one document; a
window is one place where it starts.  Each window has an anchor: its `seed`-unit
string with the smallest hash.  Equal windows have equal anchors at the same
place, so a window can only recur where its anchor does.

Consecutive windows with one anchor form a stretch.  Equal stretches are one kind,
and at most two of each kind, wherever they lie, stand for all: their suffixes are
dealt out by anchor, and what is found to recur in one of them recurs in all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.stores import stored
from cardrisk.llm.texts import INVERSE, mix, powers, raw, slices, whole_groups, words

_BYTE = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))
_PLACE = np.uint64(0xFFFFFFFF)

SuffixGroups = Callable[["Passages", np.ndarray, np.ndarray], np.ndarray]
"""(values, start of each suffix, class of each suffix, ascending) -> whether an equal passage starts elsewhere in its class."""


@dataclass(frozen=True)
class Scale:
    """What is compared: windows of `width` bytes or words, anchored by strings of `seed` of them."""

    unit: str
    width: int
    seed: int

    def __post_init__(self):
        if self.unit not in ("byte", "word") or not 0 < self.seed <= self.width:
            raise ValueError("unit must be byte or word, and seed between 1 and width")


class Passages:
    """The units of a batch of texts as 64-bit values, with prefix hashes that give any string's hash at once."""

    def __init__(self, texts: pa.Array, scale: Scale):
        self.data, offsets = raw(texts)
        if scale.unit == "byte":
            self.values, self.bounds = _BYTE[self.data], offsets
            self.starts = self.ends = None
        else:
            self.starts, self.ends, self.values, self.bounds = words(self.data, offsets)
        n = len(self.values)
        self.inverse = powers(n + 1, INVERSE)
        self.prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.values * powers(n)[:n], out=self.prefix[1:])

    def hashes(self, start, length) -> np.ndarray:
        """Hash of the string of `length` units at each start."""
        return (self.prefix[start + length] - self.prefix[start]) * self.inverse[start]

    def same_units(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the bytes or words at a and b are the same."""
        if self.starts is None:
            return self.data[a] == self.data[b]
        size = self.ends[a] - self.starts[a]
        out = size == self.ends[b] - self.starts[b]
        size = np.where(out, size, 0)
        byte = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        wrong = self.data[np.repeat(self.starts[a], size) + byte] != self.data[np.repeat(self.starts[b], size) + byte]
        out[np.repeat(np.arange(len(a)), size)[wrong]] = False
        return out

    def bytes(self, start: int, length: int) -> bytes:
        """Text of `length` > 0 units."""
        if self.starts is None:
            return self.data[start:start + length].tobytes()
        return self.data[self.starts[start]:self.ends[start + length - 1]].tobytes()


def stretches(p: Passages, scale: Scale) -> tuple[np.ndarray, ...]:
    """(text, start in it, windows, place of the anchor, anchor hash, hash of all its units) of each stretch."""
    n, width, choices = len(p.values), scale.width, scale.width - scale.seed + 1
    if n < width:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    at = np.arange(n - scale.seed + 1)
    order = mix(p.hashes(at, scale.seed)) & ~_PLACE | at.astype(np.uint64)  # ties go to the first place
    low, reach = order, 1
    while 2 * reach <= choices:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    if reach < choices:
        low = np.minimum(low[:reach - choices], low[choices - reach:])
    sizes = np.diff(p.bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)[:len(low)]
    valid = np.arange(len(low)) + width <= p.bounds[1:][owner]
    new = np.ones(len(low), dtype=bool)
    new[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1]) | (valid[1:] != valid[:-1])
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(low)))
    start, count = start[valid[start]], count[valid[start]]
    anchor = (low[start] & _PLACE).astype(np.int64)
    return (owner[start], start - p.bounds[owner[start]], count, anchor - start, mix(p.hashes(anchor, scale.seed)).view(np.int64),
            mix(p.hashes(start, count - 1 + width) + count.astype(np.uint64)).view(np.int64))


def _anchored(texts: DataFrame, scale: Scale) -> DataFrame:
    names = ["doc_id", "start", "windows", "place", "key", "code"]

    def run(batches):
        for batch in slices(batches, limit=2 << 20):
            owner, *rest = stretches(Passages(batch["text"], scale), scale)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owner)), *map(pa.array, rest)], names)

    return texts.mapInArrow(run, "doc_id long, start long, windows long, place long, key long, code long")


PASSAGE = ["key", "code", "main", "windows", "place", "text"]
PASSAGE_TYPE = "key long, code long, main boolean, windows long, place long, text binary"
"""One or two stretches of a kind (key, code), the main one first, with their text."""


def _pair(rows: DataFrame, *columns: str) -> DataFrame:
    """The first and, if there is another, the last row of each (key, code); `main` marks the first."""
    row = F.struct(*columns)
    ends = rows.groupBy("key", "code").agg(F.min(row).alias("a"), F.max(row).alias("b"), F.count(F.lit(1)).alias("n"))
    both = F.when(F.col("n") > 1, F.array("a", "b")).otherwise(F.array("a"))
    return ends.select("key", "code", F.posexplode(both).alias("nth", "row")).select("key", "code", (F.col("nth") == 0).alias("main"), "row.*")


def _with_text(texts: DataFrame, samples: DataFrame, scale: Scale) -> DataFrame:
    """The text of each sample stretch."""
    fields = [f for f in PASSAGE if f != "text"]
    lists = stored(samples.groupBy("doc_id").agg(F.collect_list(F.struct("start", *fields)).alias("samples")), "samples")

    def run(batches):
        for batch in slices(batches, limit=2 << 20):
            p = Passages(batch["text"], scale)
            found = batch["samples"]
            owner = np.repeat(np.arange(batch.num_rows), np.diff(found.offsets.to_numpy()))
            flat = found.flatten()
            first = p.bounds[owner] + flat.field("start").to_numpy()
            length = flat.field("windows").to_numpy() - 1 + scale.width
            spans = [p.bytes(s, n) for s, n in zip(first.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays([*(flat.field(f) for f in fields), pa.array(spans, pa.binary())], PASSAGE)

    return stored(texts.join(lists, "doc_id").select("text", "samples").mapInArrow(run, PASSAGE_TYPE), "passages")


def _parted(passages: DataFrame, scale: Scale, part: int) -> DataFrame:
    """Cut stretches into parts of at most `part` windows, keyed by the longer string that all windows of a part hold.

    Parts are laid out from the anchor, so equal windows stay in parts of one key.
    `of_key`, `of_code` and `of_main` name the stretch, and `at` is the part's start in it.
    """
    core = scale.width - part + 1
    names = ["of_key", "of_code", "of_main", "at", "windows", "place", "key", "text", "code"]

    def run(batches):
        for batch in slices(batches, limit=2 << 20):
            p = Passages(batch["text"], scale)
            key, windows, place = (batch[c].to_numpy() for c in ("key", "windows", "place"))
            cells = place // part - (place - windows + 1) // part + 1
            row = np.repeat(np.arange(len(key)), cells)
            cell = place[row] // part - (np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells))
            far = np.minimum(place[row], cell * part + part - 1)  # units between the first window's start and the anchor
            count = far - np.maximum(place[row] - windows[row] + 1, cell * part) + 1
            step = place[row] - far
            first = p.bounds[row] + step
            inner = p.hashes(p.bounds[row] + place[row] - cell * part, core)
            code = mix(p.hashes(first, count - 1 + scale.width) + count.astype(np.uint64))
            spans = [p.bytes(s, n) for s, n in zip(first.tolist(), (count - 1 + scale.width).tolist())]
            own = mix(inner + key[row].view(np.uint64) + cell.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(row)) for c in ("key", "code", "main")), *map(pa.array, (step, count, far, own)),
                 pa.array(spans, pa.binary()), pa.array(code.view(np.int64))], names)

    return stored(passages.select(PASSAGE).mapInArrow(
        run, "of_key long, of_code long, of_main boolean, at long, windows long, place long, key long, text binary, code long"), "parts")


FOUND = "key long, code long, at long, windows long"
"""Runs of repeated windows in the stretches of a kind; `at` is a run's start in them."""


def _compared(passages: DataFrame, scale: Scale, repeated: SuffixGroups) -> DataFrame:
    """Runs of repeated windows in the main stretches, found among the suffixes that share an anchor."""
    def run(batches):
        for table in whole_groups(batches, ["key"], rows=1 << 12):
            p = Passages(table["text"].combine_chunks(), scale)
            key, code, windows, place = (table[c].to_numpy() for c in ("key", "code", "windows", "place"))
            main = table["main"].to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(key)), windows)
            step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            group = np.cumsum(np.append(False, key[1:] != key[:-1]))[row]
            same = group * scale.width + place[row] - step  # equal passages have their anchor at the same place
            order = np.argsort(same, kind="stable")
            same, row, step = same[order], row[order], step[order]
            shared = np.zeros(len(same), dtype=bool)
            shared[1:] = same[1:] == same[:-1]
            shared[:-1] |= shared[1:]
            same, row, step = same[shared], row[shared], step[shared]
            again = repeated(p, p.bounds[row] + step, same) & main[row]
            row, step = row[again], step[again]
            order = np.lexsort((step, row))
            row, step = row[order], step[order]
            new = np.ones(len(row), dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | (step[1:] != step[:-1] + 1)
            at = np.flatnonzero(new)
            count = np.diff(np.append(at, len(row)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[row[at]], code[row[at]], step[at], count)],
                                             ["key", "code", "at", "windows"])

    return stored(passages.select(PASSAGE).repartition("key").sortWithinPartitions("key").mapInArrow(run, FOUND), "compared")


def _recurring(passages: DataFrame, scale: Scale, repeated: SuffixGroups, crowd: int, part: int) -> DataFrame:
    """Runs of repeated windows of every kind (FOUND).

    Anchors with more than `crowd` kinds have their stretches cut into parts, which are
    of kinds of their own; what recurs in a part recurs in the stretch.
    """
    if part > 1:
        crowded = stored(passages.where("main").groupBy("key").count().where(F.col("count") > crowd).select("key"), "crowded")
        if not crowded.isEmpty():
            part = -(-part // 4)
            parts = _parted(passages.join(crowded, "key", "left_semi"), scale, part)
            samples = stored(_pair(parts, "of_key", "of_code", "of_main", "at", "windows", "place", "text"), "samples")
            inner = _recurring(samples, scale, repeated, crowd, part).toDF("key", "code", "more", "run")
            back = parts.where("of_main").join(inner, ["key", "code"]).select(
                F.col("of_key").alias("key"), F.col("of_code").alias("code"), (F.col("at") + F.col("more")).alias("at"),
                F.col("run").alias("windows"))
            return _compared(passages.join(crowded, "key", "left_anti"), scale, repeated).unionByName(back)
    return _compared(passages, scale, repeated)


def repeated_windows(texts: DataFrame, scale: Scale, repeated: SuffixGroups, crowd: int = 256) -> DataFrame:
    """doc_id and `runs`, the (start, windows) runs of windows whose passage also starts elsewhere.

    `texts` has a unique doc_id and a text without nulls.  Documents without such
    windows have no row.  Where more than `crowd` different stretches share an
    anchor, they are cut into parts and dealt out by longer and longer shared
    strings, at last by whole windows, so no task holds all suffixes of a phrase
    that is everywhere.
    """
    common = stored(_anchored(texts, scale).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "anchors")
    found = stored(_anchored(texts, scale).join(common, "key"), "stretches")
    passages = _with_text(texts, _pair(found, "doc_id", "start", "windows", "place"), scale)
    runs = _recurring(passages, scale, repeated, crowd, scale.width).toDF("key", "code", "at", "run")
    run = F.struct((F.col("start") + F.col("at")).alias("start"), F.col("run").alias("windows"))
    return stored(found.join(runs, ["key", "code"]).groupBy("doc_id").agg(F.collect_list(run).alias("runs")), "runs")


def same_passages(p: Passages, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Whether the `width` units from each a equal those from b, by their bytes.

    Neighbouring pairs overlap, so each run of them is compared once from end to end.
    """
    order = np.lexsort((a, b - a))
    x, shift = a[order], (b - a)[order]
    new = np.ones(len(x), dtype=bool)
    new[1:] = (shift[1:] != shift[:-1]) | (x[1:] != x[:-1] + 1)
    head = np.flatnonzero(new)
    size = np.diff(np.append(head, len(x))) + width - 1
    before = np.cumsum(size) - size
    left = np.repeat(x[head] - before, size) + np.arange(int(size.sum()))
    wrong = np.append(0, np.cumsum(~p.same_units(left, left + np.repeat(shift[head], size))))
    at = np.repeat(before - np.arange(len(x))[head], size - width + 1) + np.arange(len(x))
    out = np.empty(len(a), dtype=bool)
    out[order] = wrong[at + width] == wrong[at]
    return out


def covered(runs: pa.Array, bounds: np.ndarray, width: int) -> np.ndarray:
    """Which units of a batch of texts lie in a repeated window; `runs` is a list column and may hold nulls."""
    starts = runs.offsets.to_numpy()
    owner = np.repeat(np.arange(len(runs)), np.diff(starts))
    flat = runs.flatten()
    first = bounds[owner] + flat.field("start").to_numpy()
    edge = np.zeros(bounds[-1] + 1, dtype=np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + flat.field("windows").to_numpy() - 1 + width, -1)
    return np.cumsum(edge[:-1]) > 0
