"""Near-duplicate vectors by lattice hashing.

A table of buckets is made by a random projection to eight dimensions, where
the nearest point of the E8 lattice is a vector's home cell.  Each vector also
visits the neighbouring cells nearest to it.  Vectors that share a cell, one of
them at home, are compared by cosine.  At cosine 0.93 two vectors miss each
other in one table with probability of about 0.13, and in all six with 5e-6.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.components import connected_components, local_components
from cardrisk.llm.stores import stored
from cardrisk.llm.texts import mix, whole_groups

_STEP = np.uint64(0xD6E8FEB86659FD93)


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of 1 or -1, or all halves with an even number of minus signs."""
    whole = [v for v in product((-1.0, 0.0, 1.0), repeat=8) if sum(map(abs, v)) == 2]
    half = [v for v in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(whole + half)


NEIGHBOURS = _shortest()


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of each row: even-sum integers, or those moved by one half everywhere."""
    a, b = _even_point(x), _even_point(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


@dataclass(frozen=True)
class Lattice:
    """Number of tables, neighbouring cells visited in each, and the size of a cell for unit vectors."""

    tables: int = 6
    visits: int = 6
    cell: float = 0.6

    def cells(self, unit: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Cell keys of unit vectors, (rows, tables, 1 + visits), the home cell first.

        Only vectors of the same `part` and length share cells.
        """
        n, size = unit.shape
        out = np.empty((n, self.tables, 1 + self.visits), dtype=np.uint64)
        wide = max(size, 8)
        for t in range(self.tables):
            turn = np.linalg.qr(np.random.default_rng((t, wide)).normal(size=(wide, 8)))[0][:size]
            x = unit @ turn * (np.sqrt(wide / 8) / self.cell)
            home = nearest_point(x)
            near = np.argsort(-(x - home) @ NEIGHBOURS.T, axis=1, kind="stable")[:, :self.visits]
            points = np.concatenate([home[:, None], home[:, None] + NEIGHBOURS[near]], axis=1)
            key = np.broadcast_to(mix(part.view(np.uint64) + np.uint64(size * 64 + t))[:, None], points.shape[:2])
            for k in range(8):
                key = mix((key + (2 * points[:, :, k]).astype(np.int64).view(np.uint64)) * _STEP)
            out[:, t] = key
        return out


def _unit(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(rows, unit vectors in double precision) for each length of vector in an Arrow list array."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    out = []
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        x = flat[starts[rows][:, None] + np.arange(size)]
        x = x / np.abs(x).max(axis=1, keepdims=True)
        out.append((rows, x / np.sqrt((x * x).sum(axis=1, keepdims=True))))
    return out


def _first_cells(lattice: Lattice, unit: np.ndarray, part: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Key of the first cell that each pair of rows (a, b) shares; a pair is counted there alone."""
    used = np.unique(np.concatenate([a, b]))
    cells = lattice.cells(unit[used], part[used])
    a, b = np.searchsorted(used, a), np.searchsorted(used, b)
    out = np.zeros(len(a), dtype=np.uint64)
    for at in range(0, len(a), 1 << 16):
        x, y = cells[a[at:at + (1 << 16)]], cells[b[at:at + (1 << 16)]]
        met = np.stack([(x[:, :, :1] == y).any(axis=2), (y[:, :, :1] == x).any(axis=2)], axis=2).reshape(len(x), -1)
        homes = np.stack([x[:, :, 0], y[:, :, 0]], axis=2).reshape(len(x), -1)
        out[at:at + (1 << 16)] = homes[np.arange(len(x)), met.argmax(axis=1)]
    return out


def near_vectors(vectors: DataFrame, similarity: float = 0.93, lattice: Lattice = Lattice(), block: int = 256,
                 id_col: str = "vec_id", vector_col: str = "embedding", part_col: str = "label") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Two vectors of the same part (a null part has none) are linked when their
    cosine is at least `similarity`.  component_id is the smallest id reachable
    over links, and that vector is kept.  Vectors that are null, empty or zero, or
    hold a null or non-finite number, are linked with nothing.  Equal vectors are
    compared once.  A cell with more than `block` vectors is cut into blocks, and
    each pair of blocks is compared on its own, so no task holds a whole cell.
    """
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(F.col(part_col).isNotNull() & sound, vector).alias("vector"),
                          F.xxhash64(part_col).alias("part"))
    classes = stored(rows.where("vector is not null").groupBy("part", "vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                ids, part = batch["id"].to_numpy(), batch["part"].to_numpy()
                for at, unit in _unit(batch["vector"]):
                    keys = lattice.cells(unit, part[at])
                    each = keys.shape[1] * keys.shape[2]
                    home = np.broadcast_to(np.arange(keys.shape[2]) == 0, keys.shape)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids[at], each)), pa.array(keys.reshape(-1).view(np.int64)),
                         pa.array(home.reshape(-1))], ["id", "key", "home"])

    cells = stored(classes.mapInArrow(place, "id long, key long, home boolean"), "cells")
    shared = stored(cells.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.max("home").alias("lived_in"))
                    .where("members > 1 and lived_in").select("key", F.ceil(F.col("members") / block).alias("blocks")), "shared")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = (cells.join(shared, "key").withColumn("own", own)
             .select("id", "key", "home", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("id", "key", "home", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(batches):
        for table in whole_groups(batches, ["key", "i", "j"]):
            ids, copies, key, home, own, part = (table[c].to_numpy() for c in ("id", "copies", "key", "home", "own", "part"))
            split = table["i"].to_numpy() != table["j"].to_numpy()
            for at, unit in _unit(table["vector"].combine_chunks()):
                k, i, j = key[at], table["i"].to_numpy()[at], table["j"].to_numpy()[at]
                new = np.flatnonzero((k[1:] != k[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])) + 1
                left, right = [], []
                for s, e in zip([0, *new.tolist()], [*new.tolist(), len(at)]):
                    if e - s > 1:
                        a, b = np.nonzero(np.triu(unit[s:e] @ unit[s:e].T >= similarity, 1))
                        if len(a):
                            left.append(a + s)
                            right.append(b + s)
                if not left:
                    continue
                a, b = np.concatenate(left), np.concatenate(right)
                ok = (home[at][a] | home[at][b]) & (~split[at][a] | (own[at][a] != own[at][b]))
                a, b = a[ok], b[ok]
                if not len(a):
                    continue
                first = _first_cells(lattice, unit, part[at], a, b) == k[a].view(np.uint64)
                links = (np.bincount(a[first], copies[at][b[first]], len(at))
                         + np.bincount(b[first], copies[at][a[first]], len(at))).astype(np.int64)
                root = local_components(len(at), a, b)
                found = np.unique(np.concatenate([a, b]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at][found]), pa.array(ids[at][root[found]]), pa.array(links[found])], ["id", "root", "links"])

    groups = dealt.join(classes, "id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    links = stored(groups.mapInArrow(compare, "id long, root long, links long"), "links")
    found = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = stored(classes.join(counted, "id", "left").join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "part", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")), "named")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, ["part", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
