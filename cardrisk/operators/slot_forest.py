"""Random forest over one slot for each card and merchant, with work that follows the rows, not the slots.

A row has one active slot in each block, however many slots there are, so rows hold
places instead of vectors.  All trees grow together, one level at a time: tasks count
the rows of each node by the slots drawn for it, the counts are summed and compared as
tables, and the driver gets the best split of each node.

A tree is fitted on its own bootstrap sample, drawn with replacement from all rows.
The draws of a row follow from its contents, so the same rows give the same forest
however they are laid out.  As in MLlib's forests, leaves of one parent that predict the
same class are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .features import Encoding

#: Share of rows drawn at most 0, 1, 2, ... times when as many rows are drawn as there are.
_DRAWS = np.cumsum([np.exp(-1) / np.prod(np.arange(1.0, n + 1)) for n in range(16)])
_NODES = "tree int, node int, place int, value double, gain double, rows double, fraud double"


@dataclass(frozen=True)
class Tree:
    depth: int
    numNodes: int


@dataclass
class SlotForest:
    """Trees as arrays over (tree, node); the children of node i are 2i and 2i + 1, and the root is 1.

    `place` is the position of the split's column, -1 in a leaf.  Rows go right that have
    the slot `value` in one of the first `blocks` columns, or more than `value` in a later one.
    """
    numFeatures: int
    blocks: int
    place: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    fraud: np.ndarray

    @classmethod
    def empty(cls, width: int, blocks: int, trees: int, depth: int) -> SlotForest:
        shape = (trees, 2 << depth)
        return cls(width, blocks, np.full(shape, -1, "int32"), *(np.zeros(shape) for _ in range(4)))

    @property
    def getNumTrees(self) -> int:
        return len(self.place)

    @property
    def treeWeights(self) -> list[float]:
        return [1.0] * len(self.place)

    @property
    def trees(self) -> list[Tree]:
        splits = [np.flatnonzero(tree >= 0) for tree in self.place]
        return [Tree(int(s.max()).bit_length() if len(s) else 0, 2 * len(s) + 1) for s in splits]

    def reached(self, tree: int, places: np.ndarray) -> np.ndarray:
        """The node where each row ends up."""
        node = np.ones(len(places), "int64")
        every = np.arange(len(places))
        for _ in range(self.place.shape[1].bit_length() - 2):
            place, value = self.place[tree][node], self.value[tree][node]
            x = places[every, place]
            right = np.where(place < self.blocks, x == value, ~(x <= value))
            node = np.where(place >= 0, 2 * node + right, node)
        return node

    def probability(self, places: np.ndarray) -> np.ndarray:
        """Mean over trees of the fraud share in the leaf that a row reaches."""
        share = self.fraud / np.maximum(self.rows, 1)
        return sum((share[t][self.reached(t, places)] for t in range(len(share))), np.zeros(len(places))) / len(share)

    def importances(self, columns: int) -> np.ndarray:
        """Impurity decrease by the splits on each column, every tree with a split weighing the same."""
        total = np.zeros(columns)
        for place, gain in zip(self.place, self.gain * self.rows):
            each = np.bincount(place[place >= 0], gain[place >= 0], columns)
            total += each / (each.sum() or 1)
        return total / (total.sum() or 1)

    def merge_leaves(self) -> None:
        """Make a leaf of every split whose two leaves predict the same class."""
        flags = 2 * self.fraud > self.rows
        for node in range(self.place.shape[1] // 2 - 1, 0, -1):
            left, right = 2 * node, 2 * node + 1
            same = (self.place[:, left] < 0) & (self.place[:, right] < 0) & (flags[:, left] == flags[:, right])
            self.place[same, node] = -1

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        held = [(int(t), int(n), int(self.place[t, n]), *(float(a[t, n]) for a in (self.value, self.gain, self.rows, self.fraud)))
                for t, n in zip(*np.nonzero(self.rows))]
        spark.createDataFrame(held, _NODES).coalesce(1).write.parquet(f"{path}/nodes")
        shape = [(self.numFeatures, self.blocks, *self.place.shape)]
        spark.createDataFrame(shape, "width int, blocks int, trees int, nodes int").coalesce(1).write.parquet(f"{path}/shape")

    @classmethod
    def load(cls, path: str) -> SlotForest:
        spark = SparkSession.active()
        shape = spark.read.parquet(f"{path}/shape").first()
        forest = cls.empty(shape["width"], shape["blocks"], shape["trees"], shape["nodes"].bit_length() - 2)
        for tree, node, *held in spark.read.parquet(f"{path}/nodes").collect():
            for array, x in zip((forest.place, forest.value, forest.gain, forest.rows, forest.fraud), held):
                array[tree, node] = x
        return forest


def _matrix(places: pa.Array) -> np.ndarray:
    return places.flatten().to_numpy(zero_copy_only=False).reshape(len(places), -1)


def predict(forest: SlotForest, rows: DataFrame) -> DataFrame:
    """Adds fraud_probability and prediction to rows with `places`."""
    @F.arrow_udf("double")
    def probability(places: pa.Array) -> pa.Array:
        return pa.array(forest.probability(_matrix(places)))

    scored = rows.withColumn("fraud_probability", probability("places"))
    return scored.withColumn("prediction", (F.col("fraud_probability") > 0.5).cast("double"))


def split_points(rows: DataFrame, first: int, columns: int, bins: int) -> list[np.ndarray]:
    """Up to bins - 1 values between which each number column from place `first` on has about equally many rows.

    Distinct values are sorted across tasks; the driver gets the two ends of each bin.
    """
    if first == columns:
        return []
    numbers = F.posexplode(F.slice("places", first + 1, columns - first)).alias("column", "value")
    part = F.spark_partition_id().alias("part")
    ordered = (rows.select(numbers).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
               .orderBy("column", "value").select("*", part).checkpoint())
    sums = ordered.groupBy("column", "part").agg(F.sum("n").alias("held"))
    column = Window.partitionBy("column")
    earlier = column.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("column", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
                       F.sum("held").over(column).alias("total"))
    so_far = F.sum("n").over(Window.partitionBy("column", "part").orderBy("value"))
    placed = ordered.join(F.broadcast(sums), ["column", "part"]).withColumn(
        "bin", F.floor((F.col("before") + so_far - 1) * bins / F.col("total")))
    ends = placed.groupBy("column", "bin").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    found = [[] for _ in range(columns - first)]
    for r in sorted(ends.collect(), key=lambda r: (r["column"], r["bin"])):
        found[r["column"]].append((r["low"], r["high"]))
    return [np.array([(high + low) / 2 for (_, high), (low, _) in zip(b, b[1:])]) for b in found]


def numbered_draws(rows: DataFrame, columns, parts: int) -> DataFrame:
    """Adds `draw`, a number that follows from a row's `columns`; equal rows get different ones."""
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy(columns[0]))
    return rows.repartition(parts, *columns).withColumn("draw", F.xxhash64(*columns, copy))


def _times(draw: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree's sample holds each row."""
    z = draw + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_DRAWS, ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53, side="right")


def _drawn_slots(open_nodes: np.ndarray, tree: int, width: int, seed: int) -> np.ndarray:
    """Ascending i * width + slot for the slots that may split the i-th open node; sqrt(width) for each."""
    each = [np.random.default_rng([seed, tree, int(node)]).choice(width, ceil(sqrt(width)), replace=False) + i * width
            for i, node in enumerate(open_nodes)]
    return np.sort(np.concatenate(each))


def _counts(forest: SlotForest, opened: list[np.ndarray], points: list[np.ndarray], seed: int):
    """Function from rows to their counts by tree, open node, drawn slot and bin, leaving out the lowest bin."""
    width, blocks = forest.numFeatures, forest.blocks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = {t: _drawn_slots(nodes, t, width, seed) for t, nodes in enumerate(opened) if len(nodes)}
        for batch in batches:
            places, label = _matrix(batch["places"]), batch["label"].to_numpy()
            draw = batch["draw"].to_numpy().view("uint64")
            bins = [np.searchsorted(p, places[:, blocks + i]) for i, p in enumerate(points)]
            slots = [places[:, i].astype("int64") for i in range(blocks)]
            slots += [np.where(b > 0, width - len(points) + i, -1) for i, b in enumerate(bins)]
            bins = [np.ones(len(label), "int64")] * blocks + bins
            for tree, keys in drawn.items():
                nodes, times = forest.reached(tree, places), _times(draw, tree, seed)
                rank = np.minimum(np.searchsorted(opened[tree], nodes), len(opened[tree]) - 1)
                held = (opened[tree][rank] == nodes) & (times > 0)
                found = []
                for place, (slot, at) in enumerate(zip(slots, bins)):
                    rows = np.flatnonzero(held & (slot >= 0))
                    key = rank[rows] * width + slot[rows]
                    rows = rows[keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] == key]
                    found.append(np.stack([rank[rows], np.full(len(rows), place), slot[rows], at[rows], times[rows],
                                           times[rows] * label[rows]]))
                rank, place, slot, at, drawn_rows, fraud = np.concatenate(found, axis=1)
                if len(rank):
                    code = (rank * width + slot) * (1 << 16) + at
                    _, one, group = np.unique(code, return_index=True, return_inverse=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(one), tree)), *(pa.array(a[one]) for a in (opened[tree][rank], place, slot, at)),
                         *(pa.array(np.bincount(group, a).astype("int64")) for a in (drawn_rows, fraud))],
                        names=["tree", "node", "place", "slot", "bin", "rows", "fraud"])

    return run


def _best_splits(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The split of each node that lowers its Gini impurity most; ties go to the smaller slot and value."""
    above = Window.partitionBy("tree", "node", "place", "slot").orderBy(F.desc("bin"))
    right = (counts.groupBy("tree", "node", "place", "slot", "bin").agg(F.sum("rows").alias("n"), F.sum("fraud").alias("f"))
             .select("tree", "node", "place", "slot", "bin", F.sum("n").over(above).alias("rows"), F.sum("f").over(above).alias("fraud")))
    n, f, all_n, all_f = (F.col(c).cast("double") for c in ("rows", "fraud", "all_rows", "all_fraud"))
    impure = lambda rows, fraud: 2 * fraud * (rows - fraud) / rows
    gain = (impure(all_n, all_f) - impure(n, f) - impure(all_n - n, all_f - f)) / all_n
    best = F.max(F.struct("gain", (-F.col("slot")).alias("slot"), (-F.col("bin")).alias("bin"), "place", "rows", "fraud")).alias("best")
    return (right.join(F.broadcast(totals), ["tree", "node"]).where("rows < all_rows").withColumn("gain", gain)
            .where("gain > 1e-12").groupBy("tree", "node").agg(best).select("tree", "node", "best.*"))


def fit(rows: DataFrame, encoding: Encoding, points: list[np.ndarray], trees: int, depth: int, seed: int) -> SlotForest:
    """Fit on stored rows with `places`, `label` and `draw`; `points` are the number columns' split points."""
    spark, blocks = rows.sparkSession, len(encoding.categorical)
    forest = SlotForest.empty(encoding.vector_width(), blocks, trees, depth)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, draw = batch["label"].to_numpy(), batch["draw"].to_numpy().view("uint64")
            times = [_times(draw, t, seed) for t in range(trees)]
            yield pa.RecordBatch.from_arrays([pa.array(range(trees), "int64"), pa.array([int(t.sum()) for t in times], "int64"),
                                              pa.array([int(t @ label) for t in times], "int64")], names=["tree", "rows", "fraud"])

    drawn = rows.select("label", "draw").mapInArrow(sizes, "tree long, rows long, fraud long")
    for r in drawn.groupBy("tree").agg(F.sum("rows").alias("rows"), F.sum("fraud").alias("fraud")).collect():
        forest.rows[r["tree"], 1], forest.fraud[r["tree"], 1] = r["rows"], r["fraud"]
    for level in range(depth):
        mixed = (forest.fraud > 0) & (forest.fraud < forest.rows)
        opened = [np.flatnonzero(m[1 << level:2 << level]) + (1 << level) for m in mixed]
        totals = [(t, int(n), int(forest.rows[t, n]), int(forest.fraud[t, n])) for t, nodes in enumerate(opened) for n in nodes]
        if not totals:
            break
        counts = rows.mapInArrow(_counts(forest, opened, points, seed),
                                 "tree long, node long, place long, slot long, bin long, rows long, fraud long")
        for r in _best_splits(counts, spark.createDataFrame(totals, "tree long, node long, all_rows long, all_fraud long")).collect():
            t, n, place = r["tree"], r["node"], r["place"]
            forest.place[t, n], forest.gain[t, n] = place, r["gain"]
            forest.value[t, n] = -r["slot"] if place < blocks else points[place - blocks][-r["bin"] - 1]
            for array, right in ((forest.rows, r["rows"]), (forest.fraud, r["fraud"])):
                array[t, 2 * n], array[t, 2 * n + 1] = array[t, n] - right, right
    forest.merge_leaves()
    return forest
