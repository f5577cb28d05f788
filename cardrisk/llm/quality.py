"""A quality classifier: n-gram indicators weighted by class, and a linear hinge-loss model.

Every feature says whether a byte n-gram occurs in a text.  It is scaled by how
much more often it occurs in good texts than in bad ones (the log-count ratio),
counted over all labelled rows, and dual coordinate descent fits the weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.texts import documents_text, raw, slices, words


@dataclass(frozen=True)
class Settings:
    """`fit_rows` bounds the labelled rows the model is fitted on (more are thinned by a hash of their id)."""

    grams: tuple[int, ...] = (1, 2, 3)
    bits: int = 18
    fit_rows: int = 12_000
    rounds: int = 12
    cost: float = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratio and weight of every feature bucket, and the line from margin to log odds."""

    ratio: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float
    settings: Settings

    def score(self, rows: Iterable[np.ndarray]) -> np.ndarray:
        """Probability that each row of feature buckets is good."""
        return 1 / (1 + np.exp(-(self.slope * margins(rows, self.ratio, self.weights) + self.shift)))


STUTTER = (1 / 32, 1 / 8, 1 / 2)
"""Shares of words equal to the word before them; each one passed is a feature of its own."""


class Indicators:
    """Finds the distinct feature buckets of each text of an Arrow array.

    Features are hashed byte n-grams, and how common word pairs of one repeated word are.
    """

    def __init__(self, settings: Settings):
        self.settings = settings
        self.last = np.zeros(1 << settings.bits, dtype=np.int64)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, offsets = raw(texts)
        bits = self.settings.bits
        _, _, word, bounds = words(data, offsets)
        same = np.concatenate([[0, 0], np.cumsum(word[1:] == word[:-1])])
        n_words = np.maximum(np.diff(bounds), 1)
        share = (same[bounds[1:]] - same[np.minimum(bounds[:-1] + 1, bounds[1:])]) / n_words
        passed = np.searchsorted(STUTTER, share, side="right").tolist()
        steps = np.arange(len(STUTTER), dtype=np.uint32)
        data = data.astype(np.uint32)
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            found = [steps[:passed[i]]]
            for n in self.settings.grams:
                if b - a >= n:
                    value = np.full(b - a - n + 1, n, dtype=np.uint32)
                    for k in range(n):
                        value = value * np.uint32(257) + data[a + k:b - n + 1 + k]
                    found.append(value * np.uint32(0x9E3779B1) >> np.uint32(32 - bits))
            at = np.concatenate(found)
            order = np.arange(len(at))
            self.last[at] = order
            yield at[self.last[at] == order]


def margins(rows: Iterable[np.ndarray], ratio: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Signed distance of each row; rows are scaled to length one and the last weight is a bias."""
    out = []
    for r in rows:
        x = ratio[r]
        out.append(x @ weights[r] / (np.sqrt(x @ x) or 1.0) + weights[-1])
    return np.array(out)


def log_count_ratio(rows: list[np.ndarray], good: np.ndarray, size: int) -> np.ndarray:
    """Log of each bucket's share among good rows over its share among the others, smoothed by one."""
    counts = np.ones((2, size))
    for r, y in zip(rows, good):
        counts[int(y), r] += 1
    share = np.log(counts / counts.sum(axis=1, keepdims=True))
    return share[1] - share[0]


def dual_descent(rows: list[np.ndarray], good: np.ndarray, ratio: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights and a bias that minimise the L2-regularised squared hinge loss, one dual variable a row."""
    w = np.zeros(len(ratio) + 1)
    alpha = np.zeros(len(rows))
    sign = np.where(good, 1.0, -1.0)
    norms = [float(np.sqrt((ratio[r] ** 2).sum())) or 1.0 for r in rows]
    order = np.random.default_rng(3)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            x = ratio[rows[i]] / norms[i]
            slope = sign[i] * (x @ w[rows[i]] + w[-1]) - 1 + alpha[i] / (2 * cost)
            new = max(alpha[i] - slope / (2 + 1 / (2 * cost)), 0.0)
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                w[rows[i]] += step * x
                w[-1] += step
                alpha[i] = new
    return w


def calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through (margin, good), by Newton steps on a lightly damped fit."""
    x = np.column_stack([margin, np.ones(len(margin))])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (good - p) - 1e-2 * line)
        line = line + np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return max(float(line[0]), 1e-3), float(line[1])


def fit_rows(rows: list[np.ndarray], good: np.ndarray, settings: Settings) -> QualityModel:
    """Fit on all rows, after a fit on four fifths of them has set the curve from margins to probabilities.

    Without rows of both kinds every text gets the share of good rows (one half without any).
    """
    size = 1 << settings.bits
    if len(set(good.tolist())) < 2:
        share = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(np.zeros(size), np.zeros(size + 1), 1.0, float(np.log(share / (1 - share))), settings)

    def fit(part):
        some = [r for r, p in zip(rows, part) if p]
        ratio = log_count_ratio(some, good[part], size)
        return ratio, dual_descent(some, good[part], ratio, settings.cost, settings.rounds)

    part = np.arange(len(rows)) % 5 > 0
    slope, shift = calibrate(margins([r for r, p in zip(rows, part) if not p], *fit(part)), good[~part])
    return QualityModel(*fit(np.ones(len(rows), dtype=bool)), slope, shift, settings)


def fit_quality(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(), id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from (id, label) rows which texts are good: label 1 is good, 0 is not, others are ignored.

    At most about `settings.fit_rows` labelled rows are used, so their ids can be
    broadcast and one task can fit the model; only the model reaches the driver.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("good"))
    share = min(1.0, settings.fit_rows / max(known.count(), 1))
    place = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30))
    chosen = known.where(place < int(share * (1 << 30)))

    def fit(batches):
        find, rows, good, ids = Indicators(settings), [], [], []
        for batch in slices(batches):
            rows += find(batch["text"])
            good += batch["good"].to_pylist()
            ids += batch["doc_id"].to_pylist()
        order = np.argsort(np.array(ids, dtype=np.int64), kind="stable")
        model = fit_rows([rows[i] for i in order], np.array(good, dtype=np.int64)[order], settings)
        yield pa.RecordBatch.from_arrays([pa.array([x.astype("<f8").tobytes()]) for x in (model.ratio, model.weights)]
                                         + [pa.array([model.slope]), pa.array([model.shift])], names)

    names = ["ratio", "weights", "slope", "shift"]
    found = (documents_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").repartition(1)
             .mapInArrow(fit, "ratio binary, weights binary, slope double, shift double").collect())
    if not found:
        return fit_rows([], np.zeros(0, dtype=np.int64), settings)
    best = found[0]
    return QualityModel(np.frombuffer(best["ratio"], "<f8"), np.frombuffer(best["weights"], "<f8"),
                        best["slope"], best["shift"], settings)


def keep_good(docs: DataFrame, model: QualityModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows of `docs`, with all their columns, whose text scores at least `least`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        found = shared.value
        find = Indicators(found.settings)
        for batch in slices(batches, text_col):
            yield batch.filter(pa.array(found.score(find(batch[text_col])) >= least))

    return docs.mapInArrow(run, docs.schema)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score, the probability that the whole text is good; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        found = shared.value
        find = Indicators(found.settings)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.score(find(batch["text"])))], ["doc_id", "score"])

    return documents_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double")
