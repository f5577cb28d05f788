"""Removing repeated word sequences with suffix trees over parts of the suffixes.

Suffixes are split by a prefix into groups that fit in memory: those around one
anchor phrase, or, for phrases that occur everywhere, those that share a whole
window.  Each group's tree is grown from the root down, and only along branches
with several suffixes; an inner node `width` words deep is a repeated passage, once
the words of its suffixes have been compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardrisk.llm.repeats import Passages, Scale, covered, repeated_windows, same_passages
from cardrisk.llm.texts import documents_text, raw, slices, words


def deep_nodes(width: int):
    """Marks suffixes below an inner node of the group's tree that is at least `width` words deep."""
    def mark(p: Passages, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        live, node, depth, step = np.arange(len(at)), group, 0, 1
        while depth < width and len(live):
            step = min(step, width - depth)
            edge = p.hashes(at[live] + depth, step)  # the label of the branch that each suffix takes
            order = np.lexsort((edge, node))
            live, node, edge = live[order], node[order], edge[order]
            new = np.ones(len(live), dtype=bool)
            new[1:] = (node[1:] != node[:-1]) | (edge[1:] != edge[:-1])
            child = np.cumsum(new) - 1
            inner = np.bincount(child)[child] > 1
            live, node = live[inner], child[inner]
            depth, step = depth + step, 2 * step
        order = np.lexsort((live, node))  # branches were told apart by hashes, so the words below a node are compared
        live, node = live[order], node[order]
        near = np.flatnonzero(node[1:] == node[:-1])
        near = near[same_passages(p, at[live[near]], at[live[near + 1]], width)]
        out = np.zeros(len(at), dtype=bool)
        out[live[near]] = out[live[near + 1]] = True
        return out

    return mark


def remove_repeated_passages(docs: DataFrame, width: int = 35, seed: int = 8, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept.

    A word is removed when it lies in a window of `width` words whose sequence also
    starts anywhere else, in another document or the same.  Words are split at ASCII
    white space and compared unchanged; `kept` joins those left by single spaces.
    A null text has no words.
    """
    scale = Scale("word", width, seed)
    texts = documents_text(docs, id_col, text_col)
    runs = repeated_windows(texts, scale, deep_nodes(width))

    def clean(batches):
        for batch in slices(batches):
            data, offsets = raw(batch["text"])
            bounds = words(data, offsets)[3]
            gone = covered(batch["runs"], bounds, width)
            removed = np.diff(np.append(0, np.cumsum(gone))[bounds])
            kept = []
            for text, a, b, n in zip(batch["text"].cast(pa.binary()).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(),
                                     removed.tolist()):
                found = text.split()
                kept.append(b" ".join([w for w, g in zip(found, gone[a:b].tolist()) if not g] if n else found))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(bounds)), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        clean, "doc_id long, n_words long, n_removed long, kept string")
