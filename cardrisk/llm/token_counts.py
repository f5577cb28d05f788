"""Token counts of parts of a document, from one encoding of the whole text.

Encoding parts on their own gives other tokens at their borders.  Here the
whole text is encoded once, and each token goes, by its characters, to the
section that holds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardrisk.llm.texts import documents_text, slices
from cardrisk.llm.tokens import text_encoder

RULES = ("first", "last", "most")


def attribute(tokens: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Section of each token (id, start, end); sections begin at `starts` and end where the next begins.

    A token across a border goes to the section of its first or last character, or
    to the one with most of its characters, the earliest on a tie.
    """
    a, b = tokens[:, 1], np.maximum(tokens[:, 2], tokens[:, 1] + 1)
    first, last = (np.searchsorted(starts, x, side="right") - 1 for x in (a, b - 1))
    if rule == "first":
        return first
    if rule == "last":
        return last
    best, most = first.copy(), np.zeros(len(a), dtype=np.int64)
    ends = np.append(starts[1:], np.iinfo(np.int64).max)
    for step in range(int((last - first).max(initial=0)) + 1):
        k = np.minimum(first + step, last)
        held = np.minimum(b, ends[k]) - np.maximum(a, starts[k])
        better = held > most
        best[better], most[better] = k[better], held[better]
    return best


def section_token_counts(docs: DataFrame, tokenizer: str, border: str = "\n", rule: str = "first",
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and section: doc_id, section, start, n_chars, n_tokens.

    A section ends after each `border` (one ASCII character; by default sections are
    lines), and `start` and `n_chars` count characters.  A document's counts add up
    to the tokens of its whole text; `rule` (first, last, most) places tokens that
    cross a border.  A null or empty text gives one empty section without tokens.
    """
    if rule not in RULES or len(border.encode()) != 1:
        raise ValueError("rule must be first, last or most, and border one ASCII character")

    def count(batches):
        encoder = text_encoder(tokenizer, spans=True)
        for batch in slices(batches, limit=4 << 20):
            tokens, bounds = encoder.encode(batch["text"])
            lines = pc.split_pattern(batch["text"], border)
            per_doc = pc.list_value_length(lines).to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), per_doc)
            last = np.cumsum(per_doc) - 1
            chars = pc.utf8_length(lines.flatten()).to_numpy().astype(np.int64) + 1
            chars[last] -= 1
            drop = np.zeros(len(chars), dtype=bool)  # nothing follows a final border
            drop[last] = (chars[last] == 0) & (per_doc > 1)
            chars, owner = chars[~drop], owner[~drop]
            size = np.bincount(owner, weights=chars, minlength=batch.num_rows).astype(np.int64)
            begin = np.cumsum(chars) - chars
            base = np.cumsum(size) - size
            # all texts lie on one line of characters, one place apart, so no token reaches the next text
            moved = tokens.copy()
            token_doc = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            moved[:, 1:] += (base + np.arange(batch.num_rows))[token_doc][:, None]
            n = np.bincount(attribute(moved, begin + owner, rule), minlength=len(chars))
            first = np.searchsorted(owner, owner)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(owner)), pa.array((np.arange(len(owner)) - first).astype(np.int32)),
                pa.array(begin - base[owner]), pa.array(chars), pa.array(n.astype(np.int64))],
                ["doc_id", "section", "start", "n_chars", "n_tokens"])

    return documents_text(docs, id_col, text_col).mapInArrow(
        count, "doc_id long, section int, start long, n_chars long, n_tokens long")
