"""Shared handling of Arrow batches: slices, groups, words and rolling hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than ASCII white space."""

WHITE_SPACE = " \t\n\x0b\x0c\r"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[ord(c) for c in WHITE_SPACE]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so powers can be inverted modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def documents_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator reads, with null texts as empty ones."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that `column` holds about `limit` bytes in each (a longer row stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = raw(batch[column])
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def whole_groups(batches, keys: list[str], rows: int = 1 << 15):
    """Arrow tables of about `rows` sorted rows that never part a group of equal keys."""
    held, n = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            table = pa.Table.from_batches(held)
            same = np.ones(n, dtype=bool)
            for k in keys:
                column = table[k].to_numpy()
                same &= column == column[-1]
            cut = n - int(np.argmin(same[::-1])) if not same.all() else 0
            if cut:
                yield table.slice(0, cut).combine_chunks()
            held, n = table.slice(cut).to_batches(), n - cut
    if n:
        yield pa.Table.from_batches(held).combine_chunks()


def raw(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary array without nulls, and its n + 1 offsets into them."""
    wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
    buffers, n, at = array.buffers(), len(array), array.offset
    offsets = np.frombuffer(buffers[1], dtype=np.int64 if wide else np.int32)[at:at + n + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of values[start:end] for each span, from one prefix sum of a polynomial."""
    n = len(values)
    prefix = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * powers(n), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * powers(n + 1, INVERSE)[starts])


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
          between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a batch of texts: start and end bytes, a 64-bit hash each, and n + 1 word offsets of the texts.

    `between` says for each byte whether it parts words.
    """
    space = between[data]
    first = ~space
    first[1:] &= space[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = ~space[heads]
    last = ~space
    last[:-1] &= space[1:]
    last[heads[1:] - 1] = ~space[heads[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    values = mix((_LOWER if lower else np.arange(256, dtype=np.uint8)).astype(np.uint64) + np.uint64(1))[data]
    return starts, ends, span_hashes(values, starts, ends), np.searchsorted(starts, offsets)
