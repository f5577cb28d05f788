"""Packing documents into training sequences of a fixed token capacity.

The plan is made for lengths, not documents: the counts of each piece length
(at most `capacity` numbers) decide how many sequences combine which lengths.
Pieces above a third of the capacity are matched first, at most two to a
sequence; shorter ones go, longest first, into the smallest gap that holds them.
Each piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.stores import stored
from cardrisk.llm.texts import documents_text, slices
from cardrisk.llm.tokens import text_encoder

PART_ROWS = 1 << 14
"""Pieces of one length are ranked in parts of about this many, so that a common length fills many tasks."""


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each whole text plus `end_id`, cut into pieces of at most `capacity`.

    A document that fits stays whole.  A longer one is cut into full pieces, and
    its first piece takes what is left over.  Null texts count as empty and give
    one piece of one token.
    """
    def cut(batches):
        encoder = text_encoder(tokenizer)
        for batch in slices(batches):
            ids, bounds = encoder.encode(batch["text"])
            rows = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                tokens = np.append(ids[a:b], end_id).astype("<u4")
                ends = range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(tokens[start:end])))
                    start = end
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return documents_text(docs, id_col, text_col).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for `counts[length]` pieces of each length.

    Returns rows (length, first rank, pieces, first sequence, offset): pieces of
    consecutive ranks lie at `offset` in consecutive sequences.
    """
    left = {n: c for n, c in counts.items() if c}
    given = dict.fromkeys(left, 0)
    places: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> ranges (first sequence, sequences)
    free: list[int] = []  # the gaps in use, ascending
    sequences = 0

    def put(length: int, n: int, at: int, offset: int) -> None:
        places.append((length, given[length], n, at, offset))
        given[length] += n
        left[length] -= n

    def leave(gap: int, at: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(free, gap)
            gaps[gap].append((at, n))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        k = bisect_left(large, capacity - length + 1) - 1
        while k >= 0 and not left[large[k]]:
            large.pop(k)
            k -= 1
        if k < 0:
            n, mate = left[length], 0
        elif large[k] == length:
            n, mate = left[length] // 2, length
            if not n:  # a last single one: pair it with the next shorter length
                k -= 1
                while k >= 0 and not left[large[k]]:
                    k -= 1
                n, mate = 1, large[k] if k >= 0 else 0
        else:
            mate = large[k]
            n = min(left[length], left[mate])
        put(length, n, sequences, 0)
        if mate:
            put(mate, n, sequences, length)
        leave(capacity - length - mate, sequences, n)
        sequences += n

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(free, length)
            if k == len(free):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            gap = free[k]
            at, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], free[k]
            fit = min(gap // length, -(-left[length] // n))
            if left[length] < n:
                leave(gap, at + left[length], n - left[length])
                n = left[length]
            elif left[length] < n * fit:
                fit -= 1
            for i in range(fit):
                put(length, n, at, capacity - gap + i * length)
            leave(gap - fit * length, at, n)
    return places


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Pieces fill each sequence from offset 0 without gaps.  Rows with the same id
    are packed each on its own.  The driver holds one count for each length and for
    each PART_ROWS pieces.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    totals = np.zeros(capacity + 1, dtype=np.int64)
    for r in pieces.groupBy("length").count().collect():
        totals[r["length"]] = r["count"]
    parts = np.maximum(-(-totals // PART_ROWS), 1)
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.get(F.lit(parts.tolist()), F.col("length").cast("int"))).cast("long")
    pieces = pieces.withColumn("part", part + F.get(F.lit((np.cumsum(parts) - parts).tolist()), F.col("length").cast("int")))
    cells = np.zeros(int(parts.sum()), dtype=np.int64)
    for r in pieces.groupBy("part").count().collect():
        cells[r["part"]] = r["count"]
    before = np.cumsum(cells) - cells
    before -= np.repeat(before[np.cumsum(parts) - parts], parts)  # pieces of the same length in earlier parts
    places = np.array(plan_lengths({n: int(c) for n, c in enumerate(totals) if c}, capacity),
                      dtype=np.int64).reshape(-1, 5)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    keys = (places[:, 0] << 44) + places[:, 1]
    shared = spark.sparkContext.broadcast((before, keys, places))

    def place(batches):
        first, starts, table = shared.value
        for b in batches:
            length = b["length"].to_numpy()
            rank = first[b["part"].to_numpy()] + b["nth"].to_numpy() - 1
            row = table[np.searchsorted(starts, (length << 44) + rank, side="right") - 1]
            out = [b[c] for c in kept] + [pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])]
            yield pa.RecordBatch.from_arrays(out, [*kept, "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    nth = F.row_number().over(Window.partitionBy("part").orderBy("doc_id", "piece"))
    return pieces.withColumn("nth", nth).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
