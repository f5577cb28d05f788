"""Token ids as length-delimited binary records with an offset index.

A shard `<name>.rec` is a run of records; `<name>.idx` holds the byte offset of
each as an unsigned 64-bit integer, so records can be read in any order.  A
record is, little-endian:

    uint64 payload length | uint32 masked CRC-32 of those 8 bytes
    payload               | uint32 masked CRC-32 of the payload

and its payload: int64 document id, uint32 bytes per token (2 or 4), the ids.
A checksum is masked (rotated right by 15 bits plus a constant) because the
checksum of data that holds its own checksum is weak.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cardrisk.llm.stores import stored
from cardrisk.llm.texts import documents_text, slices
from cardrisk.llm.tokens import text_encoder
from cardrisk.sources.runs import new_run_dir

MASK = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around a payload."""
    size = struct.pack("<Q", len(payload))
    return b"".join([size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))])


def store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def read_shard(path: str, order: Sequence[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(document id, token ids) of a shard's records, in file order or by the given positions.

    Raises ValueError where a checksum does not hold.
    """
    system, at = store(path)
    offsets = np.frombuffer(system.open_input_stream(at[:-4] + ".idx").read(), dtype="<u8")
    with system.open_input_file(at) as f:
        for i in range(len(offsets)) if order is None else order:
            if f.tell() != offsets[i]:
                f.seek(int(offsets[i]))
            head = f.read(12)
            size, crc = struct.unpack("<QI", head)
            if masked_crc(head[:8]) != crc:
                raise ValueError(f"{path}: damaged length of record {i}")
            body = f.read(size + 4)
            if masked_crc(body[:size]) != struct.unpack("<I", body[size:])[0]:
                raise ValueError(f"{path}: damaged record {i}")
            doc_id, width = struct.unpack("<qI", body[:12])
            yield doc_id, np.frombuffer(body[12:size], dtype=f"<u{width}")


def write_token_records(docs: DataFrame, tokenizer: str, end_id: int, out_dir: str | None = None,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, add `end_id`, and write shards in ascending document order.

    Returns the manifest, one row per shard: shard (its place in the order), path,
    records, tokens.  A null text counts as empty and gives `end_id` alone.  A task
    that runs again writes a new file, and only files of finished tasks are listed.
    `out_dir` must be a folder all executors share; by default a new one is made
    under the session's checkpoint folder.
    """
    spark = docs.sparkSession
    out_dir = out_dir or new_run_dir(spark, "token-records")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches):
        from pyspark import TaskContext

        shard, rows, encoder = TaskContext.get().partitionId(), None, text_encoder(tokenizer)
        name = f"{out_dir}/shard-{shard:06d}-{uuid.uuid4().hex[:8]}.rec"
        system, at = store(name)
        offsets, tokens, place = [], 0, 0
        f = None
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        for batch in slices(batches):
            if f is None:
                system.create_dir(at.rpartition("/")[0], recursive=True)
                f = system.open_output_stream(at)
            ids, bounds = encoder.encode(batch["text"])
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                data = frame(struct.pack("<qI", doc_id, width) + np.append(ids[a:b], end_id).astype(f"<u{width}").tobytes())
                f.write(data)
                offsets.append(place)
                place += len(data)
                tokens += b - a + 1
        if f is not None:
            f.close()
            with system.open_output_stream(at[:-4] + ".idx") as index:
                index.write(np.array(offsets, dtype="<u8").tobytes())
            rows = [[shard], [name], [len(offsets)], [tokens]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["shard", "path", "records", "tokens"])

    ordered = documents_text(docs, id_col, text_col).repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "shard long, path string, records long, tokens long"), "manifest")


def read_token_records(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Read shards back: doc_id, start, n_tokens, ids_crc32 of each record.

    `start` counts the ids of all records before it; the checksum is that of the
    ids as unsigned 32-bit little-endian integers.  The driver holds the manifest.
    """
    shards = manifest.orderBy("shard").collect()
    rows, start = [], 0
    for r in shards:
        rows.append((r["path"], start))
        start += r["tokens"]

    def read(batches):
        for batch in batches:
            for path, at in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                records = read_shard(path)
                while part := list(islice(records, 1_000)):
                    out = []
                    for doc_id, ids in part:
                        out.append((doc_id, at, len(ids), zlib.crc32(ids.astype("<u4"))))
                        at += len(ids)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                     ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.createDataFrame(rows, "path string, start long").repartition(max(1, len(rows)))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
