"""A trie of conversations that start with the same turns.

Every turn gets a hash of its conversation up to there.  Conversations are
grouped by blocks of several turns first: equal blocks after equal beginnings
become one row with a count, so what many conversations share is carried once.
Only where different blocks follow one beginning are their turns compared.

Totals over subtrees are gathered by doubling: in round k every node adds what
lies within 2**k turns below it to its ancestor 2**k turns above, so long
conversations take a logarithmic number of rounds.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.stores import stored
from cardrisk.llm.texts import mix

_ROOT = bytes(16)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
"""Odd bases of two 64-bit polynomial hashes, which identify a beginning together."""


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    """base ** exponents modulo 2**64."""
    out, square = np.ones(len(exponents), dtype=np.uint64), base
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        out[(exponents >> bit) & 1 == 1] *= np.uint64(square)
        square = square * square % (1 << 64)
    return out


def _codes(columns: list[np.ndarray]) -> pa.Array:
    """Pairs of 64-bit values as 16-byte codes."""
    data = np.column_stack(columns)
    return pa.Array.from_buffers(pa.binary(), len(data), [
        None, pa.py_buffer(np.arange(len(data) + 1, dtype=np.int32) * 16), pa.py_buffer(np.ascontiguousarray(data))])


def hashed_turns(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), code, parent and n_bytes of each turn; `turns` has conv_id, place, role, text.

    `code` stands for all turns up to this one, `parent` for those before it.  Turns
    are sorted in ranges, so a conversation of any length fills several tasks; each
    task hashes its part, and the driver carries one sum for each range on.
    """
    spark = turns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text").cast("binary")))
    keyed = turns.select("conv_id", "place", digest.alias("digest"), F.octet_length("text").cast("long").alias("n_bytes"))
    ranged = keyed.repartitionByRange(parts, "conv_id", "place", "digest").sortWithinPartitions("conv_id", "place", "digest")

    def local(batches):
        last, n, sums = None, 0, [np.uint64(0)] * 2
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch["conv_id"].to_numpy()
            new = np.append(ids[0] != last, ids[1:] != ids[:-1])
            first = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
            went_on = np.cumsum(new) == 0
            nth = np.arange(len(ids)) - first + np.where(went_on, n, 0)
            words = np.frombuffer(b"".join(batch["digest"].to_pylist()), dtype=np.uint64).reshape(-1, 2)
            columns = []
            for k, base in enumerate(_BASES):
                step = mix(words[:, k]) * _power(base, nth)
                total = np.cumsum(step, dtype=np.uint64)
                upto = total - (total - step)[first] + np.where(went_on, sums[k], np.uint64(0))
                sums[k] = upto[-1]
                columns += [upto.view(np.int64), (upto - step).view(np.int64)]
            last, n = ids[-1], int(nth[-1]) + 1
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(nth + 1), batch["n_bytes"], *map(pa.array, columns)], names)

    names = ["conv_id", "nth", "n_bytes", "a", "a_before", "b", "b_before"]
    hashed = stored(ranged.mapInArrow(local, ", ".join(f"{c} long" for c in names)).withColumn("part", F.spark_partition_id()), "hashed")

    ends = hashed.groupBy("part").agg(F.max(F.struct("conv_id", "nth", "a", "b")).alias("end")).orderBy("part").collect()
    carried, conv, n, sums = {}, None, 0, [0, 0]
    for r in ends:
        carried[r["part"]] = (conv, n, *sums)
        end = r["end"]
        if end["conv_id"] != conv:
            conv, n, sums = end["conv_id"], 0, [0, 0]
        sums = [(s + pow(base, n, 1 << 64) * end[c]) % (1 << 64) for s, base, c in zip(sums, _BASES, "ab")]
        n += end["nth"]
    shared = spark.sparkContext.broadcast(carried)

    def joined(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            part, ids = batch["part"].to_numpy(), batch["conv_id"].to_numpy()
            before = np.zeros(len(ids), dtype=np.int64)
            sums = np.zeros((len(ids), 2), dtype=np.uint64)
            for p in np.unique(part).tolist():
                conv, n, a, b = shared.value[p]
                if conv is not None:
                    mine = (part == p) & (ids == conv)
                    before[mine], sums[mine] = n, (a, b)
            code = {c: sums[:, k] + batch[c].to_numpy().view(np.uint64) * _power(_BASES[k], before)
                    for k in range(2) for c in ("ab"[k], "ab"[k] + "_before")}
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(batch["nth"].to_numpy() + before), _codes([code["a"], code["b"]]),
                 _codes([code["a_before"], code["b_before"]]), batch["n_bytes"]], ["conv_id", "depth", "code", "parent", "n_bytes"])

    return hashed.mapInArrow(joined, "conv_id long, depth long, code binary, parent binary, n_bytes long")


def grouped_nodes(turns: DataFrame, block: int) -> DataFrame:
    """code, parent, depth, n_bytes, conv_id (smallest) and n_convs of every node below the root, from hashed turns."""
    turn = F.struct("depth", "code", "parent", "n_bytes")
    blocks = (turns.groupBy("conv_id", F.floor((F.col("depth") - 1) / block).alias("block"))
              .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    equal = stored(blocks.groupBy(F.element_at("turns", -1)["code"].alias("end")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("turns").alias("turns"))
        .withColumn("begin", F.get("turns", F.lit(0))["parent"]), "blocks")
    forks = equal.groupBy("begin").count().where("count > 1").select("begin")
    each = lambda df: df.select("conv_id", "n_convs", F.inline("turns"))
    parted = each(equal.join(forks, "begin", "left_semi")).groupBy("code").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "parent", "n_bytes")])
    return each(equal.join(forks, "begin", "left_anti")).unionByName(parted)


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(code, totals of `values`) for every node with nodes below it: sums over those, without its own."""
    deepest = nodes.agg(F.max("depth")).head()[0] or 0
    live = nodes.where("depth > 0").select("code", F.col("parent").alias("up"), "depth", *values)
    gains, step = None, 1
    while step <= deepest:
        gain = stored(live.groupBy("up").agg(*[F.sum(v).alias(v) for v in values]), "gains")
        gains = gain if gains is None else gains.unionAll(gain)
        step *= 2
        if step <= deepest:
            far = live.where(F.col("depth") >= step)
            more = gain.select(F.col("up").alias("code"), *[F.col(v).alias(f"more_{v}") for v in values])
            above = live.select(F.col("code").alias("up"), F.col("up").alias("next"))
            live = stored(far.join(more, "code", "left").join(above, "up").select(
                "code", F.col("next").alias("up"), "depth",
                *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]), "ancestors")
    if gains is None:
        return live.select("code", *values)
    return gains.groupBy(F.col("up").alias("code")).agg(*[F.sum(v).alias(v) for v in values])


def id_digests(members: DataFrame, chunk: int = 1 << 12) -> DataFrame:
    """(code, ends_sha256): SHA-256 of each code's conv_ids, ascending, as decimals joined by commas.

    Ids are sorted in ranges and joined to texts of `chunk` ids; a digest then reads
    only its texts, one after another, so no task holds all ids of a large group.
    """
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = members.repartitionByRange(parts, "code", "conv_id").sortWithinPartitions("code", "conv_id")

    def join(batches):
        for batch in batches:
            codes, ids = batch["code"].to_pylist(), batch["conv_id"].to_pylist()
            rows, start = [], 0
            for i in range(1, len(ids) + 1):
                if i == len(ids) or codes[i] != codes[start] or i - start == chunk:
                    rows.append((codes[start], ids[start], ",".join(map(str, ids[start:i])).encode()))
                    start = i
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["code", "first", "ids"])

    def digest(batches):
        code = state = None
        for batch in batches:
            done = []
            for key, ids in zip(batch["code"].to_pylist(), batch["ids"].to_pylist()):
                if key != code:
                    if state:
                        done.append((code, state.hexdigest()))
                    code, state = key, hashlib.sha256(ids)
                else:
                    state.update(b"," + ids)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                             ["code", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([code], pa.binary()), pa.array([state.hexdigest()])], ["code", "ends_sha256"])

    types = [pa.binary(), pa.int64(), pa.binary()]
    texts = ranged.mapInArrow(join, "code binary, first long, ids binary")
    return texts.repartition("code").sortWithinPartitions("code", "first").mapInArrow(digest, "code binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None, block: int = 4,
                id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (depth 0) on.

    Columns: conv_id, the smallest conversation that begins so; depth, its turns;
    parent_conv_id, conv_id of the beginning one turn shorter (null at depth 0);
    n_convs, conversations that begin so; n_children, beginnings one turn longer;
    n_leaves, beginnings in its subtree that nothing continues; saved_tokens, bytes
    of text that a cache of beginnings saves in its subtree; ends_sha256, digest of the
    ids of conversations that end here.  (depth, conv_id) is unique.

    Turns are ordered by `turn_col`, null first, and turns of one number by a digest of
    their content.  A null role or text counts as empty; rows without a conversation
    id are left out; repeated rows are turns of their own.  `ids` may name further
    conversations, which have no turns.  Without any conversation there are no rows.
    """
    turns = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("place"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    hashed = stored(hashed_turns(turns), "turns")
    last = hashed.groupBy("conv_id").agg(F.max(F.struct("depth", "code"))["code"].alias("code"))
    if ids is not None:
        none = ids.select(F.col(id_col).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        last = last.unionAll(none.join(last, "conv_id", "left_anti").select("conv_id", F.lit(_ROOT).alias("code")))
    last = stored(last, "ends")

    root = last.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"), F.lit(_ROOT).alias("code"),
        F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("n_bytes"))
    nodes = stored(grouped_nodes(hashed, block).unionByName(root), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("code")).agg(F.count(F.lit(1)).alias("n_children"))
    n_children = F.coalesce("n_children", F.lit(0))
    nodes = stored(nodes.join(children, "code", "left").withColumns({
        "n_children": n_children, "n_leaves": (n_children == 0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes")}), "counted")

    below = subtree_totals(nodes, ["n_leaves", "saved_tokens"]).toDF("code", "leaves_below", "saved_below")
    parents = nodes.select(F.col("code").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, "code", "left").join(id_digests(last), "code", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("n_leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
