"""Near-duplicate documents by one-permutation hashing.

One hash per shingle fills all bins of a document's signature; empty bins copy
a full one, found by a probe order that all documents share, so similar sets
still agree.  Bands of bins are bucket keys.  A bucket gives star-shaped
candidate edges, from its members to a few centres, instead of all pairs, and
each edge is confirmed on the full shingle sets.  Buckets whose members are not
all tied together by then get more centres, until no untried pair could join
two groups.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.components import connected_components
from cardrisk.llm.stores import stored
from cardrisk.llm.texts import documents_text, mix, raw, slices, words

_STEP = np.uint64(0xD6E8FEB86659FD93)
SIDE = 128  # members, and centres, in a block of a crowded bucket
TASK_PAIRS = 100_000  # several blocks a task, so that tasks even out


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and the n + 1 offsets of the texts in them.

    Words are split at ASCII white space and A-Z count as a-z.  A text with fewer
    words than a shingle has its whole sequence as the only one.
    """
    _, _, h, bounds = words(*raw(texts), lower=True)
    n = np.diff(bounds)
    owner = np.repeat(np.arange(len(n)), n)
    size = np.minimum(n, words_each)[owner]
    last = bounds[1:][owner] if len(owner) else owner
    heads = np.flatnonzero(np.arange(len(h)) + size <= last)
    value = size[heads].astype(np.uint64)
    for k in range(words_each):
        more = k < size[heads]
        value = np.where(more, (value + h[np.minimum(heads + k, len(h) - 1)]) * _STEP, value)
    value, owner = mix(value), owner[heads]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    first = np.ones(len(value), dtype=bool)
    first[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[first], owner[first]
    return value, np.searchsorted(owner, np.arange(len(n) + 1))


def signatures(value: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One row of `bins` minima per non-empty set; the sets' hashes must be ascending."""
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    owner = np.repeat(np.arange(len(full)), sizes[full])
    place = ((value >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    cell = owner * bins + place
    first = np.ones(len(cell), dtype=bool)
    first[1:] = cell[1:] != cell[:-1]
    sig = np.zeros(len(full) * bins, dtype=np.uint64)
    has = np.zeros(len(sig), dtype=bool)
    sig[cell[first]], has[cell[first]] = value[first], True
    probes = np.argsort(np.random.default_rng(7).random((bins, bins)), axis=1)  # the same order for every document
    empty = np.flatnonzero(~has)
    for step in range(bins):
        if not len(empty):
            break
        source = empty // bins * bins + probes[empty % bins, step]
        found = has[source]
        sig[empty[found]] = sig[source[found]]
        empty = empty[~found]
    return sig.reshape(-1, bins)


def sketch(docs: DataFrame, words_each: int, bands: int, rows: int, id_col: str, text_col: str) -> DataFrame:
    """doc_id, n_shingles, two order-free hashes of the shingle set, and its bucket keys."""
    names = ["doc_id", "n_shingles", "set_a", "set_b", "keys"]

    def run(batches):
        for batch in slices(batches):
            value, bounds = shingle_sets(batch["text"], words_each)
            n = np.diff(bounds)
            full = np.flatnonzero(n)
            sums = []
            for salt in (1, 2):
                total = np.concatenate([[0], np.cumsum(mix(value + np.uint64(salt)))]).astype(np.uint64)
                sums.append(pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)))
            sig = signatures(value, bounds, bands * rows).reshape(len(full), bands, rows)
            keys = np.tile(np.arange(bands, dtype=np.uint64), (len(full), 1))
            for k in range(rows):
                keys = mix((keys + sig[:, :, k]) * _STEP)
            ends = np.concatenate([[0], np.cumsum(np.where(n > 0, bands, 0))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n.astype(np.int64)), *sums, lists], names)

    return documents_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>")


def full_sets(docs: DataFrame, words_each: int) -> DataFrame:
    """doc_id and the hashes of all distinct shingles, for (doc_id, text) rows."""
    def run(batches):
        for batch in slices(batches):
            value, bounds = shingle_sets(batch["text"], words_each)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(value.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def bucket_members(classes: DataFrame) -> DataFrame:
    """(key, doc_id, n_shingles, members) for buckets of two members and more."""
    rows = classes.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = stored(rows.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "buckets")
    return rows.join(shared, "key").select("key", "doc_id", "n_shingles", "members")


def first_centres(members: DataFrame) -> DataFrame:
    """(key, doc_id, n_shingles) of two centres for each bucket.

    One is the member that meets most others over all buckets, as the original of
    many edited copies does, and one is picked by hash, another in each bucket.
    """
    met = stored(members.groupBy("doc_id").agg(F.sum("members").alias("met")), "met")
    member = F.struct("doc_id", "n_shingles")
    return (members.join(met, "doc_id").groupBy("key").agg(
        F.max(F.struct("met", (-F.col("doc_id")).alias("low"), member.alias("c")))["c"].alias("central"),
        F.min(F.struct(F.xxhash64("doc_id", "key").alias("h"), member.alias("c")))["c"].alias("other"))
        .select("key", F.explode(F.array_distinct(F.array("central", "other"))).alias("c")).select("key", "c.*"))


def meet(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Members beside each centre `c` of their bucket."""
    return members.join(centres.select("key", F.struct("doc_id", "n_shingles").alias("c")), "key").where("doc_id <> c.doc_id")


def meet_in_blocks(members: DataFrame, centres: DataFrame, wanted: int, tasks: int) -> DataFrame:
    """Like `meet`, for rows of `untried` and centres chosen from them, without pairs that are tied together already.

    With many centres a bucket has far more pairs than members, so it is cut into blocks of
    about `SIDE` members and `SIDE` centres, and these are dealt out to `tasks` tasks.
    """
    down, across = F.ceil(F.col("members") / SIDE), F.ceil(F.least("rest", F.lit(wanted)) / SIDE)
    block = ["key", "down", "across"]

    def one(parts):
        return F.pmod(F.xxhash64("doc_id"), parts)

    def every(parts):
        return F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))

    rows = members.withColumn("down", one(down)).withColumn("across", every(across))
    hub = (centres.withColumn("across", one(across)).withColumn("down", every(down))
           .select(*block, F.struct("doc_id", "n_shingles", "component").alias("c")))
    return rows.repartition(tasks, *block).join(hub.repartition(tasks, *block), block).where("component <> c.component")


def stars(met: DataFrame, similarity: int) -> DataFrame:
    """Distinct pairs (a, b) of members and centres whose set sizes, fewer and more, allow a link."""
    return (met.select(F.least("doc_id", "c.doc_id").alias("a"), F.greatest("doc_id", "c.doc_id").alias("b"),
                       F.least("n_shingles", "c.n_shingles").alias("fewer"),
                       F.greatest("n_shingles", "c.n_shingles").alias("more"))
            .where(F.col("fewer") * 100 >= F.col("more") * similarity).distinct())


def untried(members: DataFrame, centres: DataFrame, components: DataFrame) -> DataFrame:
    """Members that were no centre yet, of buckets where these belong to more than one component.

    A centre has been compared with its whole bucket, so only pairs of the others can still add a link.
    `loose` members are outside the bucket's largest component; comparing those `rest` ones closes the bucket.
    `members` counts all that are left in the bucket.
    """
    component = F.coalesce("component_id", "doc_id").alias("component")
    left = (members.join(centres.select("key", "doc_id"), ["key", "doc_id"], "left_anti")
            .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("key", "doc_id", "n_shingles", component))
    parted = (left.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("key")
              .agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("members"))
              .select("key", "members", F.col("main.component").alias("main"), (F.col("members") - F.col("main.size")).alias("rest")))
    return (left.join(parted.where("rest > 0"), "key")
            .select("key", "doc_id", "n_shingles", "component", "members", "rest", (F.col("component") != F.col("main")).alias("loose")))


def confirmed(texts: DataFrame, pairs: DataFrame, similarity: int, words_each: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ends")
    sets = stored(full_sets(texts.join(ends, "doc_id"), words_each), "sets")
    common = F.size(F.array_intersect("set_of_a", "set_of_b"))
    return (pairs.join(sets.toDF("a", "set_of_a"), "a").join(sets.toDF("b", "set_of_b"), "b")
            .where(common * 100 >= (F.col("fewer") + F.col("more") - common) * similarity).select("a", "b"))


def near_components(texts: DataFrame, classes: DataFrame, similarity: int, words_each: int) -> DataFrame:
    """(node, component_id) of all linked documents among `classes`, whose shingle sets are distinct.

    Each round takes 32 times as many centres from every bucket that is still
    open, so the rounds grow with the logarithm of the largest such bucket.
    """
    members = stored(bucket_members(classes), "members")
    centres = stored(first_centres(members), "centres")
    links, wanted, met = None, 1, meet(members, centres)
    while True:
        pairs = stored(stars(met, similarity), "pairs")
        new = confirmed(texts, pairs, similarity, words_each)
        components = connected_components(new if links is None else new.union(links))
        members = stored(untried(members, centres, components), "members")
        links, wanted = components.select("node", "component_id"), wanted * 32
        ahead = members.agg(F.sum(F.least("rest", F.lit(wanted)))).head()[0]
        if ahead is None:
            return components
        chosen = F.pmod(F.xxhash64("doc_id", "key"), F.ceil(F.col("rest") / wanted)) == 0
        centres = members.where(F.col("loose") & chosen)
        met = meet_in_blocks(members, centres, wanted, ceil(ahead / TASK_PAIRS))


def near_duplicates(docs: DataFrame, similarity: int = 80, words_each: int = 5, bands: int = 32, rows: int = 6,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of distinct `words_each`-word
    shingles share at least `similarity` percent of their union; component_id is
    the smallest id reachable over links, and that document is kept.  Documents
    with equal sets form one class, which is compared once.  Two documents at 80%
    share none of the 32 buckets with a chance of 6e-5.  Null, empty and blank
    texts have no shingles and are linked with nothing.  A row listed twice comes
    back twice; an empty table gives no rows; a long text is read whole.
    """
    texts = documents_text(docs, id_col, text_col)
    sketches = stored(sketch(docs, words_each, bands, rows, id_col, text_col), "sketches")
    classes = stored(sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")), "classes")
    found = near_components(texts, classes, similarity, words_each).withColumnRenamed("node", "doc_id")
    named = stored(classes.drop("keys", "n_shingles").join(found, "doc_id", "left")
                   .select("set_a", "set_b", F.coalesce("component_id", "doc_id").alias("component_id")), "named")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.drop("keys").join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))
