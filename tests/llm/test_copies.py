import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardrisk.llm.components import connected_components
from cardrisk.llm.exact_dedup import exact_duplicates
from cardrisk.llm.minhash import meet_in_blocks, near_duplicates
from tests.llm.rows import frame, mixed_texts, prose


@pytest.mark.parametrize("limits", [{}, {"slice_rows": 2}])
def test_exact_copies_equal_brute_force(spark, limits):
    docs = frame(spark, mixed_texts())
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    want = {i: (min(g)[1], len(g), hashlib.sha256(body.encode()).hexdigest()) for body, g in groups.items() for _, i in g}
    got = exact_duplicates(docs, **limits).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == want and len(got) == len(want)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def near_groups(rows, similarity):
    """Shingle counts and components from comparing all pairs."""
    sets = {}
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if x == high else x for i, x in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_copies_equal_brute_force(spark):
    edited = []
    for k in range(25):  # copies of one text with more and more words changed
        w = prose(500, 200).split()
        for j in range(0, k):
            w[(j * 37 + k * 11) % 200] = f"new{k}-{j}"
        edited.append(" ".join(w))
    docs = frame(spark, mixed_texts() + edited)
    want = near_groups(docs.collect(), 85)
    got = near_duplicates(docs, similarity=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want and len(got) == len(want)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_copies_in_crowded_buckets(spark):
    """Versions of one text, made up so that most are too far apart for a link but share buckets."""
    texts = []
    for k in range(60):
        w = prose(501, 120).split()
        for j in range(3):
            w[(j * 41 + k * 7) % 120] = f"own{k // 2}-{j}"
        texts.append(" ".join(w + ["end"] * (k % 2)))
    docs = frame(spark, texts)
    want = near_groups(docs.collect(), 80)
    assert len({root for _, root in want.values()}) > 5
    got = near_duplicates(docs, bands=64, rows=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_crowded_bucket_fills_many_tasks(spark):
    """One bucket of 700 unlike documents and one of three, two of them tied together."""
    ids = F.col("id")
    large = spark.range(700).select(F.lit(1).alias("key"), ids.alias("doc_id"), ids.alias("component"), F.lit(700).alias("members"))
    small = spark.range(3).select(F.lit(2), ids, F.floor(ids / 2), F.lit(3))
    members = large.union(small).withColumns({"n_shingles": F.lit(9), "rest": F.col("members") - 1})
    met = meet_in_blocks(members, members.where("doc_id % 2 = 0"), 1024, 8).withColumn("task", F.spark_partition_id()).cache()
    assert met.where("key = 1").select("doc_id", "c.doc_id").distinct().count() == met.where("key = 1").count() == 350 * 699
    assert sorted((r.doc_id, r.c.doc_id) for r in met.where("key = 2").collect()) == [(0, 2), (1, 2), (2, 0)]
    tasks = [r["count"] for r in met.groupBy("task").count().collect()]
    assert len(tasks) == 8 and max(tasks) < 350 * 699 / 3


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where("doc_id < 0")
    assert exact_duplicates(none).count() == 0
    assert near_duplicates(none).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (60, 50), (50, 55), (55, 60)]
    got = {r.node: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 if i <= 40 else 100 if i >= 100 else 50 for i in [*range(1, 41), *range(100, 130), 50, 55, 60]}
