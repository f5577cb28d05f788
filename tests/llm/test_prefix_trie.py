import hashlib
import random

import pytest

from cardrisk.llm.prefix_trie import id_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, code string, depth int"


def made_up(seed: int, n: int) -> list:
    """Invented chat turns: conversations that branch off each other, copies, one long one, and odd values."""
    draw = random.Random(seed)
    talks = {0: [("user", "hi")]}
    for c in range(1, n):
        like = talks[draw.choice(list(talks))]
        talks[7 * c % 1000] = like[:draw.randrange(len(like) + 1)] + [
            (draw.choice(["user", "assistant", None]), draw.choice(["yes", "no", "é🙂", "", None])) for _ in range(draw.randrange(6))]
    talks[5000] = talks[0] + [("user", str(i % 7)) for i in range(150)]
    talks[5001] = talks[5000][:140] + [("user", "else")]
    rows = [(c, t, *turn) for c, talk in talks.items() for t, turn in enumerate(talk)]
    draw.shuffle(rows)
    return rows


def brute_force(talks: dict) -> dict:
    members, ends = {}, {}
    for c in sorted(talks):
        turns = tuple(talks[c])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
        ends.setdefault(turns, []).append(c)
    children, out = {}, {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(totals[b][0] for b in below) or 1, saved + sum(totals[b][1] for b in below))
        digest = hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()
        out[members[node][0], len(node)] = (
            members[node[:-1]][0] if node else None, len(members[node]), len(below), *totals[node], digest)
    return out


def found(df) -> dict:
    rows = df.collect()
    out = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("block,parts", [(4, 8), (1, 3), (7, 40)])
def test_equals_brute_force(spark, block, parts):
    rows = made_up(block, 90)
    talks = {}
    for c, _, role, text in sorted(rows, key=lambda r: (r[0], r[1])):
        talks.setdefault(c, []).append((role or "", text or ""))
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        assert found(prefix_trie(df, block=block)) == brute_force(talks)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_null_turns_come_first_and_conversations_may_be_empty(spark):
    rows = [(4, None, "a", "x"), (4, 2, "b", "y"), (4, -1, None, None), (2, 0, "a", "x"), (None, 0, "a", "x"), (2, 0, "a", "x")]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (9,), (9,), (None,)], "conv_id long")
    talks = {4: [("a", "x"), ("", ""), ("b", "y")], 2: [("a", "x"), ("a", "x")], 1: [], 9: []}
    assert found(prefix_trie(df, ids)) == brute_force(talks)
    none = df.where("conv_id < 0")
    assert found(prefix_trie(none, ids.where("conv_id = 9"))) == brute_force({9: []})
    assert prefix_trie(none).count() == 0


def test_large_groups_are_digested_in_order(spark):
    members = spark.range(5000).selectExpr("id as conv_id", "cast(if(id % 9 = 0, 'b', 'a') as binary) as code")
    got = {bytes(r.code): r.ends_sha256 for r in id_digests(members, chunk=64).collect()}
    expected = {k: hashlib.sha256(",".join(str(i) for i in range(5000) if (i % 9 == 0) == (k == b"b")).encode()).hexdigest() for k in (b"a", b"b")}
    assert got == expected
