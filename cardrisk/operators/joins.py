"""Skew-aware equi-join of transactions to a card dimension.

One card may hold a large share of all transactions.  A plain shuffle join
would send every row of such a card to one task, so the join picks one of two
plans:

* broadcast hash join when the dimension has at most `broadcast_rows` rows and
  `broadcast_bytes` bytes (checked bounds: the fact side is then never
  shuffled, whatever its skew);
* otherwise a salted shuffle join: keys holding more than `split_rows` fact
  rows are split over ceil(rows / split_rows) salts, and the dimension rows of
  those keys are replicated once per salt.  The list of hot keys has at most
  fact_rows / split_rows entries, so it is safe to broadcast.  Rows without a
  key are spread over salts too.

Both plans give exactly the rows of the plain join for inner, left outer, left
semi and left anti joins.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.runs import checkpoint_root

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 << 20
TEXT_BYTES = 64  # taken for a text whose table is not measured
DEFAULT_SPLIT_ROWS = 1_000_000
NULL_PARTS = 1_000
_SALT = "_cardrisk_salt"
_PARTS = "_cardrisk_parts"


def _setting(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _fits(dim: DataFrame, rows: int, size: int, dim_rows: int | None) -> bool:
    """Whether `dim` has at most `rows` rows and about `size` bytes.

    With a known row count the bytes are estimated from the column types, else one
    pass measures both.
    """
    texts = [f.name for f in dim.schema if f.dataType.typeName() in ("string", "binary")]
    others = [f.name for f in dim.schema if f.dataType.typeName() in ("array", "map", "struct")]
    if dim_rows is not None and not others:
        return dim_rows <= rows and dim_rows * (16 * len(dim.columns) + TEXT_BYTES * len(texts)) <= size
    held = [F.octet_length(F.col(f"`{c}`")) for c in texts] + [F.octet_length(F.to_json(F.struct(f"`{c}`"))) for c in others]
    each = reduce(add, [F.coalesce(h, F.lit(0)) for h in held], F.lit(16 * len(dim.columns)))
    found = dim.agg(F.count(F.lit(1)).alias("rows"), F.sum(each.cast("long")).alias("bytes")).head()
    return found["rows"] <= rows and (found["bytes"] or 0) <= size


def hot_keys(facts: DataFrame, key, split_rows: int) -> DataFrame:
    """Keys with more than `split_rows` rows and the number of salts each needs.

    A partial (map-side) count reads only the key columns.
    """
    keys = _keys(key)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        facts.where(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > split_rows)
        .select(*keys, F.ceil(F.col("_n") / F.lit(split_rows)).cast("int").alias(_PARTS))
    )


def salted_join(facts: DataFrame, dim: DataFrame, key, how: str,
                split_rows: int) -> DataFrame:
    keys = _keys(key)
    checkpoint_root(facts.sparkSession)
    # Computed once and shared by both sides; at most fact_rows / split_rows rows.
    hot = F.broadcast(hot_keys(facts, keys, split_rows).checkpoint())
    # Rows with a NULL key match nothing, so any salt will do for them.
    no_key = reduce(or_, [F.col(k).isNull() for k in keys])
    parts = F.when(no_key, F.lit(NULL_PARTS)).otherwise(F.coalesce(F.col(_PARTS), F.lit(1)))
    f = facts.join(hot, keys, "left").withColumn(
        _SALT, F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), parts).cast("int")).drop(_PARTS)
    d = dim.join(hot, keys, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_PARTS), F.lit(1)) - 1))
    ).drop(_PARTS)
    return f.join(d, keys + [_SALT], how).drop(_SALT)


def card_join(facts: DataFrame, dim: DataFrame, key="cc_num", how: str = "inner",
              broadcast_rows: int | None = None, split_rows: int | None = None,
              dim_rows: int | None = None, broadcast_bytes: int | None = None) -> DataFrame:
    """Join `facts` to `dim` on exact key text (one column or a list), skew-safe.

    NULL keys never match.  A key listed twice in `dim` yields two rows.
    `dim_rows` is a known upper bound on the dimension's row count (such as
    the row count of the table it was aggregated from); without it the
    dimension is measured.
    Settings `cardrisk.join.broadcastRows`, `cardrisk.join.broadcastBytes` and
    `cardrisk.join.splitRows` override the defaults for a whole session.
    """
    if broadcast_rows is None:
        broadcast_rows = _setting(facts, "cardrisk.join.broadcastRows", DEFAULT_BROADCAST_ROWS)
    if split_rows is None:
        split_rows = _setting(facts, "cardrisk.join.splitRows", DEFAULT_SPLIT_ROWS)
    if broadcast_bytes is None:
        broadcast_bytes = _setting(facts, "cardrisk.join.broadcastBytes", DEFAULT_BROADCAST_BYTES)
    if _fits(dim, broadcast_rows, broadcast_bytes, dim_rows):
        return facts.join(F.broadcast(dim), _keys(key), how)
    if facts.isStreaming:
        # A micro-batch is bounded; hot keys of a stream cannot be counted ahead.
        return facts.join(dim, _keys(key), how)
    return salted_join(facts, dim, key, how, split_rows)
