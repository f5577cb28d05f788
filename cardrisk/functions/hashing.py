"""Stable per-key hashing for repeatable sampling and splitting.

A row's fate depends only on its key text and a salt, never on partitioning,
row order or a random seed, so reruns and recomputation after a lost executor
choose exactly the same rows.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_SALT = "sample:"
SPLIT_SALT = "split:"
FOLD_SALT = "fold:"


def unit_hash(key: str | Column, salt: str) -> Column:
    """First 8 hex digits of md5(salt + key) as an unsigned integer / 2**32, in [0, 1)."""
    k = F.col(key) if isinstance(key, str) else key
    head = F.substring(F.md5(F.concat(F.lit(salt), k)), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def hash_below(key: str | Column, salt: str, share: float) -> Column:
    """Whether `unit_hash(key, salt)` is below `share`.

    Hexadecimal digits sort like the numbers they stand for, so the digest is
    compared as text and never becomes a number.
    """
    k = F.col(key) if isinstance(key, str) else key
    bound = max(ceil(share * 2**32), 0)
    return F.md5(F.concat(F.lit(salt), k)) < F.lit(f"{bound:08x}" if bound < 2**32 else "g")
