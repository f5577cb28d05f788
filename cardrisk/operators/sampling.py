"""Repeatable, partitioning-independent sampling and splitting.

Membership is a pure function of the key text and a salt (see
`functions.hashing.unit_hash`): rows sharing a key share their fate, and a
lost executor recomputes exactly the same rows.  Each step is a filter or a
projection, so it fuses into the stage that reads the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import FOLD_SALT, SAMPLE_SALT, SPLIT_SALT, hash_below, unit_hash

NONFRAUD_RATE = 0.0395
TRAIN_FRACTION = 0.7


def sample_rows(df: DataFrame, fraction: float, key: str = "trans_num", salt: str = SAMPLE_SALT) -> DataFrame:
    """Rows whose key hashes below `fraction`; NULL keys are never kept."""
    return df.where(hash_below(key, salt, fraction))


def rebalance(df: DataFrame, fraction: float = NONFRAUD_RATE, label: str = "label",
              key: str = "trans_num", salt: str = SAMPLE_SALT) -> DataFrame:
    """Every label-1 row plus the label-0 rows that `sample_rows` keeps."""
    return df.where((F.col(label) == 1) | ((F.col(label) == 0) & hash_below(key, salt, fraction)))


def with_side(df: DataFrame, train_fraction: float = TRAIN_FRACTION, key: str = "trans_num",
              salt: str = SPLIT_SALT) -> DataFrame:
    """Adds side = 'train' or 'test'; NULL keys go to the test side."""
    return df.withColumn("side", F.when(hash_below(key, salt, train_fraction), F.lit("train")).otherwise(F.lit("test")))


def split_rows(df: DataFrame, train_fraction: float = TRAIN_FRACTION, key: str = "trans_num",
               salt: str = SPLIT_SALT) -> tuple[DataFrame, DataFrame]:
    """(train, test): disjoint and complete."""
    train = hash_below(key, salt, train_fraction)
    return df.where(train), df.where(~F.coalesce(train, F.lit(False)))


def with_fold(df: DataFrame, folds: int = 3, key: str = "trans_num", salt: str = FOLD_SALT) -> DataFrame:
    return df.withColumn("fold", F.floor(F.lit(folds) * unit_hash(key, salt)).cast("int"))
