"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a table that is written as
Parquet before the next stage reads it.  All stages but the last return the
columns of the documents table, for the rows or copies that go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import exact_dedup, minhash, mixing, packing, quality
from cardrisk.llm.queries import KEEP_SCORE
from cardrisk.llm.stores import stored
from cardrisk.llm.tokens import tokenizer_path
from cardrisk.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all labels, does not reject."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model, KEEP_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    dropped = exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(stored(dropped, "exact-copies"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    dropped = minhash.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(stored(dropped, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    times = stored(mixing.mix_sources(docs).where("times > 0").select("doc_id", "times"), "mix")
    whole = docs.select("doc_id", F.struct("*").alias("row"))
    return whole.join(times, "doc_id").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of at most 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the last one's result is not written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
