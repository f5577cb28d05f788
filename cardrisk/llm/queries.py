"""The corpus operators applied to the stored tables, with production settings.

Each function takes a session and a folder of Parquet tables.  Vocabulary files
come from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import exact_dedup, lattice, license_scan, minhash, mixing, packing, quality, records, suffix_sort, suffix_trees, token_counts
from cardrisk.llm.tokens import tokenizer_path
from cardrisk.sources.tables import read_table


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links of cosine 0.93 and more, and its group."""
    return lattice.near_vectors(read_table(spark, data_dir, "embeddings"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records and list them as read back."""
    docs = read_table(spark, data_dir, "documents")
    manifest = records.write_token_records(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return records.read_token_records(spark, manifest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of sources weighted 3 : 1 : 2."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.section_token_counts(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: 85% of five-word shingles in common."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), similarity=85, bands=28, rows=7)


KEEP_SCORE = 0.3
"""Documents of a lower quality score are rejected."""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels (by checksum of the id)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    cleaned = suffix_sort.remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    cleaned = suffix_trees.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document names a licence or carries a licence notice."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    names = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    start = F.col("places.start")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
        names(F.col("places.label")).alias("base_labels"),
        names(F.concat("places.label", "spans.label")).alias("labels"), "score")
