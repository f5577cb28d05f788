"""Exact duplicates by sorting content.

Texts without their white space are dealt into ranges by sampled splitters and
sorted, so equal texts lie side by side and each is compared in full with its
neighbour.  All steps are built-in functions, and the sort spills to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.stores import stored
from cardrisk.llm.texts import WHITE_SPACE

HEAD = 64
"""Leading characters that splitters are sampled from; ties go on to a hash and the whole text."""


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_sliced: int = 20_000, slice_rows: int = 200) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after all ASCII white space is deleted; null
    counts as empty, and empty texts equal each other.  The copy with the most
    characters stays, then the smallest id.  text_sha256 is the digest of the
    text without white space.

    Copies of one text beyond max(slice_rows, rows / max_sliced) are spread over
    slices that different tasks sort; the slices' winners are then compared.  So
    at most `max_sliced` texts are sliced, which bounds what is broadcast.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.length(text).cast("long").alias("n_points"),
                       F.translate(text, WHITE_SPACE, "").alias("body"))
    rows = rows.withColumn("code", F.xxhash64("body"))

    counts = rows.groupBy("code").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > slice_rows)
    size = F.greatest(F.lit(slice_rows), F.ceil(F.lit(docs.count()) / max_sliced))
    large = counts.where(F.col("copies") > size).select("code", F.ceil(F.col("copies") / size).alias("slices"))
    spread = (rows.join(F.broadcast(large), "code", "left")
              .withColumn("slice", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("slices")), F.lit(-1))))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = [F.substring("body", 1, HEAD), F.col("code"), F.col("slice")]
    placed = spread.select("doc_id", "n_points", "body", *(c.alias(n) for c, n in zip(place, ("head", "code", "slice"))))
    ranged = placed.repartitionByRange(parts, "head", "code", "slice")
    equal = Window.partitionBy("head", "code", "slice", "body")
    best = equal.orderBy(F.desc("n_points"), "doc_id")
    sorted_rows = stored(ranged.select(
        "doc_id", "n_points", "slice",
        F.first("doc_id").over(best).alias("keep_id"),
        F.first("n_points").over(best).alias("keep_points"),
        F.count(F.lit(1)).over(equal).alias("group_size"),
        F.sha2("body", 256).alias("text_sha256"),
    ), "sorted")

    merged = (sorted_rows.where("slice >= 0").groupBy("text_sha256")
              .agg(F.min(F.struct((-F.col("keep_points")).alias("p"), F.col("keep_id").alias("id"))).alias("best"),
                   F.count(F.lit(1)).alias("size"))
              .select("text_sha256", F.col("best.id").alias("merged_id"), "size"))
    keep = F.coalesce("merged_id", "keep_id")
    return sorted_rows.join(F.broadcast(merged), "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("size", "group_size").alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"), "text_sha256")
