"""Mixing sources to target weights with hash thresholds.

Every document has a fixed place on a hash line.  Sizes are summed by source and
hash bucket; the bucket in which a source's budget runs out is split into finer
buckets, and so on, until one hash value is the threshold.  Documents below it
are taken, so nothing is sorted and a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.stores import stored
from cardrisk.llm.texts import word_count
from cardrisk.sources.runs import checkpoint_root

LEVELS, BITS = 4, 10
"""Bucket levels and bits a level: a threshold is exact to 1 / 2**40 of a source."""


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Add `target` to (source, source_size): weighted shares of `share` times all sizes.

    Sources take `weights` in turn, by code point with null last.  No target
    passes `cap` times its source's size; what is cut off goes to the others by
    weight.  With r = cap * size / weight, the sources of smallest r are full,
    and all others get the same amount per weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.withColumn("weight", F.element_at(pick, (turn % len(weights) + 1).cast("int")))
    full = F.col("source_size") * F.lit(float(cap))
    whole = Window.partitionBy()
    up = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = up.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    ranked = (weighed.withColumn("full", full).withColumn("full_at", full / F.col("weight"))
              .withColumn("level", level).withColumn("rank", F.row_number().over(up)))
    common = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("rank", "level"))).over(whole)
    return ranked.withColumn("common", common["level"]).select(
        "source", "source_size",
        F.least("full", F.coalesce(F.col("common") * F.col("weight"), F.col("full"))).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, cap: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                broadcast_sources: int = 100_000) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, times, taken.

    Size is the number of words (null text: 0).  `times` says how often the mix
    takes the document (0 to the next whole number above `cap`), `taken` = times
    * size.  Each source's sum of `taken` differs from its target by less than one
    document.  A null source is a source of its own.  Plans of up to
    `broadcast_sources` sources are broadcast; larger ones are joined by shuffle.
    """
    checkpoint_root(docs.sparkSession)
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("mix")), 64 - LEVELS * BITS)
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("source_key"),
                        word_count(F.col(text_col)).alias("size"), place.alias("place")), "sizes")
    totals = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, cap)
    ratio = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = (targets.withColumn("source_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
            .withColumn("base", ratio.cast("long"))
            .select("source_key", "source_size", "target", "base",
                    (F.col("target") - F.col("base") * F.col("source_size")).alias("left"),
                    F.lit(0).cast("long").alias("prefix")).checkpoint())
    few = plan.count() <= broadcast_sources
    small = F.broadcast if few else (lambda df: df)

    for k in range(1, LEVELS + 1):
        rest = (LEVELS - k) * BITS
        bucket = F.shiftright("place", rest)
        inside = (sized.join(small(plan.where("left > 0").select("source_key", "prefix")), "source_key")
                  .where(F.shiftright("place", rest + BITS) == F.col("prefix"))
                  .groupBy("source_key", bucket.alias("bucket")).agg(F.sum("size").alias("in_bucket")))
        run = Window.partitionBy("source_key").orderBy("bucket")
        sums = (inside.withColumn("upto", F.sum("in_bucket").over(run))
                .join(small(plan.select("source_key", "left")), "source_key")
                .where(F.col("upto") >= F.col("left"))
                .groupBy("source_key").agg(F.min(F.struct("bucket", "upto", "in_bucket")).alias("edge")))
        plan = (plan.join(small(sums), "source_key", "left")
                .select("source_key", "source_size", "target", "base",
                        F.coalesce(F.col("left") - (F.col("edge.upto") - F.col("edge.in_bucket")), F.lit(0.0)).alias("left"),
                        F.coalesce("edge.bucket", F.shiftleft("prefix", BITS)).alias("prefix"),
                        F.coalesce("edge.in_bucket", F.lit(0)).alias("last")).checkpoint())
    limit = F.col("prefix") + F.when(F.col("left") * 2 >= F.greatest("last", F.lit(1)), 1).otherwise(0)
    plan = plan.withColumn("limit", limit).drop("left", "last", "prefix")
    times = F.col("base") + F.when(F.col("place") < F.col("limit"), 1).otherwise(0)
    return sized.join(small(plan), "source_key").select(
        "doc_id", "source", "size", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken"))
