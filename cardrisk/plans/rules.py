"""Combinations of traits that mark fraud, found in earlier weeks and checked on later ones."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import reference_sql as R
from .ingest import enriched_history
from .reports import BANDS_SQL, band_labels

TRAITS = ("category", "hour", "distance_band", "amount_band", "age_band")
CUTOFF = "2024-05-27"


def _times(a: str, b: str) -> Column:
    """Exact product of two counts."""
    return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")


def fraud_rules(history: DataFrame, cutoff: str = CUTOFF, least: int = 100, factor: int = 5) -> DataFrame:
    """Rules of one to five traits whose rows before `cutoff` are fraud at least `factor` times as often as all rows.

    A rule needs `least` rows, and each of its traits must raise the fraud rate.
    Rows are counted once for every full combination of traits; the counts of
    shorter combinations are sums of those, so the history is read and shuffled once.
    """
    early = F.col("trans_time") < F.lit(cutoff).cast("timestamp_ntz")
    fraud = F.col("is_fraud") == 1
    counts = (history.where("trans_time is not null")
              .select("category", F.hour("trans_time").alias("hour"), *[c.alias(n) for n, c in band_labels().items()],
                      early.alias("early"), fraud.alias("bad"))
              .groupBy(*TRAITS).agg(F.count_if("early").alias("n"), F.count_if(F.col("early") & F.col("bad")).alias("f"),
                                    F.count_if(~F.col("early")).alias("later_n"), F.count_if(~F.col("early") & F.col("bad")).alias("later_f")))
    free = [F.grouping(t).alias(f"free_{t}") for t in TRAITS]
    sums = [F.sum(c).alias(c) for c in ("n", "f", "later_n", "later_f")]
    rules = counts.cube(*TRAITS).agg(*free, *sums).where("n > 0").checkpoint()
    everything = rules.where(reduce(and_, [F.col(f"free_{t}") == 1 for t in TRAITS])).select(F.col("n").alias("all_n"), F.col("f").alias("all_f"))
    found = (rules.join(F.broadcast(everything))  # one row
             .where((F.col("n") >= least) & (F.col("f") > 0) & (_times("f", "all_n") >= _times("all_f", "n") * factor)
                    & ((F.col("free_category") == 1) | F.col("category").isNotNull()))
             .where(reduce(lambda a, b: a + b, [F.col(f"free_{t}") for t in TRAITS]) < len(TRAITS)))
    for trait in TRAITS:
        wider = rules.where(F.col(f"free_{trait}") == 1).select(
            *[F.col(t).alias(f"w_{t}") for t in TRAITS], *[F.col(f"free_{t}").alias(f"w_free_{t}") for t in TRAITS],
            F.col("n").alias("w_n"), F.col("f").alias("w_f"))
        same = [F.col(t).eqNullSafe(F.col(f"w_{t}")) & (F.col(f"free_{t}") == F.col(f"w_free_{t}")) for t in TRAITS if t != trait]
        # A rule without the trait meets itself here and stays.
        found = (found.join(wider, reduce(and_, same))
                 .where((F.col(f"free_{trait}") == 1) | (_times("f", "w_n") > _times("w_f", "n"))).select(*found.columns))
    return found.select(*TRAITS, F.col("n").alias("transactions"), F.col("f").alias("fraud"), (F.col("f") / F.col("n")).alias("fraud_rate"),
                        F.col("later_n").alias("later_transactions"), F.col("later_f").alias("later_fraud"),
                        F.try_divide("later_f", "later_n").cast("double").alias("later_rate"))


def fraud_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules learned from the labelled history before the cutoff, with their later record."""
    return fraud_rules(enriched_history(spark, data_dir))


def _wider_sql(trait: str) -> str:
    same = " AND ".join(f"w.{t} IS NOT DISTINCT FROM r.{t} AND w.free_{t} = r.free_{t}" for t in TRAITS if t != trait)
    return f"(free_{trait} = 1 OR EXISTS (SELECT 1 FROM rules w WHERE w.free_{trait} = 1 AND {same} AND r.f * w.n > w.f * r.n))"


FRAUD_RULES_JOB_SQL = R.with_history(f""", traits AS (
  SELECT category, CAST(hour(trans_time) AS INTEGER) AS hour, {', '.join(f'{sql} AS {name}' for name, sql in BANDS_SQL.items())},
         trans_time < TIMESTAMP '{CUTOFF}' AS early, is_fraud
  FROM history WHERE trans_time IS NOT NULL
), rules AS (
  SELECT {', '.join(TRAITS)}, {', '.join(f'grouping({t}) AS free_{t}' for t in TRAITS)},
         count(*) FILTER (early) AS n, count(*) FILTER (early AND is_fraud = 1) AS f,
         count(*) FILTER (NOT early) AS later_n, count(*) FILTER (NOT early AND is_fraud = 1) AS later_f
  FROM traits GROUP BY CUBE ({', '.join(TRAITS)})
), whole AS (SELECT n AS all_n, f AS all_f FROM rules WHERE {' + '.join(f'free_{t}' for t in TRAITS)} = 5)
SELECT {', '.join(TRAITS)}, n, f, f / n, later_n, later_f, CASE WHEN later_n > 0 THEN later_f / later_n END
FROM rules r, whole
WHERE n >= 100 AND f > 0 AND f * all_n >= 5 * all_f * n AND (free_category = 1 OR category IS NOT NULL)
  AND {' + '.join(f'free_{t}' for t in TRAITS)} < 5 AND {' AND '.join(_wider_sql(t) for t in TRAITS)}
""".lstrip()).replace(")\n, traits", "), traits")
