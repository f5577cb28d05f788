"""A customer table with one row per card, for joins that must not multiply transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from ..functions.parsing import parse_degrees
from ..operators.enrich import normalize_customers
from ..operators.joins import card_join
from ..sources import tables
from ..sources.runs import checkpoint_root, new_run_dir
from ..sources.schemas import CUSTOMER_COLUMNS
from . import reference_sql as R

HOME = ["cc_num", "lat", "long"]
BINS_PER_KM = 10


def typical_distances(homes: DataFrame, txns: DataFrame) -> DataFrame:
    """(cc_num, lat, long, typical_km): median distance from a home to the card's distinct merchant positions.

    Distances are counted in bins first; only the bins that hold the middle are
    sorted, so a card with very many positions never fills one task.
    """
    checkpoint_root(txns.sparkSession)
    places = txns.select("cc_num", parse_degrees("merch_lat").alias("at_lat"), parse_degrees("merch_long").alias("at_long"))
    km = haversine_km(F.col("lat"), F.col("long"), F.col("at_lat"), F.col("at_long"))
    away = (card_join(places.dropna().distinct(), homes.dropna()).select(*HOME, km.alias("km"))
            .withColumn("bin", F.floor(F.col("km") * BINS_PER_KM)).checkpoint())
    bins = away.groupBy(*HOME, "bin").agg(F.count(F.lit(1)).alias("n"))
    home = Window.partitionBy(*HOME)
    middle = (bins.withColumn("before", F.sum("n").over(home.orderBy("bin")) - F.col("n"))
              .withColumn("total", F.sum("n").over(home))
              .select(*HOME, "bin", "before", F.expr("(total + 1) div 2").alias("low"), F.expr("total div 2 + 1").alias("high"), "n")
              .where("before < high and before + n >= low").drop("n"))
    place = F.col("before") + F.row_number().over(Window.partitionBy(*HOME, "bin").orderBy("km"))
    return (away.join(middle, [*HOME, "bin"]).withColumn("place", place).where("place in (low, high)")
            .groupBy(*HOME).agg(F.avg("km").alias("typical_km")))


def one_per_card(cardholders: DataFrame, txns: DataFrame) -> DataFrame:
    """One whole listing of each card: the one whose home is nearest to where the card is used.

    Ties go to the smaller values, column by column, nulls last.  `listings` counts
    the card's rows; those without a card number are left out.
    """
    listed = (normalize_customers(cardholders).where("cc_num is not null")
              .groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("rows")))
    typical = typical_distances(listed.select(*HOME).distinct(), txns)
    known = listed.join(typical, HOME, "left")
    order = [part for c in ("typical_km", *CUSTOMER_COLUMNS) for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return (known.groupBy("cc_num").agg(F.min(F.struct(*order)).alias("best"), F.sum("rows").alias("listings"))
            .select(*[F.col(f"best.{c}") for c in CUSTOMER_COLUMNS], "listings", "best.typical_km"))


def customer_master(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the table of one row per card to `path` in place of the previous one, and read it."""
    path = path or new_run_dir(spark, "customer-master") + "/customer"
    one_per_card(tables.cardholders(spark, data_dir), tables.card_txns(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_LISTED = ", ".join(CUSTOMER_COLUMNS)

CUSTOMER_MASTER_SQL = f"""
WITH customers AS (
  SELECT * REPLACE ({R.degrees('lat')} AS lat, {R.degrees('long')} AS long,
    strftime(try_strptime(substr(dob, 1, 10) || ' ' || CASE WHEN length(dob) = 10 THEN '00:00:00' ELSE substr(dob, 12, 8) END,
                          '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS dob)
  FROM cardholders WHERE cc_num IS NOT NULL
), listed AS (SELECT {_LISTED}, count(*) AS n FROM customers GROUP BY ALL),
places AS (
  SELECT DISTINCT cc_num, {R.degrees('merch_lat')} AS at_lat, {R.degrees('merch_long')} AS at_long FROM card_txns
), typical AS (
  SELECT cc_num, lat, long, median({R.haversine('lat', 'long', 'at_lat', 'at_long')}) AS typical_km
  FROM (SELECT DISTINCT cc_num, lat, long FROM listed) JOIN places USING (cc_num)
  WHERE at_lat IS NOT NULL AND at_long IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL GROUP BY ALL
)
SELECT {', '.join('l.' + c for c in CUSTOMER_COLUMNS)}, sum(n) OVER (PARTITION BY l.cc_num)::BIGINT AS listings, typical_km
FROM listed l LEFT JOIN typical t ON l.cc_num = t.cc_num AND l.lat = t.lat AND l.long = t.long
QUALIFY row_number() OVER (PARTITION BY l.cc_num ORDER BY typical_km NULLS LAST,
  {', '.join(f'l.{c} NULLS LAST' for c in CUSTOMER_COLUMNS)}) = 1
"""
