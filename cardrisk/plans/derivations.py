"""Column derivations shown on their own: times, ages, distances and typing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_AS_OF
from ..functions.geo import register_distance
from ..functions.parsing import (
    age_in_years, event_time as event_time_expr, iso_local_text, iso_utc_text, parse_degrees,
)
from ..operators.enrich import card_dimension, enrich_live, normalize_live, with_distance
from ..operators.joins import card_join
from ..sources import tables
from . import reference_sql as R


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.card_txns(spark, data_dir).select(
        "trans_num", "trans_date", "trans_time",
        event_time_expr("trans_date", "trans_time").alias("event_time"),
    )


def customer_age(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return tables.cardholders(spark, data_dir).select(
        "cc_num", "dob", age_in_years("dob", as_of).alias("age"))


def timestamp_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.cardholders(spark, data_dir).select(
        "cc_num", "dob", iso_local_text("dob").alias("dob_local"), iso_utc_text("dob").alias("dob_utc"))


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All labelled rows (any label) joined to cardholders, with parsed positions."""
    txns = tables.card_txns(spark, data_dir).select(
        "trans_num", "cc_num",
        parse_degrees("merch_lat").alias("merch_lat"),
        parse_degrees("merch_long").alias("merch_long"))
    return card_join(txns, card_dimension(tables.cardholders(spark, data_dir)))


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_distance(_positions(spark, data_dir)).select("trans_num", "cc_num", "distance")


def sql_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same distances, computed by a SQL statement calling `distance_km`."""
    register_distance(spark, "distance_km")
    view = "cardrisk_txn_positions"
    _positions(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT trans_num, cc_num, distance_km(home_lat, home_long, merch_lat, merch_long) AS distance "
        f"FROM {view}")


def live_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_live(tables.live_txns(spark, data_dir))


def live_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_live(tables.cardholders(spark, data_dir), tables.live_txns(spark, data_dir))


EVENT_TIME_SQL = f"""
SELECT trans_num, trans_date, trans_time, {R.event_time('trans_date', 'trans_time')} AS event_time
FROM card_txns"""

CUSTOMER_AGE_SQL = f"SELECT cc_num, dob, {R.age('dob')} AS age FROM cardholders"

_DOB_PARTS = ("regexp_extract(dob, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?"
              "(Z|([+-])([0-9]{2}):([0-9]{2}))?)?$', {i})")


def _dob(i: int) -> str:
    return _DOB_PARTS.replace("{i}", str(i))


_DOB_LOCAL = (f"try_strptime({_dob(1)} || ' ' || CASE WHEN {_dob(3)} = '' THEN '00:00:00' ELSE {_dob(3)} END,"
              " '%Y-%m-%d %H:%M:%S')")
_DOB_VALID = ("regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
              "(Z|[+-][0-9]{2}:[0-9]{2})?)?')")
_DOB_OFFSET = (f"(CASE WHEN {_dob(6)} = '' THEN 0 ELSE (CASE WHEN {_dob(6)} = '-' THEN -1 ELSE 1 END)"
               f" * (CAST({_dob(7)} AS INTEGER) * 60 + CAST({_dob(8)} AS INTEGER)) END)")

TIMESTAMP_FORMAT_SQL = f"""
SELECT cc_num, dob,
       CASE WHEN {_DOB_VALID} THEN strftime({_DOB_LOCAL}, '%Y-%m-%d %H:%M:%S') END AS dob_local,
       CASE WHEN {_DOB_VALID} THEN strftime({_DOB_LOCAL} - to_minutes({_DOB_OFFSET}), '%Y-%m-%d %H:%M:%S') END
         AS dob_utc
FROM cardholders"""

GEO_DISTANCE_SQL = f"""
WITH {R.CARD_DIMENSION.strip()}
SELECT t.trans_num, t.cc_num,
       {R.haversine('c.home_lat', 'c.home_long', R.degrees('t.merch_lat'), R.degrees('t.merch_long'))} AS distance
FROM card_txns t JOIN card_dim c ON t.cc_num = c.cc_num"""

LIVE_NORMALIZE_SQL = f"""
SELECT trans_num, category, cc_num, first AS firstname, last AS lastname,
       {R.degrees('merch_lat')} AS merch_lat, {R.degrees('merch_long')} AS merch_long, merchant,
       {R.amount('amt')} AS amt, {R.live_time('trans_time')} AS trans_time, unix_time
FROM live_txns"""

LIVE_ENRICH_SQL = f"""
WITH {R.CARD_DIMENSION.strip()},
live AS ({LIVE_NORMALIZE_SQL})
SELECT l.trans_num, l.cc_num, l.firstname, l.lastname, l.trans_time, l.category, l.merchant, l.amt,
       l.merch_lat, l.merch_long,
       {R.haversine('c.home_lat', 'c.home_long', 'l.merch_lat', 'l.merch_long')} AS distance, c.age
FROM live l JOIN card_dim c ON l.cc_num = c.cc_num"""
