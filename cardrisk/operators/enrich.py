"""Typing and enrichment shared by ingest, batch scoring and stream scoring.

Each function maps raw text tables to typed tables with built-in expressions.
Enrichment joins only the four columns it needs from the customer file (card
number, home position and age), so names present on both sides never clash
and the broadcast side stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_AS_OF
from ..functions.geo import haversine_km
from ..functions.parsing import (
    age_in_years, event_time, iso_local_text, local_datetime, parse_amount, parse_degrees,
)
from ..sources.schemas import CUSTOMER_COLUMNS, HISTORY_COLUMNS
from .joins import card_join

FRAUD, NONFRAUD = "1", "0"


def normalize_customers(raw: DataFrame) -> DataFrame:
    """Typed customer table: coordinates as doubles, dob as canonical text.

    dob becomes 'yyyy-MM-dd HH:mm:ss' with the date and time as written (the
    offset is dropped, not applied); anything else becomes NULL.
    """
    cols = []
    for c in CUSTOMER_COLUMNS:
        if c in ("lat", "long"):
            cols.append(parse_degrees(c).alias(c))
        elif c == "dob":
            cols.append(iso_local_text("dob").alias("dob"))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def card_dimension(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Card number, home position and age: all that enrichment needs."""
    return raw.select(
        "cc_num",
        parse_degrees("lat").alias("home_lat"),
        parse_degrees("long").alias("home_long"),
        age_in_years("dob", as_of).alias("age"),
    )


def with_distance(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "distance",
        haversine_km(F.col("home_lat"), F.col("home_long"), F.col("merch_lat"), F.col("merch_long")),
    )


def labelled_rows(txns: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed labelled transactions whose label text is exactly '1' or '0', and `extra` columns as they are.

    The label filter is a plain IN on the raw column, so it reaches the scan.
    """
    return txns.where(F.col("is_fraud").isin(FRAUD, NONFRAUD)).select(
        "cc_num", "trans_num",
        event_time("trans_date", "trans_time").alias("trans_time"),
        "category", "merchant",
        parse_amount("amt").alias("amt"),
        parse_degrees("merch_lat").alias("merch_lat"),
        parse_degrees("merch_long").alias("merch_long"),
        F.col("is_fraud").try_cast("int").alias("is_fraud"),
        *extra,
    )


def enrich_history(cardholders: DataFrame, txns: DataFrame, as_of: str = DEFAULT_AS_OF,
                   extra: tuple[str, ...] = (), **join_options) -> DataFrame:
    """Enriched labelled history: one row per labelled transaction and card listing.

    Unknown and NULL cards drop out, a card listed twice yields two rows, and
    rows whose label is not exactly '1' or '0' reach no output.  `extra` columns
    of the transactions are kept as they are.
    """
    joined = card_join(labelled_rows(txns, extra), card_dimension(cardholders, as_of), **join_options)
    return with_distance(joined).select(*HISTORY_COLUMNS, *extra)


def normalize_live(raw: DataFrame) -> DataFrame:
    """Typed live transactions: numbers, a timestamp, and renamed name columns."""
    return raw.select(
        "trans_num", "category", "cc_num",
        F.col("first").alias("firstname"),
        F.col("last").alias("lastname"),
        parse_degrees("merch_lat").alias("merch_lat"),
        parse_degrees("merch_long").alias("merch_long"),
        "merchant",
        parse_amount("amt").alias("amt"),
        local_datetime("trans_time").alias("trans_time"),
        "unix_time",
    )


LIVE_ENRICHED_COLUMNS = (
    "trans_num", "cc_num", "firstname", "lastname", "trans_time", "category", "merchant",
    "amt", "merch_lat", "merch_long", "distance", "age",
)


def enrich_live(cardholders: DataFrame, live: DataFrame, as_of: str = DEFAULT_AS_OF,
                **join_options) -> DataFrame:
    """Live transactions matched to cardholders with distance and age."""
    joined = card_join(normalize_live(live), card_dimension(cardholders, as_of), **join_options)
    return with_distance(joined).select(*LIVE_ENRICHED_COLUMNS)
