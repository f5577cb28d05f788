"""Cutting histories into stretches of time, so that the rows of a busy card fill many tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_of(time: str) -> Column:
    """Whole seconds from 1970 to a timestamp_ntz, whatever the session zone."""
    return (F.col(time) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second").cast("long")


def stretch(time: str, length: int) -> Column:
    """Number of the stretch of `length` seconds that holds `time`."""
    return F.floor(seconds_of(time) / length)


def stretches_reached(time: str, length: int, reach: int) -> Column:
    """Stretches that see a row: its own, and the next one if it begins less than `reach` seconds later.

    `reach` is at most `length`.
    """
    return F.array_distinct(F.array(stretch(time, length), F.floor((seconds_of(time) + reach - 1) / length)))
