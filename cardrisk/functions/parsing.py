"""Parsing of raw text columns into typed values.

Every input column of the raw tables is text exactly as the source file carries
it.  These helpers turn that text into numbers, dates and timestamps with
built-in expressions only (they stay inside whole-stage codegen), and give NULL
for anything that does not follow the expected layout instead of raising, so
the same code works whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# A money amount: optional '-', digits, '.', one or two digits.
AMOUNT = r"^-?[0-9]+[.][0-9]{1,2}\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Date and time separated by a space or 'T', as the live feed writes it.
LOCAL_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
# ISO-8601 date, optionally followed by a time, a fraction and an offset.
ISO_TIMESTAMP = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(T([0-9]{2}):([0-9]{2}):([0-9]{2})([.][0-9]+)?(Z|([+-])([0-9]{2}):([0-9]{2}))?)?\z"
)

AMOUNT_TYPE = "decimal(12,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_degrees(c: str | Column) -> Column:
    """Text as a double; outer spaces ignored, non-numbers (NaN too) give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def parse_amount(c: str | Column) -> Column:
    """Money text as decimal(12,2); '12,50', '$40.00', '1e3' and empty give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(AMOUNT), t.try_cast(AMOUNT_TYPE))


def event_time(trans_date: str | Column, trans_time: str | Column) -> Column:
    """Timestamp of the date before the first 'T' of trans_date plus trans_time.

    Any offset after the 'T' is discarded, never applied.  A missing or
    malformed part gives NULL; nothing is taken from today.
    """
    return local_datetime(F.concat(F.substring_index(_col(trans_date), "T", 1), F.lit(" "), _col(trans_time)), " ")


def local_datetime(c: str | Column, between: str = " T") -> Column:
    """'yyyy-MM-dd HH:mm:ss' (or with 'T') as timestamp_ntz; anything else NULL.

    `between` lists the characters allowed between date and time.
    """
    t = _col(c)
    return F.when(t.rlike(LOCAL_DATETIME.replace("[ T]", f"[{between}]")), t.try_cast("timestamp_ntz"))


def leading_date(c: str | Column) -> Column:
    """The valid calendar date yyyy-MM-dd the text starts with, else NULL."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE_PREFIX), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def date_before_t(c: str | Column) -> Column:
    """The text before the first 'T' read as a yyyy-MM-dd calendar date."""
    day = F.substring_index(_col(c), "T", 1)
    return F.when(day.rlike(ISO_DATE), F.try_to_date(day, "yyyy-MM-dd"))


def _iso_parts(c: Column):
    def part(i: int) -> Column:
        return F.regexp_extract(c, ISO_TIMESTAMP, i)

    clock = F.when(F.length(c) > 10, F.substring(c, 12, 8)).otherwise(F.lit("00:00:00"))
    text = F.concat(F.substring(c, 1, 10), F.lit(" "), clock)
    local = F.when(c.rlike(ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))
    sign = F.when(part(10) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        part(10) != "", sign * (part(11).try_cast("int") * 60 + part(12).try_cast("int"))
    ).otherwise(F.lit(0))
    return local, offset_minutes


def iso_local_text(c: str | Column) -> Column:
    """ISO-8601 text as 'yyyy-MM-dd HH:mm:ss' with the date and time as written."""
    local, _ = _iso_parts(_col(c))
    return local.cast("string")


def iso_utc_text(c: str | Column) -> Column:
    """ISO-8601 text as the instant it denotes, shown in UTC; no offset means UTC."""
    local, offset = _iso_parts(_col(c))
    utc = F.timestamp_add("MINUTE", -offset, local)
    return utc.cast("string")


def age_in_years(dob: str | Column, as_of: str) -> Column:
    """floor(days from the birth date to as_of / 365), the scoring formula for age.

    This is neither calendar age nor age at the transaction: born 729 days
    before as_of gives 1, 730 gives 2.
    """
    born = leading_date(dob)
    return F.floor(F.datediff(F.lit(as_of).cast("date"), born) / F.lit(365)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_instant(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (or with 'T') read as a UTC instant (TIMESTAMP)."""
    t = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(t, LOCAL_DATETIME, i).try_cast("int")

    ts = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC"))
    return F.when(t.rlike(LOCAL_DATETIME) & (part(6) < 60), ts)


def utc_wall_clock(ts: str | Column) -> Column:
    """A TIMESTAMP as its UTC wall-clock time (timestamp_ntz), whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)
