"""Shared pieces of the DuckDB statements that state what the jobs compute.

Each job module keeps, beside its code, a SQL constant over the raw tables
(registered as views under their own names).  The tests run those statements
in DuckDB and compare them with the Spark result.  This module holds the text
expressions they share: parsing of raw text and the enriched history.
"""

AS_OF = "DATE '2024-07-01'"


def degrees(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN CAST(trim({c}) AS DOUBLE) END)")


def amount(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+[.][0-9]{{1,2}}') "
            f"THEN CAST(trim({c}) AS DECIMAL(12,2)) END)")


def event_time(d: str, t: str) -> str:
    day = f"split_part({d}, 'T', 1)"
    return (f"(CASE WHEN regexp_full_match({day}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND regexp_full_match({t}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({day} || ' ' || {t}, '%Y-%m-%d %H:%M:%S') END)")


def live_time(t: str) -> str:
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime(replace({t}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)")


def birth_date(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END)")


def age(c: str) -> str:
    return f"CAST(floor(date_diff('day', {birth_date(c)}, {AS_OF}) / 365.0) AS INTEGER)"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    d = "0.017453292519943295"
    half = f"(({lon2} * {d} - {lon1} * {d}) / 2)"
    both = f"cos({lat1} * {d}) * cos({lat2} * {d})"
    a = (f"(sin(({lat2} * {d} - {lat1} * {d}) / 2) * sin(({lat2} * {d} - {lat1} * {d}) / 2)"
         f" + {both} * sin({half}) * sin({half}))")
    rest = (f"(sin(({lat1} * {d} + {lat2} * {d}) / 2) * sin(({lat1} * {d} + {lat2} * {d}) / 2)"
            f" + {both} * cos({half}) * cos({half}))")

    def unit(x: str) -> str:
        return f"(CASE WHEN {x} > 1 THEN 1.0 WHEN {x} < 0 THEN 0.0 ELSE {x} END)"

    return f"(12742.0 * atan2(sqrt({unit(a)}), sqrt({unit(rest)})))"


CARD_DIMENSION = f"""
card_dim AS (
  SELECT cc_num, {degrees('lat')} AS home_lat, {degrees('long')} AS home_long, {age('dob')} AS age
  FROM cardholders
)"""

ENRICHED_HISTORY = f"""
labelled AS (
  SELECT cc_num, trans_num, {event_time('trans_date', 'trans_time')} AS trans_time,
         category, merchant, {amount('amt')} AS amt,
         {degrees('merch_lat')} AS merch_lat, {degrees('merch_long')} AS merch_long,
         CAST(is_fraud AS INTEGER) AS is_fraud
  FROM card_txns WHERE is_fraud IN ('1', '0')
),{CARD_DIMENSION},
history AS (
  SELECT l.cc_num, l.trans_num, l.trans_time, l.category, l.merchant, l.amt,
         l.merch_lat, l.merch_long,
         {haversine('c.home_lat', 'c.home_long', 'l.merch_lat', 'l.merch_long')} AS distance,
         c.age, l.is_fraud
  FROM labelled l JOIN card_dim c ON l.cc_num = c.cc_num
)"""


def with_history(select: str) -> str:
    """A statement over the enriched history CTE named `history`."""
    return f"WITH {ENRICHED_HISTORY}\n{select}"
