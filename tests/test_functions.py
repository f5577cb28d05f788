import datetime

import pytest
from pyspark.sql import functions as F

from cardrisk.functions.geo import haversine_km, register_distance
from cardrisk.functions.hashing import hash_below, unit_hash
from cardrisk.functions.parsing import (
    age_in_years, event_time, iso_local_text, iso_utc_text, local_datetime, parse_amount, parse_degrees,
)
from cardrisk.operators.joins import card_join
from cardrisk.operators.labels import route_by_label
from cardrisk.operators.sampling import split_rows, with_side
from cardrisk.plans.ingest import enriched_history


@pytest.mark.parametrize("p,want", [
    ((0, 0, 0, 1), 111.194927), ((60, 0, 60, 1), 55.596934), ((0, 179.5, 0, -179.5), 111.194927),
    ((8, 0, -8, 180), 20015.086796), ((0, 0, 0, 0), 0.0), ((0, 0, 90, 0), 10007.543398),
])
def test_distance_checks(spark, p, want):
    df = spark.createDataFrame([tuple(float(x) for x in p)], "a double, b double, c double, d double")
    got = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert round(got, 6) == want
    register_distance(spark, "distance_km")
    assert round(spark.sql(f"SELECT distance_km({p[0]}D, {p[1]}D, {p[2]}D, {p[3]}D)").first()[0], 6) == want


def test_distance_null_in_null_out(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] is None


def test_age_is_days_over_365(spark):
    as_of = datetime.date(2024, 7, 1)
    born = [str(as_of - datetime.timedelta(days=d)) for d in (729, 730)] + ["12/03/1985", "1985-13-40", None]
    df = spark.createDataFrame([(b,) for b in born], "dob string")
    assert [r[0] for r in df.select(age_in_years("dob", "2024-07-01")).collect()] == [1, 2, None, None, None]


def test_event_time_rules(spark):
    rows = [("2018-12-31T00:00:00.000+05:30", "10:00:00"), ("2024-01-01T00:00:00.000Z", "7:5"),
            (None, "10:00:00"), ("2024-02-30T00:00:00.000Z", "10:00:00"), ("2024-01-01T00:00:00.000Z", None)]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(event_time("d", "t")).collect()]
    assert got == [datetime.datetime(2018, 12, 31, 10, 0), None, None, None, None]


def test_timestamp_text(spark):
    rows = [("1980-03-15T00:00:00.000+05:30",), ("1958-12-28",), ("1990-01-01T23:00:00Z",), ("12/03/1985",)]
    df = spark.createDataFrame(rows, "dob string")
    got = df.select(iso_local_text("dob"), iso_utc_text("dob")).collect()
    assert [tuple(r) for r in got] == [
        ("1980-03-15 00:00:00", "1980-03-14 18:30:00"), ("1958-12-28 00:00:00", "1958-12-28 00:00:00"),
        ("1990-01-01 23:00:00", "1990-01-01 23:00:00"), (None, None)]


def test_number_parsing(spark):
    df = spark.createDataFrame([(" 12.5 ", "9.1"), ("x", "12,50"), ("NaN", "$40.00"), ("91.5", "1e3"),
                                (None, "-3.25")], "c string, a string")
    got = [(r[0], None if r[1] is None else float(r[1])) for r in
           df.select(parse_degrees("c"), parse_amount("a")).collect()]
    assert got == [(12.5, 9.1), (None, None), (None, None), (91.5, None), (None, -3.25)]


def test_live_time_accepts_t_and_rejects_others(spark):
    df = spark.createDataFrame([("2024-06-24 10:00:00",), ("2024-06-24T10:00:00",), ("24/06/2024 10:00",),
                                ("2024-06-31 12:00:00",), ("",)], "t string")
    got = [r[0] for r in df.select(local_datetime("t")).collect()]
    assert got == [datetime.datetime(2024, 6, 24, 10), datetime.datetime(2024, 6, 24, 10), None, None, None]


def test_label_routing(spark):
    df = spark.createDataFrame([("1",), ("0",), ("2",), ("01",), (None,), (" 1",)], "is_fraud string")
    fraud, nonfraud = route_by_label(df)
    assert fraud.count() == 1 and nonfraud.count() == 1


def test_hash_is_md5_prefix_over_two_to_the_32(spark):
    import hashlib
    keys = ["abc", "03e7d2ebec1e820ac34d054df7e68f48", "Zoë"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(unit_hash("k", "split:")).collect()]
    want = [int(hashlib.md5(("split:" + k).encode()).hexdigest()[:8], 16) / 2 ** 32 for k in keys]
    assert got == want


@pytest.mark.parametrize("share", [-1.0, 0.0, 0.0395, 0.5, 0.7, 1.0, 1.5])
def test_hash_below_a_share_needs_no_number(spark, share):
    keys = spark.range(3000).selectExpr("if(id % 100 = 0, null, cast(id as string)) as k")
    assert keys.where(~hash_below("k", "split:", share).eqNullSafe(unit_hash("k", "split:") < share)).count() == 0


def test_a_date_and_clock_must_fill_their_own_columns(spark):
    rows = [("2024-01-01", "10:00:00"), ("2024-01-01 10:00:00", ""), ("2024-01-01", "24:00:00"), ("2024-01-01", "10:00:60"),
            ("2024-01-01", "T10:00:00"), ("", "2024-01-01 10:00:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    assert [r[0] for r in df.select(event_time("d", "t")).collect()] == [datetime.datetime(2024, 1, 1, 10)] + [None] * 5


def test_split_is_disjoint_complete_and_partition_independent(spark, small_dir):
    rows = enriched_history(spark, small_dir).select("trans_num")
    train, test = split_rows(rows)
    assert train.count() + test.count() == rows.count()
    one = with_side(rows.repartition(1)).groupBy("side").count().collect()
    many = with_side(rows.repartition(8)).groupBy("side").count().collect()
    assert sorted(one) == sorted(many)


def test_join_duplicates_and_unknown_cards(spark):
    facts = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "cc_num string, v int")
    dim = spark.createDataFrame([("a", 10), ("a", 11), ("c", 12)], "cc_num string, w int")
    got = sorted(tuple(r) for r in card_join(facts, dim).collect())
    assert got == [("a", 1, 10), ("a", 1, 11), ("a", 4, 10), ("a", 4, 11)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_salted_join_equals_plain_join(spark, small_dir, how):
    from cardrisk.operators.enrich import card_dimension, labelled_rows
    from cardrisk.sources import tables
    facts = labelled_rows(tables.card_txns(spark, small_dir))
    dim = card_dimension(tables.cardholders(spark, small_dir))
    salted = card_join(facts, dim, how=how, broadcast_rows=0, split_rows=20)
    plain = facts.join(dim, "cc_num", how)
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_utc_text_for_other_offsets(spark):
    rows = [("1970-01-01T20:00:00.000-05:00",), ("1999-12-31T23:30:00Z",), ("2000-03-01T01:00:00+06:30",)]
    df = spark.createDataFrame(rows, "dob string")
    got = [r[0] for r in df.select(iso_utc_text("dob")).collect()]
    assert got == ["1970-01-02 01:00:00", "1999-12-31 23:30:00", "2000-02-29 18:30:00"]


def test_impossible_clock_times_are_null(spark):
    rows = [("2024-01-01T00:00:00.000Z", "24:00:00"), ("2024-01-01T00:00:00.000Z", "23:59:60"),
            ("2024-01-01T00:00:00.000Z", "23:59:59")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(event_time("d", "t")).collect()]
    assert got == [None, None, datetime.datetime(2024, 1, 1, 23, 59, 59)]
