import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from cardrisk.functions.parsing import event_time, parse_degrees
from cardrisk.plans import cards
from cardrisk.plans.ingest import enriched_history
from cardrisk.sources import tables
from cardrisk.sources.schemas import LABELLED_COLUMNS


@pytest.fixture(scope="module", params=["odd", "small"])
def folder(request, odd_dir, small_dir):
    return {"odd": odd_dir, "small": small_dir}[request.param]


@pytest.fixture(scope="module")
def history(spark, folder):
    return enriched_history(spark, folder).where("trans_time is not null").collect()


def test_behaviour_equals_brute_force(spark, folder, history):
    per_card = defaultdict(list)
    for r in history:
        per_card[r.cc_num].append(r)
    want = Counter()
    for r in history:
        past = [p for p in per_card[r.cc_num] if p.trans_time < r.trans_time]
        amounts = [p.amt for p in past if p.amt is not None]
        since = int((r.trans_time - max(p.trans_time for p in past)).total_seconds()) if past else None
        new = None if r.merchant is None else all(p.merchant != r.merchant for p in past)
        mean = round(float(sum(amounts)) / len(amounts), 6) if amounts else None
        want[r.cc_num, r.trans_num, r.trans_time, r.amt, r.is_fraud,
             len({p.trans_num for p in past} - {None}), mean, since, new] += 1
    got = cards.card_behaviour(spark, folder).collect()
    assert Counter((*r[:6], None if r.mean_amount is None else round(r.mean_amount, 6), *r[7:]) for r in got) == want


def test_compromise_points_equal_brute_force(spark, folder, history):
    first = {}
    for r in history:
        if r.is_fraud == 1:
            first[r.cc_num] = min(first.get(r.cc_num, r.trans_time), r.trans_time)
    seen, hit = defaultdict(set), defaultdict(set)
    for r in history:
        if r.is_fraud == 0 and r.merchant is not None:
            seen[r.merchant].add(r.cc_num)
            if r.cc_num in first and dt.timedelta(0) < first[r.cc_num] - r.trans_time <= dt.timedelta(days=30):
                hit[r.merchant].add(r.cc_num)
    got = cards.compromise_points(spark, folder).collect()
    assert sorted((r.merchant, r.cards, r.hit) for r in got) == sorted((m, len(c), len(hit[m])) for m, c in seen.items())
    assert all(r.hit_share == r.hit / r.cards for r in got)


def travels(spark, folder, speed):
    """Pairs of neighbours in each card's order that are too far apart, from going through all rows."""
    rows = tables.card_txns(spark, folder).select(
        "cc_num", event_time("trans_date", "trans_time").alias("t"), "trans_num",
        parse_degrees("merch_lat").alias("lat"), parse_degrees("merch_long").alias("long")).distinct().collect()
    per_card = defaultdict(list)
    for r in rows:
        if None not in (r.cc_num, r.t, r.lat, r.long):
            per_card[r.cc_num].append((r.t, r.trans_num is not None, r.trans_num or "", r.lat, r.long))
    want = {}
    for card, found in per_card.items():
        found.sort()
        for a, b in zip(found, found[1:]):
            p, q, half = math.radians(a[3]), math.radians(b[3]), math.radians(b[4] - a[4]) / 2
            x = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(half) ** 2
            km, seconds = 12742 * math.asin(math.sqrt(min(x, 1))), (b[0] - a[0]).total_seconds()
            if km > speed * seconds / 3600:
                want[card, b[0], b[2], a[0], a[2], seconds, round(km, 3)] = True
    return set(want)


def found_travels(df):
    return [(r.cc_num, r.trans_time, r.trans_num or "", r.previous_time, r.previous_num or "", r.seconds, round(r.km, 3))
            for r in df.collect()]


@pytest.mark.parametrize("speed", [1000.0, 20.0, 0.0])
def test_impossible_travel_equals_brute_force(spark, folder, speed):
    want, got = travels(spark, folder, speed), found_travels(cards.impossible_travel(spark, folder, speed))
    assert set(got) == want and len(got) >= len(want) > 0


def write_visits(spark, path, visits):
    """A card_txns table of (card, number, date, time, lat, long)."""
    rows = [{"cc_num": c, "trans_num": n, "trans_date": d, "trans_time": t, "merch_lat": lat, "merch_long": long}
            for c, n, d, t, lat, long in visits]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LABELLED_COLUMNS))
    table.write.parquet(f"{path}/card_txns.parquet")
    return str(path)


def test_impossible_travel_of_odd_rows(spark, tmp_path):
    """Made-up visits: a busy card on alternating sides of the Earth, repeats, nulls and positions beyond any number."""
    start, far = dt.datetime(1969, 12, 20), "9" * 400
    times = [start + dt.timedelta(hours=19 * k + k * k % 5) for k in range(60)]
    busy = [("1", str(k), f"{t:%Y-%m-%d}", f"{t:%H:%M:%S}", "0", str(180 * (k % 2))) for k, t in enumerate(times)]
    odd = [(None, "a", "2020-01-01", "00:00:00", "0", "0"), (None, "b", "2020-01-01", "00:00:00", "0", "90"),
           ("2", None, "2020-01-01", "23:59:59", "0", "0"), ("2", "", "2020-01-02", "00:00:00", "0", "90"),
           ("2", "c", "2020-01-02", "00:00:00", "", "90"), ("2", "d", None, "00:00:00", "0", "0")]
    folder = write_visits(spark, tmp_path, busy + odd * 2 + busy[::3])
    got = found_travels(cards.impossible_travel(spark, folder))
    assert set(got) == travels(spark, folder, 1000) and len(got) == len(set(got)) > 20
    endless = write_visits(spark, tmp_path / "endless", [("3", "e", "2020-01-01", "00:00:00", far, "0")] * 3)
    assert cards.impossible_travel(spark, endless).count() == 0


def test_impossible_travel_moves_rows_once(spark, small_dir):
    plan = cards.impossible_travel(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("FileScan") == 1 and "hashpartitioning(cc_num" in plan and "part" in plan
