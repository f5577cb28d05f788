import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardrisk.plans import streams
from cardrisk.sources.schemas import LIVE_COLUMNS
from cardrisk.streaming import dedup, ingest, monitor
from cardrisk.streaming.feed import INGESTED_COLUMNS, decode_feed, decoded_rows


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/feed_messages.parquet")


@pytest.fixture(scope="module")
def staged(spark, feed, tmp_path_factory):
    """The feed split by broker time into six files, as a producer would deliver it."""
    root = tmp_path_factory.mktemp("feed")
    pdf = feed.toPandas().sort_values(["timestamp", "partition", "offset"]).reset_index(drop=True)
    bounds = [len(pdf) * i // 6 for i in range(7)]
    paths = []
    for i in range(6):
        p = root / f"part-{i}.parquet"
        spark.createDataFrame(pdf.iloc[bounds[i]:bounds[i + 1]], feed.schema).coalesce(1) \
            .write.parquet(str(p))
        paths.append(p)
    return root, paths


def _python_decode(value):
    try:
        o = json.loads(value, parse_float=str, parse_int=str)
    except Exception:
        return None
    return o if isinstance(o, dict) else None


def test_decode_agrees_with_python(feed):
    rows = decode_feed(feed).collect()
    for r in rows:
        o = None if r.value is None else _python_decode(r.value)
        assert (r.status == "ok") == (o is not None)
        if o is not None:
            for c in LIVE_COLUMNS:
                want = o.get(c)
                assert getattr(r, c) == (None if want is None else str(want))


def test_each_value_is_parsed_once(feed):
    plan = decoded_rows(decode_feed(feed))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType(StructType(") == 1


def test_ingest_over_batches_and_restart(spark, feed, staged, tmp_path):
    root, _ = staged
    out, check = str(tmp_path / "live"), str(tmp_path / "check")
    source = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/part-[0-2].parquet")
    _run(ingest.ingest_stream(source, out, str(tmp_path / "bad"), check))
    source = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 2).parquet(f"{root}/part-*.parquet")
    _run(ingest.ingest_stream(source, out, str(tmp_path / "bad"), check))
    got = ingest.read_batched_table(spark, out, INGESTED_COLUMNS)
    want = decode_feed(feed).where(F.col("status") == "ok").select(*INGESTED_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    bad = ingest.read_batched_table(spark, str(tmp_path / "bad"), ["partition", "offset", "reason"])
    assert bad.count() + got.count() == feed.count()


def test_dedup_keeps_earliest_record(spark, feed, staged, tmp_path):
    root, _ = staged
    # First run sees half of the feed; the restart resumes from the checkpoint.
    source = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/part-[0-2].parquet")
    _run(dedup.dedup_stream(source, str(tmp_path / "t"), str(tmp_path / "c")))
    source = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/part-*.parquet")
    _run(dedup.dedup_stream(source, str(tmp_path / "t"), str(tmp_path / "c")))
    got = dedup.read_deduplicated(spark, str(tmp_path / "t")).toPandas()
    d = decode_feed(feed).where((F.col("status") == "ok") & F.col("trans_num").isNotNull()).toPandas()
    want = d.sort_values(["timestamp", "partition", "offset"], kind="mergesort").drop_duplicates("trans_num")
    assert len(got) == len(want) == got.trans_num.nunique()
    merged = got.merge(want[list(LIVE_COLUMNS)], on="trans_num", suffixes=("", "_w"))
    for c in LIVE_COLUMNS[1:]:
        assert (merged[c].fillna("<null>") == merged[c + "_w"].fillna("<null>")).all(), c


def test_upsert_keeps_latest_and_replays_cleanly(spark, feed, staged, tmp_path):
    root, _ = staged
    table = str(tmp_path / "t")
    source = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 2).parquet(f"{root}/part-*.parquet")
    _run(dedup.upsert_stream(source, table, str(tmp_path / "c")))
    first = dedup.read_upserted(spark, table).toPandas()
    # Replaying the whole feed from a fresh checkpoint leaves the table unchanged.
    source = spark.readStream.schema(feed.schema).parquet(f"{root}/part-*.parquet")
    _run(dedup.upsert_stream(source, table, str(tmp_path / "c2")))
    second = dedup.read_upserted(spark, table).toPandas()
    d = decode_feed(feed).where((F.col("status") == "ok") & F.col("trans_num").isNotNull()).toPandas()
    want = d.sort_values(["timestamp", "partition", "offset"], kind="mergesort").drop_duplicates("trans_num", keep="last")
    key = ["trans_num", "partition", "offset"]
    assert sorted(map(tuple, first[key].values)) == sorted(map(tuple, want[key].values))
    assert sorted(map(tuple, second[key].values)) == sorted(map(tuple, want[key].values))


def test_late_records_match_pandas(spark, feed):
    got = monitor.late_records(feed).toPandas()
    d = decode_feed(feed).where(F.col("status") == "ok").toPandas()
    t = pd.to_datetime(d.trans_time.str.replace("T", " "), format="%Y-%m-%d %H:%M:%S", errors="coerce")
    ok = d.trans_time.str.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}").astype("boolean").fillna(False).astype(bool)
    broker = pd.to_datetime(d.timestamp).dt.tz_localize(None) if pd.to_datetime(d.timestamp).dt.tz is None \
        else pd.to_datetime(d.timestamp).dt.tz_convert("UTC").dt.tz_localize(None)
    delay = (broker - t).dt.total_seconds()
    want = d[ok & t.notna() & (delay > 3600)]
    assert len(got) == len(want)
    assert sorted(zip(got.partition, got.offset)) == sorted(zip(want.partition, want.offset))


def window_rows(spark, rows):
    return spark.createDataFrame(rows, "trans_num string, trans_time string, category string, amt string")


def test_late_rows_correct_closed_windows(spark, tmp_path):
    """Invented transactions in four batches; the third and the fourth bring rows 15 and 40 days late."""
    deliveries = [[("a", "2024-06-01 10:05:00", "food", "1.00"), ("b", "2024-06-01 10:59:59", "food", "2.50"), ("x", None, "food", "1.00")],
                  [("c", "2024-06-16T11:00:00", "food", "4.00")],
                  [("d", "2024-06-01 10:30:00", "food", "8.00"), ("e", "2024-06-16 12:00:00", None, "x")],
                  [("f", "2024-05-07 00:00:00", "fuel", "1.00"), ("g", "2024-06-17 09:00:00", "food", "1.00")]]
    table, seen = str(tmp_path / "w"), []
    for rows in deliveries:  # each start resumes from the checkpoint
        window_rows(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        source = spark.readStream.schema(window_rows(spark, rows).schema).parquet(str(tmp_path / "in"))
        _run(monitor.window_stream(source, table, str(tmp_path / "c"), merge_every=2))
        seen.append({(str(r.window_start), r.category): (r.transactions, str(r.amount))
                     for r in monitor.read_windows(spark, table).collect()} if len(seen) else {})
    june = ("2024-06-01 10:00:00", "food")
    assert seen[1] == {june: (2, "3.50")} and seen[2] == {june: (3, "11.50")}
    assert seen[3] == {june: (3, "11.50"), ("2024-05-07 00:00:00", "fuel"): (1, "1.00")}
    monitor.close_windows(spark, table)
    got, want = monitor.read_windows(spark, table), monitor.hourly_summary(window_rows(spark, sum(deliveries, [])))
    assert got.exceptAll(want).count() == 0 and got.count() == want.count() == 5


def test_batches_are_merged_as_they_come(spark, feed, staged, tmp_path):
    """Many batches leave few folders to read, and a restart goes on with them."""
    root, _ = staged
    table, check = str(tmp_path / "t"), str(tmp_path / "c")
    for part in ("part-[0-2].parquet", "part-*.parquet"):
        source = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/{part}")
        _run(dedup.upsert_stream(source, table, check, merge_every=2))
    _run(dedup.upsert_stream(spark.readStream.schema(feed.schema).parquet(f"{root}/part-*.parquet"), str(tmp_path / "all"), str(tmp_path / "c2")))
    got, want = dedup.read_upserted(spark, table), dedup.read_upserted(spark, str(tmp_path / "all"))
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()
    from cardrisk.sources.versions import latest_version
    folders = {f.rsplit("/", 1)[0] for f in spark.read.parquet(latest_version(spark, table)).inputFiles()}
    assert len(folders) <= 3


def test_strict_json(spark):
    """Made-up payloads with text behind the first value, and numbers inside other members."""
    cases = {'{"amt":1}{"amt":2}': ("not_json", None), "5 apples": ("not_json", None), "[] x": ("not_json", None),
             "1,2": ("not_json", None), "": ("not_json", None), " {} ": ("ok", None), "[1]": ("not_object", None),
             '{"extra":{"amt": 1},"amt": 2.50}': ("ok", "2.50"), '{"amt":"7"}': ("ok", "7")}
    rows = decode_feed(spark.createDataFrame([(v,) for v in cases], "value string")).collect()
    assert {r.value: (r.status, r.amt) for r in rows} == cases


def test_order_of_arrival_does_not_matter(spark, feed, tmp_path):
    """Made-up resends: the earliest copy arrives last and eight days late, then everything is replayed."""
    rows = [(f'{{"trans_num":"{k}","amt":"{day}"}}', 0, 10 * day + i, f"2024-06-{day:02d} 00:00:00")
            for day in (20, 12, 28) for i, k in enumerate("ab" if day < 28 else "abc")]
    df = spark.createDataFrame(rows, "value string, partition int, offset long, t string").selectExpr(
        "cast(null as string) key", "value", "'t' topic", "partition", "offset", "to_timestamp(t) timestamp",
        *[f"cast(0 as {f.dataType.simpleString()}) {f.name}" for f in feed.schema[6:]])
    for day in (20, 12, 28):
        df.where(F.dayofmonth("timestamp") == day).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    for name, files in (("one", 1), ("all", 9)):
        for start in range(2):  # the second start has a checkpoint of its own and replays the feed
            source = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", files).parquet(str(tmp_path / "in"))
            _run(dedup.dedup_stream(source, str(tmp_path / name), str(tmp_path / f"{name}-{start}")))
        got = {r.trans_num: r.amt for r in dedup.read_deduplicated(spark, str(tmp_path / name)).collect()}
        assert got == {"a": "12", "b": "12", "c": "28"}


def test_jobs_read_a_feed_of_several_files(spark, odd_dir, feed, tmp_path):
    feed.repartition(4).write.parquet(str(tmp_path / "feed_messages.parquet"))
    for job in (streams.stream_ingest, streams.stream_dedup):
        one, several = job(spark, odd_dir), job(spark, str(tmp_path))
        assert one.count() == several.count() > 0 and one.exceptAll(several).count() == 0


def test_numbers_keep_their_text(spark):
    """Payloads made up for the test, with what the live fields amt and trans_num must give."""
    long = "x" * 40_000
    cases = {
        '{"extra":{"amt": 1.50},"amt": 1.5}': ("1.5", None),
        '{"\\u0061mt": 2.50}': ("2.50", None),
        '{"amt":1,"amt":2.0}': ("2.0", None),
        '{"amt":1e3,"trans_num":-0.10}': ("1e3", "-0.10"),
        '{"trans_num":"a\\\\","amt": 5.00}': ("5.00", "a\\"),
        '{"trans_num":"say \\"7.0\\" \\\\\\" 8","amt":"9.10"}': ("9.10", 'say "7.0" \\" 8'),
        '{"AMT":1,"trans_num":"\\ud83d\\ude42 é"}': (None, "🙂 é"),
        '{"trans_num":"' + "\\\\\\n\\u00e9" * 30_000 + '","amt":1.10}': ("1.10", "\\\né" * 30_000),
        '{"trans_num":["' + '","'.join([long, "1"] * 9) + '"],"amt":2.20}': ("2.20", '["' + '","'.join([long, "1"] * 9) + '"]'),
        '{"x":[' + ",".join(["1.0"] * 20_000) + '],"amt":3.30}': ("3.30", None),
    }
    rows = decode_feed(spark.createDataFrame([(v,) for v in cases], "value string")).collect()
    assert [r.status for r in rows] == ["ok"] * len(cases)
    assert [(r.amt, r.trans_num) for r in rows] == list(cases.values())


def test_only_one_complete_object_is_decoded(spark):
    """Broken payloads made up for the test."""
    cases = {"null": "not_object", "[]": "not_object", "1.0": "not_object", '"{}"': "not_object", "[{}]": "not_object", "{}": "ok",
             " {} \n": "ok", '{"amt":01}': "not_json", "{5:1}": "not_json", "1,2": "not_json", '1,"b":2': "not_json", "1],[2": "not_json",
             '{"a":1},"b":{"a":2}': "not_json", '{"a":1},{"a":2}': "not_json", '{"a":1},"end":2},{"b":1': "not_json",
             "": "not_json", " ": "not_json", '{"amt":NaN}': "not_json", "{'amt':1}": "not_json", '{"amt":1.}': "not_json", None: "null_value"}
    rows = decode_feed(spark.createDataFrame([(v,) for v in cases], "value string")).collect()
    assert {r.value: r.status for r in rows} == cases
