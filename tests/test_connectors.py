from pyspark.sql import functions as F

from cardrisk.plans import connectors as C
from cardrisk.sources.csv import read_csv, write_csv
from tests.compare import assert_same_rows


def test_csv_scan_round_trip(spark, odd_dir):
    assert_same_rows(C.csv_scan(spark, odd_dir), odd_dir, C.CSV_SCAN_SQL)


def test_schema_bind_round_trip(spark, odd_dir):
    assert_same_rows(C.schema_bind(spark, odd_dir), odd_dir, C.SCHEMA_BIND_SQL)


def test_awkward_text_survives(spark, tmp_path):
    # Made-up values for the test: quotes, commas, a line break, spaces, accents.
    rows = [("007", 'say "hi", then', " lead", "trail ", "line\nbreak", "Zoë", None, "")]
    cols = [f"c{i}" for i in range(len(rows[0]))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    write_csv(df, str(tmp_path / "t"), [f"h{i}" for i in range(len(cols))])
    back = read_csv(spark, str(tmp_path / "t"), cols).collect()
    assert back == [tuple(list(rows[0][:-2]) + [None, None])]
    assert read_csv(spark, str(tmp_path / "t"), cols).where(F.col("c0") == "007").count() == 1
