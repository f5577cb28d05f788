import os

import pytest
from pyspark.sql import functions as F

from cardrisk.plans import customers, loads, rules
from cardrisk.plans.ingest import ingest_job
from cardrisk.sources import tables
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("size", ["odd_dir", "mid_dir"])
@pytest.mark.parametrize("job, sql", [
    (customers.customer_master, customers.CUSTOMER_MASTER_SQL),
    (loads.history_load_job, loads.HISTORY_LOAD_JOB_SQL),
    (rules.fraud_rules_job, rules.FRAUD_RULES_JOB_SQL),
])
def test_jobs_equal_sql(spark, request, size, job, sql):
    folder = request.getfixturevalue(size)
    assert_same_rows(job(spark, folder), folder, sql)


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) for f in fs if f.startswith("part-")}


def test_loads_one_by_one(spark, odd_dir, tmp_path):
    """Loads leave earlier ones alone, can run again, and end as one ingest of everything."""
    cards, txns = tables.cardholders(spark, odd_dir), tables.card_txns(spark, odd_dir)
    month, out = loads.load_month("unix_time"), str(tmp_path)
    months = sorted({r[0] for r in txns.select(month).distinct().collect()} - {None})
    cut = months[len(months) // 2]
    loads.add_loads(cards, txns.where(month < cut), out)
    before = files(out)
    report = set(spark_rows(loads.load_report(loads.loaded_history(spark, out))))
    rest = txns.where(F.coalesce(month >= cut, F.lit(True)))
    for _ in range(2):
        loads.add_loads(cards, rest, out)
        stored = loads.loaded_history(spark, out)
        assert sorted(map(repr, spark_rows(stored.drop("load")))) == sorted(map(repr, spark_rows(ingest_job(spark, odd_dir))))
        assert before.items() <= files(out).items() and report <= set(spark_rows(loads.load_report(stored)))
