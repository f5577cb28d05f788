import pytest
from pyspark.sql import functions as F

from cardrisk.operators.joins import salted_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_rows_without_a_key_survive_the_salted_join(spark, how):
    """A hot key, rows without a key, an unmatched key and a key listed twice."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, (F.col("id") % 7).cast("string"))
    facts = spark.range(600).select(key.alias("cc_num"), "id")
    dim = spark.createDataFrame([("hot", 1), ("1", 2), ("1", 3), (None, 4)], "cc_num string, age int")
    want = facts.join(dim, "cc_num", how)
    got = salted_join(facts, dim, "cc_num", how, split_rows=50)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
