import duckdb
import pytest

from cardrisk.sources.jdbc import range_predicates


@pytest.mark.parametrize("lower,upper,parts", [(0, 99, 4), (5, 5, 4), (-10, 1000, 7), (0, 2, 8), (1, 10, 1)])
def test_ranges_read_every_row_once(lower, upper, parts):
    clauses = range_predicates("k", lower, upper, parts)
    assert len(clauses) == max(1, parts) + 1
    con = duckdb.connect()
    # Keys inside and outside the bounds, and NULLs.
    con.execute(f"CREATE TABLE t AS SELECT CASE WHEN i % 17 = 0 THEN NULL ELSE i END AS k "
                f"FROM range({lower - 50}, {upper + 50}) r(i)")
    total = con.execute("SELECT count(*) FROM t").fetchone()[0]
    seen = sum(con.execute(f"SELECT count(*) FROM t WHERE {c}").fetchone()[0] for c in clauses)
    assert seen == total
