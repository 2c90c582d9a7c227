"""Lookups in a table stored by ranges of its key."""

import contextlib
import io

from storelens.operators.keyed import KeyedTable


def test_a_lookup_reads_only_the_ranges_it_needs(spark):
    table = KeyedTable.write(spark.range(-500, 10_000).selectExpr("id", "id * 2 AS twice"), "id", ranges=100)
    keys = spark.createDataFrame([(-7,), (5000,), (5001,), (5001,), (99_999,), (None,)], "id long")
    found = table.lookup(keys)
    assert sorted(map(tuple, found.collect())) == [(-7, -14), (5000, 10_000), (5001, 10_002)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain("formatted")
    assert "PartitionFilters: [_range" in plan.getvalue()
    assert len({f.rsplit("/", 1)[0] for f in table.rows.inputFiles()}) >= 100


def test_no_rows_and_null_keys(spark):
    empty = KeyedTable.write(spark.createDataFrame([], "id long, v string"), "id")
    assert empty.lookup(spark.range(3)).collect() == []
    one = KeyedTable.write(spark.createDataFrame([(None, "a"), (4, "b")], "id long, v string"), "id")
    assert [tuple(r) for r in one.lookup(spark.range(9)).collect()] == [(4, "b")]
