"""Loads into bucketed landing tables.  The rows are made up for the tests."""

import re

import pytest
from tripyard.operators.bucketed import BucketedTable
from tripyard.session import fresh_dir

SCHEMA = "unique_row_id string, start timestamp_ntz, stop timestamp_ntz, fare double"


@pytest.fixture
def table(spark):
    spark.sql("DROP TABLE IF EXISTS bucket_test")
    path = fresh_dir(spark, "bucket_test")
    return BucketedTable(spark, "bucket_test", path, spark.createDataFrame([], SCHEMA).schema, ["start", "stop"], buckets=4)


def rows(spark, *values):
    text = ", ".join(f"('{k}', timestamp_ntz'{s}', timestamp_ntz'{s}', {f}D)" if s else f"('{k}', null, null, {f}D)"
                     for k, s, f in values)
    return spark.sql(f"SELECT * FROM VALUES {text} AS t({', '.join(c.split()[0] for c in SCHEMA.split(', '))})")


def test_only_new_rows_are_added(spark, table):
    march = rows(spark, ("a", "2020-03-01", 1), ("a", "2020-03-01", 2), ("b", "2020-03-31", 3), ("n", None, 4))
    assert table.load(march, "march.csv").count() == 4  # repeats within a delivery all stay
    assert table.load(march, "march.csv").count() == 0
    late = rows(spark, ("b", "2020-03-31", 9), ("c", "2020-03-02", 5), ("d", "2020-04-01", 6), ("n", None, 7))
    assert {r.unique_row_id for r in table.load(late, "march.csv").collect()} == {"c", "d"}
    assert table.read().count() == 6
    assert [d.partition("~")[0] for d in table.deliveries()] == ["march.csv"] * 2
    with pytest.raises(ValueError):
        table.load(late, "a/b")


def test_a_stopped_load_leaves_nothing_and_can_be_repeated(spark, table, monkeypatch):
    batch = rows(spark, ("a", "2020-03-01", 1))
    batch.write.parquet(f"{table.path}/delivery=march.csv/trip_month=2020-03-01")  # files without an entry in the catalog
    assert table.read().count() == 0
    assert table.load(batch, "march.csv").count() == 1 and table.read().count() == 1


def test_the_table_is_neither_moved_nor_read_whole(spark, table):
    table.load(rows(spark, ("a", "2020-03-01", 1), ("b", "2020-04-01", 1)), "first")
    path = fresh_dir(spark, "bucket_batch")
    rows(spark, ("a", "2020-03-05", 1)).write.parquet(path)
    plan = table.new_rows(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "bucket_test" in line)
    depth = lines[scan].index("FileScan")
    above = []
    for line in reversed(lines[:scan]):
        at = re.search(r"[A-Za-z]", line).start()
        if at < depth:
            above.append(line)
            depth = at
    assert any("LeftSemi" in line for line in above) and not any("Exchange" in line or "Sort " in line for line in above)
    assert "2020-03-01" in lines[scan] and "2020-04-01" not in lines[scan]
