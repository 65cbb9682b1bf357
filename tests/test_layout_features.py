"""Files that filters on several columns skip, and checks counted while the fact is written."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck, rows_equal
from tripyard.operators.quality import row_check_metrics, run_checks
from tripyard.operators.zorder import zorder, zorder_key
from tripyard.plans import layouts
from tripyard.plans.checks import warehouse_tables
from tripyard.plans.warehouse import FACT_TRIPS_SQL, Warehouse


def files_to_read(spark, path, column, value):
    """Part of the files whose range of ``column`` holds ``value``."""
    ranges = spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).agg(F.min(column).alias("a"), F.max(column).alias("b"))
    return ranges.select(F.avg(F.when(F.lit(value).between(F.col("a"), F.col("b")), 1.0).otherwise(0.0))).first()[0]


def test_filters_on_either_column_skip_most_files(spark, tmp_path):
    rows = spark.range(20_000).select(
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("a"), F.concat(F.lit("z"), F.lpad(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)).cast("string"), 3, "0")).alias("b"))
    path = str(tmp_path / "z")
    zorder(rows, ["a", "b"], 64).write.parquet(path)
    assert files_to_read(spark, path, "a", 500) < 0.25 and files_to_read(spark, path, "b", "z500") < 0.25
    assert spark.read.parquet(path).exceptAll(rows).count() == 0 and spark.read.parquet(path).count() == 20_000


def test_places_on_the_curve(spark):
    rows = spark.createDataFrame([(x, y) for x in range(4) for y in range(4)] + [(None, None)], "x int, y int")
    places = {(r.x, r.y): r.place for r in rows.withColumn("place", zorder_key(rows, ["x", "y"], 2)).collect()}
    assert places[None, None] <= places[0, 0] and len({places[x, y] for x in (1, 2, 3) for y in (1, 2, 3)}) == 9
    assert max(places.values()) == places[3, 3]
    with pytest.raises(TypeError):
        zorder_key(rows.select(F.array("x").alias("x")), ["x"])
    with pytest.raises(ValueError):
        zorder_key(rows, ["x", "y"], 32)


def test_zone_ordered_fact(spark, odd_root):
    got, expected = layouts.write_zone_ordered_fact_job(spark, odd_root), duck(odd_root).sql(FACT_TRIPS_SQL)
    assert got.columns == expected.columns
    rows_equal(got.collect(), expected.fetchall())


def test_checks_counted_while_writing(spark, odd_root):
    w = Warehouse(spark, odd_root)
    tables, report = layouts.build_warehouse(spark, w)
    scanned = run_checks(warehouse_tables(w, tables["fact_trips"]))
    assert sorted(map(str, report.collect())) == sorted(map(str, scanned.collect()))
    counts = dict.fromkeys((f"_c{i}" for i in range(len(row_check_metrics("fact_trips")))), 7)
    told = run_checks(warehouse_tables(w, tables["fact_trips"]), {"fact_trips": counts})
    names = ["not_null", "accepted_values", "no_negative_measures", "trip_duration"]
    told = told.where((F.col("table_name") == "fact_trips") & F.col("check_name").isin(names))
    assert [r.failures for r in told.collect()] == [7] * len(counts)  # taken as told, without a scan


def test_trips_go_to_their_places_without_columns_that_follow_from_others(spark, small_root, monkeypatch):
    moved = []
    monkeypatch.setattr(layouts, "zorder", lambda df, *args: moved.append(df.columns) or zorder(df, *args))
    table = layouts.write_zone_ordered_fact_job(spark, small_root)
    assert len(moved) == 1 and "trip_id" not in moved[0] and "trip_id" in table.columns
