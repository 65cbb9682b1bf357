"""A refreshed warehouse against one built anew from all files."""

from pyspark.sql import functions as F

from tests.oracle import duck, rows_equal
from tripyard.plans import refresh
from tripyard.plans.warehouse import Warehouse
from tripyard.schemas import FACT_COLUMNS


def test_changes_match_sql(spark, odd_root):
    got = refresh.refresh_marts_with_month_job(spark, odd_root)
    expected = duck(odd_root).sql(refresh.REFRESH_MARTS_WITH_MONTH_SQL)
    assert got.columns == expected.columns
    rows_equal(got.collect(), expected.fetchall())


def test_refresh_equals_full_build_and_leaves_other_months(spark, small_root):
    refresh.refresh_marts_with_month_job(spark, small_root)

    def files():
        rows = spark.table("fact_trips").select(
            F.col("pickup_month").cast("string").alias("m"), F.col("_metadata.file_path").alias("f")).distinct()
        return {(r.m, r.f) for r in rows.collect()}

    until = F.regexp_extract("source_file", r"_(\d{4}-\d{2})", 1) <= refresh.REFRESH_MONTH
    w = Warehouse(spark, small_root)
    all_trips = {s: w.tables.raw(s).where(until) for s in ("yellow", "green")}
    full = Warehouse(spark, small_root, trips=all_trips)
    expected = [tuple(r) for r in full.fact_trips().collect()]
    rows_equal(spark.table("fact_trips").select(*FACT_COLUMNS).collect(), expected)

    before = files()
    may = full.trips_union().where("pickup_datetime >= '2020-05-01' AND pickup_datetime < '2020-06-01'")
    assert refresh.refresh_fact(spark, may) == ["2020-05-01"]
    rows_equal(spark.table("fact_trips").select(*FACT_COLUMNS).collect(), expected)
    assert {m for m, _ in before ^ files()} == {"2020-05-01"}
    assert refresh.refresh_fact(spark, may.limit(0)) == []
