"""Stored fact, marts and wide table after deliveries and withdrawals, against ones built anew."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck, rows_equal
from tripyard.operators import layout
from tripyard.plans import refresh
from tripyard.plans.warehouse import MART_COLUMNS, Warehouse, write_fact_table
from tripyard.schemas import FACT_COLUMNS


def folders(spark, table):
    """The files of each month of a table."""
    rows = spark.table(table).select(F.col("pickup_month").cast("string").alias("m"), F.col("_metadata.file_path").alias("f"))
    return {(r.m, r.f) for r in rows.distinct().collect()}


def check_warehouse(spark, full):
    rows_equal(spark.table("fact_trips").select(*FACT_COLUMNS).collect(), [tuple(r) for r in full.fact_trips().collect()])
    for name, expected in (("mart_month_revenue", full.mart_month_revenue()), ("mart_zones_stats", full.mart_zones_stats())):
        rows_equal(spark.table(name).select(*MART_COLUMNS[name]).collect(),
                   [tuple(r) for r in expected.select(*MART_COLUMNS[name]).collect()])


@pytest.mark.parametrize("job, sql", [
    (refresh.withdraw_trip_file_job, refresh.WITHDRAW_TRIP_FILE_SQL),
    (refresh.dashboard_tables_job, refresh.DASHBOARD_TABLES_SQL)])
def test_jobs_match_sql(spark, odd_root, job, sql):
    got, expected = job(spark, odd_root), duck(odd_root).sql(sql)
    assert got.columns == expected.columns
    rows_equal(got.collect(), expected.fetchall())


def test_withdrawal_and_return_of_a_file(spark, small_root):
    w, file = Warehouse(spark, small_root), refresh.WITHDRAWN_FILE
    write_fact_table(spark, w.fact_trips())
    refresh.publish_marts(spark, w)
    before = folders(spark, "fact_trips")
    changes = refresh.withdraw_file(spark, w, file)
    check_warehouse(spark, refresh.delivered(w, F.col("source_file") != file))
    changed = {str(r[0]) for r in changes.select("pickup_month").distinct().collect()}
    assert {m for m, _ in before ^ folders(spark, "fact_trips")} == changed

    trips = refresh.delivered(w, F.col("source_file") == file).trips_union()
    back = refresh._stored(refresh.by_delivery(spark.table("fact_trips"), trips))
    refresh.publish_marts(spark, w, refresh.apply_changes(spark, "fact_trips", back))
    check_warehouse(spark, w)
    assert refresh.withdraw_file(spark, w, "no_such_file").count() == 0


def test_a_repeated_refresh_writes_nothing(spark, small_root):
    refresh.dashboard_tables_job(spark, small_root)
    w, before = Warehouse(spark, small_root), folders(spark, refresh.WIDE_TABLE)
    again = refresh.delivered(w, refresh.file_month() == "2020-12").trips_union()
    assert refresh.refresh_dashboard_trips(spark, w, again) == []
    assert folders(spark, refresh.WIDE_TABLE) == before


def test_marts_read_only_the_months_that_changed(spark, small_root):
    """Partial results of other months are taken as stored, even where the fact has changed meanwhile."""
    w = Warehouse(spark, small_root)
    write_fact_table(spark, w.fact_trips())
    full = {(r.year, r.month, r.service_type): r for r in refresh.publish_marts(spark, w).collect()}
    write_fact_table(spark, w.fact_trips().where("day(pickup_datetime) = 1"))
    part = {(r.year, r.month, r.service_type): r for r in refresh.publish_marts(spark, w, ["2020-02-01"]).collect()}
    assert {(y, m) for (y, m, s), r in full.items() if part.get((y, m, s)) != r} == {(2020, 2)}


def test_labels_are_added_where_trips_lie(spark, small_root):
    """No shuffle of the trips for their names."""
    w = Warehouse(spark, small_root)
    wide = refresh.dashboard_trips(w, write_fact_table(spark, w.fact_trips()))
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_columns_that_follow_from_others_are_not_moved(spark, small_root, monkeypatch):
    moved, cluster = [], layout.cluster
    monkeypatch.setattr(layout, "cluster", lambda df, *args: moved.append(df.columns) or cluster(df, *args))
    fact = Warehouse(spark, small_root).fact_trips()
    table = write_fact_table(spark, fact)
    assert len(moved) == 1 and not set(moved[0]) & {"trip_id", "trip_duration", "trip_type_description"}
    rows_equal(table.select(*FACT_COLUMNS).collect(), [tuple(r) for r in fact.collect()])


def test_changed_months_are_not_moved_with_columns_that_follow_from_others(spark, small_root, monkeypatch):
    moved, cluster = [], refresh.cluster
    monkeypatch.setattr(refresh, "cluster", lambda df, *args: moved.append(df.columns) or cluster(df, *args))
    refresh.withdraw_trip_file_job(spark, small_root)
    assert any("fare_amount" in columns for columns in moved) and not any("trip_id" in columns for columns in moved)
