"""Reports whose full output SQL cannot state: the check report and partition stats."""

from tests.oracle import duck
from tripyard.plans import checks, lake
from tripyard.plans.warehouse import FACT_TRIPS_SQL


def test_run_checks_agree_with_each_check(spark, odd_root):
    report = {(r["table_name"], r["check_name"], r["column_name"]): r
              for r in checks.run_checks_job(spark, odd_root).collect()}
    assert len(report) == 37
    con = duck(odd_root)
    for table, column, failures, _ in con.sql(checks.CHECK_NOT_NULL_DIMS_SQL).fetchall():
        assert report[(table, "not_null", column)]["failures"] == failures
    orphans = {}
    for column, _, n, _ in con.sql(checks.CHECK_RELATIONSHIPS_SQL).fetchall():
        orphans[column] = orphans.get(column, 0) + n
    for column in ("vendor_id", "pickup_location_id", "dropoff_location_id"):
        row = report[("fact_trips", "relationships", column)]
        assert row["failures"] == orphans.get(column, 0)
        assert row["status"] == ("pass" if row["failures"] == 0 else "warn")
    assert report[("fact_trips", "unique", "trip_id")]["failures"] == 0
    assert report[("mart_month_revenue", "mart_consistency", None)]["failures"] == 0
    flags = con.sql(f"SELECT count(*) FROM ({FACT_TRIPS_SQL}) WHERE vendor_id IS NULL"
                    ).fetchall()[0][0]
    assert report[("fact_trips", "not_null", "vendor_id")]["failures"] == flags


def test_partition_stats_rows_and_bytes(spark, small_root):
    stats = lake.partition_stats_job(spark, small_root).collect()
    expected = dict(duck(small_root).sql(
        "SELECT 'year=' || year || '/month=' || month || '/service_type=' || service_type, "
        f"count(*) FROM ({lake.BUILD_CLEAN_LAKE_SQL}) GROUP BY 1").fetchall())
    assert {r["partition_id"]: r["total_rows"] for r in stats} == expected
    assert all(r["total_bytes"] > 0 and r["table_name"] == "clean_trips" for r in stats)
    rows = [r["total_rows"] for r in stats]
    assert rows == sorted(rows, reverse=True)
