"""Monitoring reports, price history and releases against SQL, exact values and a failed release."""

import bisect

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck, rows_equal
from tripyard.operators.time_joins import near_in_time, under_way_by_hour
from tripyard.plans import monitoring, products, releases
from tripyard.plans.warehouse import Warehouse


@pytest.mark.parametrize("job, sql", [
    (monitoring.incomplete_days_report_job, monitoring.INCOMPLETE_DAYS_REPORT_SQL),
    (monitoring.shifted_redelivery_report_job, monitoring.SHIFTED_REDELIVERY_REPORT_SQL),
    (monitoring.zone_trips_under_way_job, monitoring.ZONE_TRIPS_UNDER_WAY_SQL),
    (products.product_price_history_job, products.PRODUCT_PRICE_HISTORY_SQL),
    (releases.publish_warehouse_releases_job, releases.PUBLISH_WAREHOUSE_RELEASES_SQL)])
def test_jobs_match_sql(spark, odd_root, job, sql):
    got, expected = job(spark, odd_root), duck(odd_root).sql(sql)
    assert got.columns == expected.columns
    rows_equal(got.collect(), expected.fetchall())


def test_quantiles_are_within_one_percent(spark, odd_root):
    report = monitoring.month_drift_report_job(spark, odd_root).collect()
    assert len(report) == 96 and {r.drifted for r in report} == {True, False}
    for service in ("yellow", "green"):
        rows = duck(odd_root).sql(f"SELECT source_file, fare_amount, trip_distance FROM {service}_trips").fetchall()
        for r in (r for r in report if r.service_type == service):
            values = [(row[0], row[1 + (r.measure == "trip_distance")]) for row in rows]
            own = sorted(v for f, v in values if f == r.source_file and v is not None)
            before = sorted(v for f, v in values if f < r.source_file and v is not None)
            assert r.filled_values == len(own)
            for share, found, held in ((.5, r.typical, own), (.9, r.high, own), (.5, r.typical_before, before), (.9, r.high_before, before)):
                if not held:
                    assert found is None
                    continue
                assert bisect.bisect_left(held, found) <= (share + 0.01) * len(held)
                assert bisect.bisect_right(held, found) >= (share - 0.01) * len(held)


def test_sketches_of_known_files_are_kept(spark, small_root, tmp_path):
    raw = spark.read.parquet(f"{small_root}/green_trips.parquet").select("source_file", *monitoring.MEASURES)
    path = str(tmp_path / "sketches")
    monitoring.add_sketches(raw.where("source_file < 'green_tripdata_2019-03'"), path)
    table = monitoring.add_sketches(raw.withColumn("fare_amount", F.lit(1.0)), path)
    assert table.count() == 48
    known = table.where("source_file < 'green_tripdata_2019-03' AND measure = 'fare_amount'")
    assert known.where("kll_sketch_get_quantile_double(sketch, 0.9D) > 1").count() == 2


def test_near_times_meet_once_across_bins(spark):
    """Made-up rows around the edge of a bin, with a null key."""
    rows = spark.sql("""SELECT id, if(id % 2 = 0, null, 1) AS k, timestamp_ntz'2020-01-01 00:14:00' + make_dt_interval(0, 0, 0, id * 10) AS t
                        FROM range(12)""")
    pairs = near_in_time(rows, rows, ["k"], ["t"], 60).select("left.id", "right.id").collect()
    assert sorted(map(tuple, pairs)) == [(a, b) for a in range(12) for b in range(12) if abs(a - b) <= 6 and (a - b) % 2 == 0]


def test_trips_over_midnight(spark):
    """One made-up trip from 23:30 to 01:00 and another that starts when a third ends."""
    rows = spark.sql("""SELECT 1 AS zone, CAST(a AS timestamp_ntz) AS a, CAST(b AS timestamp_ntz) AS b FROM VALUES
        ('2020-01-01 23:30:00', '2020-01-02 01:00:00'), ('2020-01-02 00:10:00', '2020-01-02 00:20:00'),
        ('2020-01-02 00:20:00', '2020-01-02 00:20:30.5'), ('2020-01-02 05:00:00', '2020-01-02 05:00:00') AS t(a, b)""")
    found = under_way_by_hour(rows, "zone", "a", "b").orderBy("hour_start").collect()
    assert [(r.hour_start.hour, r.peak_trips, r.peak_at.minute) for r in found] == [(23, 1, 30), (0, 2, 10)]
    assert [r.average_trips for r in found] == pytest.approx([0.5, 1 + 630.5 / 3600])


def test_a_failed_release_leaves_the_earlier_one(spark, small_root, monkeypatch):
    w, store = Warehouse(spark, small_root), releases.Releases(spark, "failed_release_test")
    first = store.publish(w)
    trips = store.read("mart_zones_stats").agg(F.sum("total_pickups")).first()[0]
    monkeypatch.setattr(w, "mart_zones_stats", lambda fact: fact.select(F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception):
        store.publish(w)
    assert {store.read(name).select("release").distinct().first()[0] for name in releases.CLUSTERING} == {first}
    assert store.read("fact_trips").count() == trips
    with pytest.raises(ValueError):
        store.show(first + 1)
    monkeypatch.undo()
    assert store.publish(w) == first + 2 and store.numbers() == [first, first + 2]


def test_expected_fares_of_unseen_trips(spark, odd_root):
    """Far better than the usual fare of the service, and blind to what was charged."""
    found = monitoring.expected_fares_job(spark, odd_root).toPandas()
    fact = Warehouse(spark, odd_root).fact_trips().selectExpr("year(pickup_datetime) AS y", "service_type", "double(fare_amount) AS fare").toPandas()
    usual = fact[fact.y == 2019].groupby("service_type").fare.median()
    now = fact[fact.y == 2020]
    off = (found.expected_fare - found.fare_amount.astype(float)).abs().median()
    assert len(found) == len(now) and (found.expected_fare >= 0).all()
    assert off <= (now.fare - now.service_type.map(usual)).abs().median() / 5


def test_fares_without_trips_to_learn_from(spark):
    from tripyard.operators import fares

    trips = spark.sql("""SELECT * FROM VALUES ('green', 7L, 2.0D, 10L, 9.0D), (null, null, null, null, null), ('new', 1L, 9e9D, 5L, 1.0D)
                         AS t(service_type, rate_code_id, trip_distance, trip_duration, fare_amount)""")
    for past in (trips, trips.where("false")):
        priced = fares.with_prices(trips, fares.fit_fares(past)).select(fares.expected_fare().alias("fare")).collect()
        assert len(priced) == 3 and all(r.fare >= 0 for r in priced)


def test_trips_of_a_release_are_dealt_out_once(spark, small_root, monkeypatch):
    """By ranges of pickup time, in which they are deduplicated and stored."""
    moved, cluster = [], releases.cluster
    monkeypatch.setattr(releases, "cluster", lambda df, *args: moved.append(df.columns) or cluster(df, *args))
    w, store = Warehouse(spark, small_root), releases.Releases(spark, "dealt_once_test")
    store.publish(w)
    assert len(moved) == 2 and not any("trip_id" in columns for columns in moved)
    assert store.read("fact_trips").count() == w.fact_trips().count()
