"""Hand-made trips covering the edge cases of staging, dedup, durations and the marts.

All rows below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.operators import aggregates, models
from tripyard.operators.staging import filter_valid_basic, stage_trips, standardize_trips
from tripyard.operators.union import union_services

T = dt.datetime.fromisoformat

YELLOW_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, "
    "airport_fee double, source_file string"
)
GREEN_SCHEMA = (
    "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
    "passenger_count double, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type double, trip_type double, "
    "congestion_surcharge double, source_file string"
)


def yellow(vendor, pu_t, do_t, pu, do, pax, dist, fare, total, flag="N"):
    return (vendor, T(pu_t), T(do_t), pax, dist, 1.0, flag, pu, do, 1, fare, 0.0, 0.5, 0.0,
            0.0, 0.3, total, 2.5, None, "yellow_tripdata_2020-01.csv")


def green(vendor, pu_t, do_t, pu, do, pax, dist, fare, total):
    return (vendor, T(pu_t), T(do_t), "N", 1.0, pu, do, pax, dist, fare, 0.0, 0.5, 0.0, 0.0,
            None, 0.3, total, 1.0, 1.0, None, "green_tripdata_2020-01.csv")


@pytest.fixture(scope="module")
def raw(spark):
    y = spark.createDataFrame([
        yellow(1, "2020-01-01 10:00:00", "2020-01-01 10:10:00", 1, 23, 2.0, 1.5, 10.0, 12.8),
        yellow(1, "2020-01-01 10:00:00", "2020-01-01 10:10:00", 1, 23, 2.0, 1.5, 11.0, 13.8),
        yellow(1, "2020-01-01 10:00:00", "2020-01-01 10:10:00", 12, 3, 1.0, 2.0, 8.0, 8.8),
        yellow(2, "2020-01-02 10:00:30", "2020-01-02 10:01:29", 4, 4, 1.0, 0.1, 2.5, 3.3),
        yellow(2, "2020-01-03 10:00:00", "2020-01-04 10:00:59", 4, 2, 1.0, 9.0, 50.0, 50.8),
        yellow(2, "2020-01-05 10:00:00", "2020-01-06 10:01:00", 4, 2, 1.0, 9.0, 50.0, 50.8),
        yellow(1, "2020-01-09 08:00:00", "2020-01-09 08:20:00", 3, 2, 1.0, 0.0, 12.0, 12.8),
        yellow(1, "2020-01-10 08:00:00", "2020-01-10 08:20:00", 3, 2, 1.0, 3.0, -5.0, -5.8),
        yellow(1, "2018-12-31 08:00:00", "2018-12-31 08:20:00", 3, 2, 1.0, 3.0, 12.0, 12.8),
    ], YELLOW_SCHEMA)
    g = spark.createDataFrame([
        green(2, "2019-12-31 23:55:00", "2020-01-01 00:05:00", 266, 2, 1.0, 1.2, 0.0, 0.0),
        green(None, "2020-01-07 08:00:00", "2020-01-07 08:20:00", 3, 2, 1.0, 3.0, 12.0, 13.8),
        green(2, "2020-01-08 08:00:00", "2020-01-08 08:20:00", 3, 2, None, 3.0, 12.0, 12.8),
    ], GREEN_SCHEMA)
    return y, g


def test_strict_staging_keeps_expected_rows(raw):
    y, g = raw
    assert stage_trips(y, "yellow").count() == 4
    assert stage_trips(g, "green").count() == 2


def test_fact_and_month_mart(raw):
    y, g = raw
    union = union_services({"green": stage_trips(g, "green"), "yellow": stage_trips(y, "yellow")})
    fact = models.fact_trips(union)
    assert fact.count() == 5
    kept = fact.where((F.col("pickup_location_id") == 1)).collect()
    assert len(kept) == 1 and float(kept[0]["fare_amount"]) == 10.0
    mart = {(r["year"], r["month"], r["service_type"]): r
            for r in aggregates.mart_month_revenue(fact).collect()}
    assert mart[(2020, 1, "yellow")]["total_trips"] == 3
    assert mart[(2020, 1, "yellow")]["total_passengers"] == 4
    assert mart[(2020, 1, "yellow")]["avg_duration_minutes"] == 486.67
    assert mart[(2020, 1, "yellow")]["total_revenue"] == 72.4
    assert mart[(2019, 12, "green")]["avg_duration_minutes"] == 10.0
    assert mart[(2020, 1, "green")]["total_revenue"] == 13.8


def test_trip_id_is_stable_hex(raw):
    y, g = raw
    union = union_services({"green": stage_trips(g, "green"), "yellow": stage_trips(y, "yellow")})
    ids = [r["trip_id"] for r in models.fact_trips(union).collect()]
    assert all(len(i) == 32 and i == i.lower() for i in ids)
    assert len(set(ids)) == len(ids)


def test_basic_profile(raw):
    y, g = raw
    clean = filter_valid_basic(standardize_trips(y, "yellow"), 2020).unionByName(
        filter_valid_basic(standardize_trips(g, "green"), 2020))
    # Zero distance, refund, 2018 and the 2019 green pickup drop; the null-passenger
    # green row drops; short and long durations stay.
    assert clean.count() == 7


def test_unknown_service_raises(raw):
    y, _ = raw
    with pytest.raises(ValueError):
        standardize_trips(y, "blue")


def test_dedup_ignores_input_order(raw):
    y, g = raw
    union = union_services({"green": stage_trips(g, "green"), "yellow": stage_trips(y, "yellow")})
    a = sorted(map(tuple, models.fact_trips(union).collect()))
    b = sorted(map(tuple, models.fact_trips(union.orderBy(F.rand(7))).collect()))
    assert a == b
