"""Staging: rename, type and filter raw trips (strict warehouse and basic lake profiles)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.measures import duration_minutes
from tripyard.schemas import MONEY, dropoff_column, pickup_column

MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount",
]


def pickup_year_range(col: str, start_year: int, end_year: int):
    """``year(col)`` between the years, written as a timestamp range so that the
    predicate reaches the Parquet scan as a pushed filter."""
    lo = dt.datetime(start_year, 1, 1)
    hi = dt.datetime(end_year + 1, 1, 1)
    return (F.col(col) >= F.lit(lo).cast("timestamp_ntz")) & (
        F.col(col) < F.lit(hi).cast("timestamp_ntz")
    )


def filter_valid_strict(df: DataFrame, start_year: int = 2019, end_year: int = 2020,
                        pickup: str = "pickup_datetime",
                        dropoff: str = "dropoff_datetime",
                        pickup_location: str = "pickup_location_id",
                        dropoff_location: str = "dropoff_location_id") -> DataFrame:
    """Strict validity rules of the warehouse.

    Keeps distance > 0, fare >= 0, total >= 0, passengers > 0, both locations present,
    1 to 1440 whole minutes, and pickup year in range.  A null tested value fails,
    because a comparison with null is not true.
    """
    minutes = duration_minutes(pickup, dropoff)
    return df.where(
        (F.col("trip_distance") > 0)
        & (F.col("fare_amount") >= 0)
        & (F.col("total_amount") >= 0)
        & (F.col("passenger_count") > 0)
        & F.col(pickup_location).isNotNull()
        & F.col(dropoff_location).isNotNull()
        & minutes.between(1, 1440)
        & pickup_year_range(pickup, start_year, end_year)
    )


def stage_trips(raw: DataFrame, service: str, start_year: int = 2019,
                end_year: int = 2020) -> DataFrame:
    """Strict staging shape of one service.

    The filter is applied to the raw columns first, so every rule on a raw column
    (distance, amounts, passengers, zones, pickup range) is pushed into the scan, and
    only then are the columns renamed and cast.  Yellow gets 17 columns, green 19
    (with ``trip_type`` and ``ehail_fee``).
    """
    pickup, dropoff = pickup_column(service), dropoff_column(service)
    kept = filter_valid_strict(
        raw, start_year, end_year, pickup=pickup, dropoff=dropoff,
        pickup_location="PULocationID", dropoff_location="DOLocationID",
    )
    cols = [
        F.col("VendorID").cast("bigint").alias("vendor_id"),
        F.col("RatecodeID").cast("bigint").alias("rate_code_id"),
        F.col("PULocationID").cast("bigint").alias("pickup_location_id"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_location_id"),
        F.col(pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        F.col("trip_distance").cast(MONEY).alias("trip_distance"),
    ]
    if service == "green":
        cols.append(F.col("trip_type").cast("bigint").alias("trip_type"))
    cols += [F.col(c).cast(MONEY).alias(c) for c in MONEY_COLUMNS[:5]]
    if service == "green":
        cols.append(F.col("ehail_fee").cast(MONEY).alias("ehail_fee"))
    cols += [F.col(c).cast(MONEY).alias(c) for c in MONEY_COLUMNS[5:]]
    cols.append(F.col("payment_type").cast("bigint").alias("payment_type"))
    return kept.select(*cols)


def stage_yellow(raw: DataFrame, start_year: int = 2019, end_year: int = 2020) -> DataFrame:
    return stage_trips(raw, "yellow", start_year, end_year)


def stage_green(raw: DataFrame, start_year: int = 2019, end_year: int = 2020) -> DataFrame:
    return stage_trips(raw, "green", start_year, end_year)


def standardize_trips(raw: DataFrame, service: str) -> DataFrame:
    """Basic lake profile: 11 shared columns plus service, pickup year and month.

    ``ratecode_id``, ``passenger_count`` and ``payment_type`` become int.  An unknown
    service name raises ``ValueError``.
    """
    pickup, dropoff = pickup_column(service), dropoff_column(service)
    return raw.select(
        F.col("VendorID").cast("bigint").alias("vendor_id"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("RatecodeID").cast("int").alias("ratecode_id"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("PULocationID").cast("bigint").alias("PULocationID"),
        F.col("DOLocationID").cast("bigint").alias("DOLocationID"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("payment_type").cast("int").alias("payment_type"),
        F.lit(service).alias("service_type"),
        F.year(pickup).alias("year"),
        F.month(pickup).alias("month"),
    )


def filter_valid_basic(df: DataFrame, year: int = 2020) -> DataFrame:
    """Basic cleaning: the given pickup year, distance > 0, fare >= 0, passengers > 0,
    dropoff not before pickup.  No rule on total, zones or maximum duration."""
    return df.where(
        pickup_year_range("pickup_datetime", year, year)
        & (F.col("trip_distance") > 0)
        & (F.col("fare_amount") >= 0)
        & (F.col("passenger_count") > 0)
        & (F.col("dropoff_datetime") >= F.col("pickup_datetime"))
    )
