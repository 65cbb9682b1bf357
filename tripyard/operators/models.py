"""Dimensional models: the trip fact and the four dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.codes import (
    RATE_CODES,
    store_and_fwd_description,
    trip_type_description,
    vendor_name,
)
from tripyard.functions.keys import surrogate_key
from tripyard.functions.measures import duration_minutes
from tripyard.operators.dedup import deduplicate
from tripyard.schemas import FACT_COLUMNS, TRIP_KEY

# Which union row represents a trip key: the key itself ties every row (pickup is part
# of the key), so the order continues over the measures and then every other column,
# making the kept row independent of input order.
FACT_TIE_BREAK = [
    "service_type", "total_amount", "fare_amount", "trip_distance", "passenger_count",
    "tip_amount", "rate_code_id", "store_and_fwd_flag", "trip_type", "extra", "mta_tax",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "payment_type",
]


#: Fact columns that follow from the others.
DERIVED_COLUMNS = ["trip_id", "trip_duration", "trip_type_description", "store_and_fwd_description"]


def with_derived(trips: DataFrame) -> DataFrame:
    """Fact rows without their ``DERIVED_COLUMNS``, completed; other columns follow at the end.

    Tables of the fact are dealt out and sorted without these columns, which would be a third of
    what is moved.
    """
    others = [c for c in trips.columns if c not in FACT_COLUMNS]
    return (
        trips.withColumn("trip_id", surrogate_key(trips, TRIP_KEY))
        .withColumn("trip_duration", duration_minutes("pickup_datetime", "dropoff_datetime"))
        .withColumn("trip_type_description", trip_type_description("trip_type"))
        .withColumn("store_and_fwd_description",
                    store_and_fwd_description("store_and_fwd_flag"))
        .select(*FACT_COLUMNS, *others)
    )


def fact_trips(trips_union: DataFrame) -> DataFrame:
    """One row per trip key over both services, with the surrogate ``trip_id``, whole
    minute ``trip_duration`` and the code descriptions (24 columns)."""
    kept = deduplicate(trips_union, TRIP_KEY, FACT_TIE_BREAK)
    return with_derived(kept.withColumn("payment_type_id", F.col("payment_type"))).select(*FACT_COLUMNS)


def dim_vendor(trips_union: DataFrame) -> DataFrame:
    """Distinct vendor ids seen in the union (before deduplication) with their names."""
    return (
        trips_union.select("vendor_id").distinct()
        .withColumn("vendor_name", vendor_name("vendor_id"))
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone lookup keyed by ``location_id``; literal 'NA' and 'N/A' stay text."""
    return zones.select(
        F.col("locationid").cast("bigint").alias("location_id"),
        F.col("borough").cast("string").alias("borough"),
        F.col("zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def dim_payment_type(payment_types: DataFrame) -> DataFrame:
    return payment_types.select(
        F.col("payment_type").cast("bigint").alias("payment_type_id"),
        F.col("description").cast("string").alias("payment_type_description"),
    )


def dim_rate_code(spark: SparkSession) -> DataFrame:
    """The seven fixed rate codes with description and group."""
    return spark.createDataFrame(
        RATE_CODES,
        "rate_code_id bigint, rate_code_description string, rate_code_group string",
    )
