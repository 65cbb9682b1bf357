"""Reports from stored partial results: exact sums and counts that can be added up.

A partial row holds the trips of one pickup month, service and pickup zone.  Both report marts
follow from these few rows, so that a change to one month needs only that month's trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.measures import mean_of, month_start
from tripyard.operators.aggregates import _attach_zone

MEASURES = ["passenger_count", "trip_distance", "trip_duration", "fare_amount", "tip_amount", "total_amount"]


def trip_partials(fact: DataFrame) -> DataFrame:
    """Trips, and the sum and number of values of each measure, per pickup month, service and zone."""
    sums = [F.sum(F.col(m).cast("decimal(38,9)")).alias(f"{m}_sum") for m in MEASURES]
    counts = [F.count(m).alias(f"{m}_count") for m in MEASURES]
    return fact.groupBy(month_start("pickup_datetime").alias("pickup_month"), "service_type", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"), *sums, *counts)


def _total(measure: str) -> Column:
    return F.round(F.sum(f"{measure}_sum"), 2).cast("double")


def _mean(measure: str) -> Column:
    return mean_of(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def month_revenue(partials: DataFrame) -> DataFrame:
    """The monthly revenue mart."""
    return partials.where(F.col("pickup_month").isNotNull()).groupBy(
        F.year("pickup_month").alias("year"), F.month("pickup_month").alias("month"), "service_type").agg(
        F.sum("trips").alias("total_trips"), F.sum("passenger_count_sum").cast("bigint").alias("total_passengers"),
        _mean("trip_distance").alias("avg_distance_miles"), _total("trip_distance").alias("total_distance_miles"),
        _mean("trip_duration").alias("avg_duration_minutes"), _total("fare_amount").alias("total_fare"),
        _total("tip_amount").alias("total_tips"), _total("total_amount").alias("total_revenue"),
        _mean("fare_amount").alias("avg_fare"), _mean("total_amount").alias("avg_total"))


def zones_stats(partials: DataFrame, zones: DataFrame) -> DataFrame:
    """The pickup zone mart."""
    by_zone = partials.groupBy("service_type", "pickup_location_id").agg(
        F.sum("trips").alias("total_pickups"), _mean("trip_distance").alias("avg_distance_miles"),
        _mean("trip_duration").alias("avg_duration_minutes"), _mean("fare_amount").alias("avg_fare"),
        _total("total_amount").alias("total_revenue"))
    return _attach_zone(by_zone, zones, "pickup_location_id", "pickup_")
