"""Report aggregates over the fact, the clean lake and product records.

All are plain grouped aggregates, which Spark runs as a partial (map-side) aggregate,
one shuffle of the partial rows and a final aggregate, so a hot group (a busy zone or a
big brand) costs one partial row per task, not one task's worth of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.measures import elapsed_seconds, exact_mean, exact_sum

ZONE_ATTRIBUTES = ["borough", "zone", "service_zone"]


def _pickup_month_keys(ts: str = "pickup_datetime") -> list[Column]:
    return [F.year(ts).alias("year"), F.month(ts).alias("month")]


def mart_month_revenue(fact: DataFrame) -> DataFrame:
    """Trips, passengers, distance, duration, fares, tips and revenue per pickup year,
    month and service, exact sums and means rounded half away from zero to 2 places."""
    return (
        fact.where(F.col("pickup_datetime").isNotNull())
        .groupBy(*_pickup_month_keys(), "service_type")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("passenger_count").cast("bigint").alias("total_passengers"),
            exact_mean("trip_distance").alias("avg_distance_miles"),
            exact_sum("trip_distance").alias("total_distance_miles"),
            exact_mean("trip_duration").alias("avg_duration_minutes"),
            exact_sum("fare_amount").alias("total_fare"),
            exact_sum("tip_amount").alias("total_tips"),
            exact_sum("total_amount").alias("total_revenue"),
            exact_mean("fare_amount").alias("avg_fare"),
            exact_mean("total_amount").alias("avg_total"),
        )
    )


def _attach_zone(agg: DataFrame, zones_dim: DataFrame, key: str, prefix: str) -> DataFrame:
    """Left join zone attributes to an already aggregated frame (one row per zone id).

    Both sides are small here; Spark broadcasts the one its size estimate (or, under
    adaptive execution, the measured shuffle output) puts under the broadcast threshold.
    """
    side = zones_dim.select(
        F.col("location_id").alias("_zone_id"),
        *[F.col(a).alias(f"{prefix}{a}") for a in ZONE_ATTRIBUTES],
    )
    return agg.join(side, agg[key] == side["_zone_id"], "left").drop("_zone_id")


def mart_zones_stats(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Pickups, average distance, duration and fare, and revenue per service and pickup
    zone id, with the zone's attributes.

    The fact is aggregated by zone id first and only the small aggregate is joined to
    the zone dimension: the result is the same as joining every fact row, since the
    grouping includes the join key, and the join input shrinks to a few hundred rows.
    """
    agg = fact.groupBy("service_type", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("total_pickups"),
        exact_mean("trip_distance").alias("avg_distance_miles"),
        exact_mean("trip_duration").alias("avg_duration_minutes"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_sum("total_amount").alias("total_revenue"),
    )
    return _attach_zone(agg, zones_dim, "pickup_location_id", "pickup_").select(
        "service_type", "pickup_location_id", "pickup_borough", "pickup_zone",
        "pickup_service_zone", "total_pickups", "avg_distance_miles",
        "avg_duration_minutes", "avg_fare", "total_revenue",
    )


def dropoff_zone_stats(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Dropoffs, average fare and revenue per service and dropoff zone id."""
    agg = fact.groupBy("service_type", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("total_dropoffs"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_sum("total_amount").alias("total_revenue"),
    )
    return _attach_zone(agg, zones_dim, "dropoff_location_id", "dropoff_").select(
        "service_type", "dropoff_location_id", "dropoff_borough", "dropoff_zone",
        "dropoff_service_zone", "total_dropoffs", "avg_fare", "total_revenue",
    )


def borough_month_revenue(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Trips and revenue per pickup year, month, service and pickup borough.

    Aggregates by zone id first (exact decimal sums), attaches the borough to the small
    aggregate, then adds up the zones of each borough; unmatched zones form the null
    borough group.
    """
    by_zone = fact.groupBy(*_pickup_month_keys(), "service_type", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").cast("decimal(38,9)")).alias("revenue"),
    )
    with_borough = _attach_zone(by_zone, zones_dim, "pickup_location_id", "pickup_")
    return with_borough.groupBy("year", "month", "service_type", "pickup_borough").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.round(F.sum("revenue"), 2).cast("double").alias("revenue"),
    )


def trips_with_zones(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Each fact trip with pickup and dropoff zone attributes.

    The zone lookup is a few kilobytes on disk, so Spark's planner broadcasts it (its
    size estimate is under ``spark.sql.autoBroadcastJoinThreshold``) and the fact is
    never shuffled for these joins; a lookup above the threshold would be joined by a
    shuffle instead.
    """
    base = fact.select("trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime",
                       "pickup_location_id", "dropoff_location_id")
    side = zones_dim
    for role in ("pickup", "dropoff"):
        z = side.select(
            F.col("location_id").alias(f"_{role}_id"),
            *[F.col(a).alias(f"{role}_{a}") for a in ZONE_ATTRIBUTES],
        )
        base = base.join(z, base[f"{role}_location_id"] == z[f"_{role}_id"], "left").drop(
            f"_{role}_id"
        )
    return base


def zone_pair_travel_times(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Whole minutes that half (``typical_minutes``) and nine tenths (``slow_minutes``) of the
    trips from one zone to another do not exceed, per hour of pickup.

    Trips are first counted per duration, of which a group has at most 1440, so the exact
    percentiles of a busy pair come from few rows.
    """
    group = ["pickup_location_id", "dropoff_location_id", "pickup_hour"]
    counted = fact.select(
        "pickup_location_id", "dropoff_location_id", F.hour("pickup_datetime").alias("pickup_hour"),
        "trip_duration").groupBy(*group, "trip_duration").agg(F.count(F.lit(1)).alias("_n"))
    pair = Window.partitionBy(*group)
    placed = (counted.withColumn("_upto", F.sum("_n").over(pair.orderBy("trip_duration")))
              .withColumn("_all", F.sum("_n").over(pair)))
    minutes = F.col("trip_duration")
    times = placed.groupBy(*group).agg(
        F.sum("_n").alias("trips"),
        F.min(F.when(2 * F.col("_upto") >= F.col("_all"), minutes)).alias("typical_minutes"),
        F.min(F.when(10 * F.col("_upto") >= 9 * F.col("_all"), minutes)).alias("slow_minutes"))
    for role in ("pickup", "dropoff"):
        times = _attach_zone(times, zones_dim, f"{role}_location_id", f"{role}_")
    return times.select("pickup_location_id", "pickup_zone", "dropoff_location_id", "dropoff_zone",
                        "pickup_hour", "trips", "typical_minutes", "slow_minutes")


def payment_mix_by_month(fact: DataFrame, payments_dim: DataFrame) -> DataFrame:
    """Trips and revenue per pickup year, month, service and payment type, with the
    payment label (null for codes the lookup lacks).  Aggregated by code first; the
    seven-row lookup is attached to the small aggregate."""
    agg = fact.groupBy(*_pickup_month_keys(), "service_type", "payment_type_id").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").alias("revenue"),
    )
    side = payments_dim.select(F.col("payment_type_id").alias("_pid"),
                               "payment_type_description")
    return agg.join(side, agg["payment_type_id"] == side["_pid"], "left").select(
        "year", "month", "service_type", "payment_type_id", "payment_type_description",
        "trips", "revenue")


def last_load(fact: DataFrame) -> DataFrame:
    """Latest pickup and trip count per service."""
    return fact.groupBy("service_type").agg(
        F.max("pickup_datetime").alias("last_trip_date"),
        F.count(F.lit(1)).alias("total_trips"),
    )


def trips_per_month(fact: DataFrame) -> DataFrame:
    """Trips per pickup year, month and service, sorted ascending."""
    return (
        fact.groupBy(*_pickup_month_keys(), "service_type")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("year", "month", "service_type")
    )


def trips_by_service(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("service_type").agg(F.count(F.lit(1)).alias("total_trips"))
        .orderBy(F.col("total_trips").desc(), "service_type")
    )


def avg_distance_by_service(clean: DataFrame) -> DataFrame:
    return clean.groupBy("service_type").agg(
        exact_mean("trip_distance").alias("avg_distance")
    )


def revenue_by_month(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(F.col("year").cast("int").alias("year"),
                      F.col("month").cast("int").alias("month"), "service_type")
        .agg(exact_sum("total_amount").alias("revenue"))
        .orderBy("year", "month", "service_type")
    )


def avg_duration_by_service(clean: DataFrame) -> DataFrame:
    """Mean of elapsed whole seconds divided by 60, unrounded."""
    secs = elapsed_seconds("pickup_datetime", "dropoff_datetime")
    return clean.groupBy("service_type").agg(
        (F.avg(secs) / F.lit(60.0)).alias("avg_trip_minutes")
    )


def preview(df: DataFrame, n: int, order_by: list[str] | None = None,
            nulls_first: bool = True) -> DataFrame:
    """The first ``n`` rows in a stated order (all columns when ``order_by`` is None).

    Planned as a top-k: each task keeps its best ``n`` rows before the final merge.
    """
    cols = order_by or df.columns
    order = [F.col(c).asc_nulls_first() if nulls_first else F.col(c).asc_nulls_last()
             for c in cols]
    return df.orderBy(*order).limit(n)


def date_range_filter(df: DataFrame, ts: str, start: dt.date, end: dt.date,
                      partition_col: str | None = None,
                      partition_grain: str = "day") -> DataFrame:
    """Rows whose date of ``ts`` lies in ``[start, end]``.

    The bound is written on the timestamp itself so it is pushed into the scan, and,
    when the table is partitioned by a date column (the pickup date, or the first day of
    the pickup month for ``partition_grain="month"``), repeated on that column so that
    only matching partitions are listed and read.
    """
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    out = df.where((F.col(ts) >= lo) & (F.col(ts) < hi))
    if partition_col is not None:
        if partition_grain == "month":
            first, last = start.replace(day=1), end.replace(day=1)
        elif partition_grain == "day":
            first, last = start, end
        else:
            raise ValueError(f"unknown grain {partition_grain!r}; expected 'day' or 'month'")
        out = out.where(F.col(partition_col).between(F.lit(first), F.lit(last)))
    return out


def distinct_in_range(df: DataFrame, col: str, ts: str, start: dt.date, end: dt.date,
                      partition_col: str | None = None) -> DataFrame:
    return date_range_filter(df, ts, start, end, partition_col).select(col).distinct()


def count_in_range(df: DataFrame, ts: str, start: dt.date, end: dt.date,
                   equals: dict | None = None, partition_col: str | None = None) -> DataFrame:
    out = date_range_filter(df, ts, start, end, partition_col)
    for name, value in (equals or {}).items():
        out = out.where(F.col(name) == F.lit(value))
    return out.agg(F.count(F.lit(1)).alias("trips"))
