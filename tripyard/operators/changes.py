"""Changes to the trip fact: what a delivery or its withdrawal does to single trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.keys import surrogate_key
from tripyard.functions.measures import month_start
from tripyard.operators import models
from tripyard.schemas import FACT_COLUMNS, TRIP_KEY, UNION_COLUMNS


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips whose fact row is in one of two versions only or differs between them.

    Columns: trip_id, pickup_month, and the whole rows ``before`` and ``after``; one of them is null
    for a trip that was added or removed.
    """
    def rows(fact: DataFrame, name: str) -> DataFrame:
        return fact.select("trip_id", F.struct(*FACT_COLUMNS).alias(name))

    both = rows(before, "before").join(rows(after, "after"), "trip_id", "full")
    month = month_start(F.coalesce("after.pickup_datetime", "before.pickup_datetime"))
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).withColumn("pickup_month", month)


def _same_trips(fact: DataFrame, ids: DataFrame, months: list) -> DataFrame:
    """Rows of the fact, read from some of its months, for the trips in ``ids``."""
    return fact.where(F.col("pickup_month").isin(months)).join(ids, "trip_id", "left_semi")


def trip_ids(trips: DataFrame) -> DataFrame:
    return trips.select(surrogate_key(trips, TRIP_KEY).alias("trip_id")).distinct()


def pickup_months(trips: DataFrame) -> list:
    """First days of the months that trips fall into: one date per calendar month."""
    return [r[0] for r in trips.select(month_start("pickup_datetime")).distinct().collect() if r[0]]


def by_delivery(fact: DataFrame, delivered: DataFrame) -> DataFrame:
    """:func:`differences` that newly delivered trips (union shape) make to the stored ``fact``."""
    before = _same_trips(fact, trip_ids(delivered), pickup_months(delivered))
    known = before.withColumn("payment_type", F.col("payment_type_id")).select(*UNION_COLUMNS)
    return differences(before, models.fact_trips(known.unionByName(delivered.select(*UNION_COLUMNS))))


def by_withdrawal(fact: DataFrame, withdrawn: DataFrame, remaining: DataFrame) -> DataFrame:
    """:func:`differences` that taking back ``withdrawn`` trips makes, when ``remaining`` are the trips
    of all other deliveries (both union shape).

    Only trips that the withdrawn rows name are sought among the others, in the same months.
    """
    ids, months = trip_ids(withdrawn), pickup_months(withdrawn)
    if not months:
        return differences(fact.limit(0), fact.limit(0))
    first, last = F.lit(min(months)), F.add_months(F.lit(max(months)), 1)
    others = remaining.where((F.col("pickup_datetime") >= first) & (F.col("pickup_datetime") < last))
    others = others.withColumn("trip_id", surrogate_key(others, TRIP_KEY)).join(ids, "trip_id", "left_semi")
    return differences(_same_trips(fact, ids, months), models.fact_trips(others.select(*UNION_COLUMNS)))
