"""What a trip should cost, by its length, duration and rate.

Meters add up a base fare, a price per mile and one per minute.  These are fitted for each service
and rate code from past trips; flat and negotiated fares follow the same form.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Miles that a trip can cover in a minute; longer distances are faults of the meter.
FASTEST = 1.5
#: Trips that a rate code needs for prices of its own.
ENOUGH = 50
PRICES = ["base", "per_mile", "per_minute"]


def _inputs() -> list[Column]:
    minutes = F.coalesce(F.col("trip_duration"), F.lit(0)).cast("double")
    miles = F.least(F.coalesce(F.col("trip_distance").cast("double"), F.lit(0.0)), minutes * FASTEST)
    return [F.lit(1.0), miles, minutes]


def fit_fares(trips: DataFrame, rounds: int = 3) -> DataFrame:
    """Prices by service_type and rate_code_id, from trips with plausible distances.

    Least squares, repeated without the trips furthest off, so that wrong charges do not count.
    A null rate holds the prices of all trips of the service, a null service those of all trips.
    Spark adds up ten numbers for each rate; only these reach the driver.
    """
    x, fare = _inputs(), F.col("fare_amount").cast("double")
    usable = trips.where(F.col("fare_amount").isNotNull() & (F.col("trip_distance").cast("double") <= F.col("trip_duration") * FASTEST))
    # Each trip counts for its rate, its service and all services.
    rates = F.inline(F.array(*[F.struct(s.alias("service"), r.cast("long").alias("rate")) for s, r in (
        (F.col("service_type"), F.col("rate_code_id")), (F.col("service_type"), F.lit(None)), (F.lit(None).cast("string"), F.lit(None)))]))
    spark, fitted = trips.sparkSession, None
    for _ in range(rounds):
        kept = usable
        if fitted is not None:
            off = F.abs(fare - expected_fare())
            priced = with_prices(usable, fitted).withColumn("_off", off)
            limits = priced.groupBy("service_type", "rate_code_id").agg(F.percentile_approx("_off", 0.8).alias("_limit"))
            same = [F.col(f"t.{c}").eqNullSafe(F.col(f"l.{c}")) for c in ("service_type", "rate_code_id")]
            kept = priced.alias("t").join(F.broadcast(limits.alias("l")), same).where("_off <= _limit").select("t.*")
        sums = kept.select("*", rates).groupBy("service", "rate").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(a * b).alias(f"x{i}{j}") for i, a in enumerate(x) for j, b in enumerate(x)],
            *[F.sum(a * fare).alias(f"y{i}") for i, a in enumerate(x)]).where(
            (F.col("n") >= ENOUGH) | F.col("rate").isNull()).collect()
        prices = {}
        for r in sums:
            solution = np.linalg.pinv(np.array([[r[f"x{i}{j}"] for j in range(3)] for i in range(3)])) @ [r[f"y{i}"] for i in range(3)]
            prices[r["service"], r["rate"]] = [float(p) for p in solution]
        fitted = spark.createDataFrame([(*k, *v) for k, v in prices.items()],
                                       "service string, rate long, base double, per_mile double, per_minute double")
    return fitted


def with_prices(trips: DataFrame, prices: DataFrame) -> DataFrame:
    """Trips with the prices of their rate, else of their service, else of all trips."""
    def part(where: str, *keys: str) -> DataFrame:
        return prices.where(where).select(*keys, F.struct(*PRICES).alias("_" + "_".join(["by", *keys])))

    # At most one row per service and rate code in use.
    out = trips.join(F.broadcast(part("rate IS NOT NULL", "service", "rate")),
                     (F.col("service_type") == F.col("service")) & (F.col("rate_code_id") == F.col("rate")), "left").drop("service", "rate")
    out = out.join(F.broadcast(part("service IS NOT NULL AND rate IS NULL", "service")), F.col("service_type") == F.col("service"), "left")
    out = out.drop("service").join(F.broadcast(part("service IS NULL AND rate IS NULL")), F.lit(True), "left")
    best = F.coalesce("_by_service_rate", "_by_service", "_by")
    return out.select(*trips.columns, *[best[p].alias(f"_{p}") for p in PRICES])


def expected_fare() -> Column:
    """The fare by the prices from :func:`with_prices`; zero without any, and never negative."""
    total = sum((a * F.col(f"_{p}") for a, p in zip(_inputs(), PRICES)), F.lit(0.0))
    return F.greatest(F.lit(0.0), F.round(F.coalesce(total, F.lit(0.0)), 2))
