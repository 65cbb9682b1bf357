"""Reports that show faulty deliveries and busy zones: drifting months, incomplete days, trips delivered
twice with shifted clocks, and trips under way at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.drift import drift_report, file_sketches
from tripyard.operators.fares import expected_fare, fit_fares, with_prices
from tripyard.operators.time_joins import near_in_time, under_way_by_hour
from tripyard.plans.warehouse import DIM_ZONES_SQL, FACT_TRIPS_SQL, Warehouse, write_fact_table
from tripyard.schemas import TRIP_KEY
from tripyard.session import fresh_dir, path_exists, use_utc
from tripyard.sources.tables import TripTables

SERVICES = {"yellow": "tpep", "green": "lpep"}
MEASURES = ["fare_amount", "trip_distance"]


def add_sketches(rows: DataFrame, path: str) -> DataFrame:
    """Sum up the files of ``rows`` that the sketch table at ``path`` lacks; returns the whole table."""
    spark = rows.sparkSession
    known = spark.read.parquet(path).select("source_file").distinct() if path_exists(spark, path) else None
    new = rows if known is None else rows.join(F.broadcast(known), "source_file", "left_anti")
    file_sketches(new, MEASURES).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def month_drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Files whose fares or distances drift away from those of all earlier months."""
    use_utc(spark)
    parts = []
    for service in SERVICES:
        sketches = add_sketches(TripTables(spark, root).raw(service).select("source_file", *MEASURES), fresh_dir(spark, f"{service}_sketches"))
        parts.append(drift_report(sketches).select(F.lit(service).alias("service_type"), "*"))
    return parts[0].unionByName(parts[1])


def incomplete_days(days: DataFrame, first: dt.date, last: dt.date, weeks: int = 8, factor: float = 5) -> DataFrame:
    """Days with far fewer trips than the same weekday has in the ``weeks`` before and after.

    ``days`` counts ``trips`` by service_type and pickup_date; every day from ``first`` to ``last`` gets a
    row for each service.  ``usual_trips`` is the median of the neighbouring weeks without the day
    itself, ``usual_deviation`` the median distance from it; a day more than ``factor`` times that
    below the median is incomplete.  All tables here have one row per day and week.
    """
    spark = days.sparkSession
    calendar = spark.sql(f"SELECT explode(sequence(DATE'{first}', DATE'{last}')) AS pickup_date").crossJoin(
        spark.createDataFrame([(s,) for s in SERVICES], "service_type string"))
    full = calendar.join(days, ["service_type", "pickup_date"], "left").select(
        "service_type", "pickup_date", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))
    weeks_away = F.explode(F.array(*[F.lit(7 * w) for w in range(-weeks, weeks + 1) if w]))
    others = full.select("service_type", "pickup_date", F.col("trips").alias("other"), weeks_away.alias("away")).select(
        "service_type", F.date_add("pickup_date", F.col("away")).alias("pickup_date"), "other")
    usual = others.groupBy("service_type", "pickup_date").agg(F.median("other").alias("usual_trips"))
    spread = others.join(usual, ["service_type", "pickup_date"]).groupBy("service_type", "pickup_date", "usual_trips").agg(
        F.median(F.abs(F.col("other") - F.col("usual_trips"))).alias("usual_deviation"))
    low = F.col("trips") < F.col("usual_trips") - factor * F.col("usual_deviation")
    return full.join(spread, ["service_type", "pickup_date"], "left").select(
        "service_type", "pickup_date", "trips", "usual_trips", "usual_deviation",
        F.when(low, "incomplete").otherwise("complete").alias("status"))


def incomplete_days_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Single days of 2019 and 2020 that were loaded incompletely."""
    days = Warehouse(spark, root).fact_trips().groupBy("service_type", F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"))
    return incomplete_days(days, dt.date(2019, 1, 1), dt.date(2020, 12, 31))


def shifted_redeliveries(raw: DataFrame, service: str, within: int = 60) -> DataFrame:
    """Pairs of deliveries of one trip in two files, with clock times up to ``within`` seconds apart."""
    p = SERVICES[service]
    trip = {"VendorID": "vendor_id", "PULocationID": "pickup_location_id", "DOLocationID": "dropoff_location_id",
            "trip_distance": "trip_distance"}
    times = {f"{p}_pickup_datetime": "pickup_datetime", f"{p}_dropoff_datetime": "dropoff_datetime"}
    rows = raw.select("source_file", *[F.col(c).alias(n) for c, n in (trip | times).items()]).distinct()
    rows = rows.dropna(subset=["source_file", *[n for n in (trip | times).values() if n != "vendor_id"]])
    pairs = near_in_time(rows, rows, list(trip.values()), list(times.values()), within)
    pairs = pairs.where(F.col("left.source_file") < F.col("right.source_file"))
    return pairs.select(
        F.lit(service).alias("service_type"), *[F.col(f"left.{c}") for c in trip.values()],
        *[F.col(f"{side}.{c}").alias(f"{name}_{c.replace('source_', '')}") for side, name in (("left", "first"), ("right", "later"))
          for c in ("source_file", *times.values())])


def shifted_redelivery_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips delivered again in another file with clock times shifted by up to a minute."""
    use_utc(spark)
    yellow, green = (shifted_redeliveries(TripTables(spark, root).raw(s), s) for s in SERVICES)
    return yellow.unionByName(green)


def zone_trips_under_way_job(spark: SparkSession, root: str) -> DataFrame:
    """How many trips from each zone are under way at once, hour by hour."""
    w = Warehouse(spark, root)
    zones = w.dim_zones().select(F.col("location_id").alias("pickup_location_id"), F.col("zone").alias("pickup_zone"))
    return under_way_by_hour(w.fact_trips(), "pickup_location_id", "pickup_datetime", "dropoff_datetime").join(
        zones, "pickup_location_id", "left").select(
        "pickup_location_id", "hour_start", "pickup_zone", "peak_trips", "peak_at", "average_trips")


def expected_fares_job(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Fares charged in ``year`` beside those that the year before leads one to expect."""
    fact = write_fact_table(spark, Warehouse(spark, root).fact_trips())  # read several times
    prices = fit_fares(fact.where(F.year("pickup_datetime") == year - 1))
    trips = with_prices(fact.where(F.year("pickup_datetime") == year), prices)
    return trips.select(*TRIP_KEY, "fare_amount", expected_fare().alias("expected_fare"))


# DuckDB SQL stating what these reports return.
INCOMPLETE_DAYS_REPORT_SQL = f"""
WITH t AS (SELECT service_type, CAST(pickup_datetime AS DATE) AS d, count(*) AS n FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2),
days AS (SELECT s.service_type, CAST(r.d AS DATE) AS d, coalesce(t.n, 0) AS n
         FROM (VALUES ('yellow'), ('green')) s(service_type)
         CROSS JOIN range(TIMESTAMP '2019-01-01', TIMESTAMP '2021-01-01', INTERVAL 1 DAY) r(d)
         LEFT JOIN t ON t.service_type = s.service_type AND t.d = CAST(r.d AS DATE)),
near AS (SELECT a.service_type, a.d, a.n, b.n AS other FROM days a JOIN days b ON a.service_type = b.service_type
         AND a.d <> b.d AND abs(a.d - b.d) <= 56 AND abs(a.d - b.d) % 7 = 0),
usual AS (SELECT service_type, d, any_value(n) AS n, median(other) AS m, list(other) AS others FROM near GROUP BY 1, 2),
spread AS (SELECT *, (SELECT median(abs(x - m)) FROM unnest(others) u(x)) AS s FROM usual)
SELECT service_type, d AS pickup_date, n AS trips, m AS usual_trips, s AS usual_deviation,
       CASE WHEN n < m - 5 * s THEN 'incomplete' ELSE 'complete' END AS status FROM spread
"""


def _shifted_sql(service: str) -> str:
    p = SERVICES[service]
    near = " AND ".join(f"abs(epoch_us(a.{p}_{e}_datetime) - epoch_us(b.{p}_{e}_datetime)) <= 60000000" for e in ("pickup", "dropoff"))
    return f"""
SELECT '{service}' AS service_type, a.VendorID AS vendor_id, a.PULocationID AS pickup_location_id,
       a.DOLocationID AS dropoff_location_id, a.trip_distance, a.source_file AS first_file,
       a.{p}_pickup_datetime AS first_pickup_datetime, a.{p}_dropoff_datetime AS first_dropoff_datetime,
       b.source_file AS later_file, b.{p}_pickup_datetime AS later_pickup_datetime,
       b.{p}_dropoff_datetime AS later_dropoff_datetime
FROM {service}_distinct a JOIN {service}_distinct b ON a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID
 AND a.trip_distance = b.trip_distance AND a.VendorID IS NOT DISTINCT FROM b.VendorID
 AND a.source_file < b.source_file AND {near}"""


SHIFTED_REDELIVERY_REPORT_SQL = "WITH " + ", ".join(
    f"{s}_distinct AS (SELECT DISTINCT VendorID, {p}_pickup_datetime, {p}_dropoff_datetime, PULocationID, DOLocationID, "
    f"trip_distance, source_file FROM {s}_trips)" for s, p in SERVICES.items()) + " UNION ALL ".join(map(_shifted_sql, SERVICES))

# A trip counts at each moment at which one starts or an hour begins.
ZONE_TRIPS_UNDER_WAY_SQL = f"""
WITH f AS (SELECT pickup_location_id AS z, pickup_datetime AS a, dropoff_datetime AS b FROM ({FACT_TRIPS_SQL})),
s AS (SELECT z, h, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b
      FROM (SELECT z, a, b, unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS h FROM f) WHERE h < b),
m AS (SELECT x.z, x.h, x.a AS t, count(*) AS n FROM (SELECT DISTINCT z, h, a FROM s) x
      JOIN s y ON x.z = y.z AND x.h = y.h AND y.a <= x.a AND x.a < y.b GROUP BY 1, 2, 3),
p AS (SELECT z, h, max(n) AS n, arg_min(t, (-n, t)) AS t FROM m GROUP BY 1, 2),
v AS (SELECT z, h, sum(epoch_us(b) - epoch_us(a)) / 3600000000.0 AS v FROM s GROUP BY 1, 2)
SELECT p.z AS pickup_location_id, p.h AS hour_start, d.zone AS pickup_zone, p.n AS peak_trips, p.t AS peak_at, v.v AS average_trips
FROM p JOIN v ON p.z = v.z AND p.h = v.h LEFT JOIN ({DIM_ZONES_SQL}) d ON p.z = d.location_id
"""
