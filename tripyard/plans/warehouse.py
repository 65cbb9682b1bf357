"""The trip warehouse: staging, union, fact, dimensions and report marts.

Lineage: raw yellow and green trips -> staging -> union -> fact and vendor dimension;
zone and payment lookups -> their dimensions; fact -> monthly mart; fact + zones ->
zone mart.  Every model is a lazy DataFrame, so a report over the fact is one plan in
which Catalyst keeps only the columns the report needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripyard.operators import aggregates as agg
from tripyard.operators import models
from tripyard.operators.layout import add_time_partition, publish_table
from tripyard.operators.staging import stage_green, stage_yellow
from tripyard.operators.union import union_services
from tripyard.schemas import FACT_COLUMNS
from tripyard.session import fresh_dir, use_utc
from tripyard.sources.tables import TripTables


class Warehouse:
    """The warehouse models over one folder of raw tables, built lazily.

    ``trips`` (raw rows by service) takes the place of the folder's trip tables.
    """

    def __init__(self, spark: SparkSession, root: str, start_year: int = 2019,
                 end_year: int = 2020, trips: dict[str, DataFrame] | None = None):
        use_utc(spark)
        self.spark, self.root = spark, root
        self.tables = TripTables(spark, root)
        self.trips = trips
        self.start_year = start_year
        self.end_year = end_year

    def stage_yellow(self) -> DataFrame:
        return stage_yellow(self.trips["yellow"] if self.trips else self.tables.yellow,
                            self.start_year, self.end_year)

    def stage_green(self) -> DataFrame:
        return stage_green(self.trips["green"] if self.trips else self.tables.green,
                           self.start_year, self.end_year)

    def trips_union(self) -> DataFrame:
        return union_services({"green": self.stage_green(), "yellow": self.stage_yellow()})

    def fact_trips(self) -> DataFrame:
        return models.fact_trips(self.trips_union())

    def dim_vendor(self) -> DataFrame:
        return models.dim_vendor(self.trips_union())

    def dim_zones(self) -> DataFrame:
        return models.dim_zones(self.tables.zones)

    def dim_payment_type(self) -> DataFrame:
        return models.dim_payment_type(self.tables.payment_types)

    def dim_rate_code(self) -> DataFrame:
        return models.dim_rate_code(self.spark)

    def mart_month_revenue(self, fact: DataFrame | None = None) -> DataFrame:
        return agg.mart_month_revenue(self.fact_trips() if fact is None else fact)

    def mart_zones_stats(self, fact: DataFrame | None = None) -> DataFrame:
        return agg.mart_zones_stats(self.fact_trips() if fact is None else fact,
                                    self.dim_zones())


def write_fact_table(spark: SparkSession, fact: DataFrame, name: str = "fact_trips",
                     cluster_by: list[str] | None = None,
                     observe: tuple[Observation, list[Column]] | None = None) -> DataFrame:
    """Publish the fact partitioned by pickup month (clustered inside each month)."""
    with_month, month_col = add_time_partition(fact, "pickup_datetime", "month",
                                               "pickup_month")
    return publish_table(spark, with_month.drop(*models.DERIVED_COLUMNS), name, fresh_dir(spark, name),
                         partition_by=[month_col],
                         cluster_by=cluster_by if cluster_by is not None
                         else ["service_type", "payment_type_id"], observe=observe,
                         finish=models.with_derived)


def stage_yellow_job(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stage_yellow()


def stage_green_job(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stage_green()


def trips_union_job(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).trips_union()


def fact_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact and publish it partitioned by pickup month and clustered by
    service and payment type; return the published table's 24 fact columns."""
    table = write_fact_table(spark, Warehouse(spark, root).fact_trips())
    return table.select(*FACT_COLUMNS)


def dim_vendor_job(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_vendor()


def dim_zones_job(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_zones()


def dim_payment_type_job(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).dim_payment_type()


ZONE_SEED_SCHEMA = "locationid bigint, borough string, zone string, service_zone string"
PAYMENT_SEED_SCHEMA = "payment_type bigint, description string"


def dim_zones_from_seed(spark: SparkSession, seed_path: str) -> DataFrame:
    """The zone dimension from its seed CSV, read under declared types."""
    from tripyard.sources.files import load_seed
    return models.dim_zones(load_seed(spark, seed_path, ZONE_SEED_SCHEMA))


def dim_payment_type_from_seed(spark: SparkSession, seed_path: str) -> DataFrame:
    """The payment type dimension from its seed CSV, read under declared types."""
    from tripyard.sources.files import load_seed
    return models.dim_payment_type(load_seed(spark, seed_path, PAYMENT_SEED_SCHEMA))


def trips_with_zones_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return agg.trips_with_zones(w.fact_trips(), w.dim_zones())


MART_COLUMNS = {
    "mart_month_revenue": [
        "year", "month", "service_type", "total_trips", "total_passengers",
        "avg_distance_miles", "total_distance_miles", "avg_duration_minutes", "total_fare",
        "total_tips", "total_revenue", "avg_fare", "avg_total"],
    "mart_zones_stats": [
        "service_type", "pickup_location_id", "pickup_borough", "pickup_zone",
        "pickup_service_zone", "total_pickups", "avg_distance_miles", "avg_duration_minutes",
        "avg_fare", "total_revenue"],
}
# Columns each mart is clustered by when published.
MART_CLUSTERING = {
    "mart_month_revenue": ["service_type"],
    "mart_zones_stats": ["service_type", "pickup_borough"],
}


def publish_mart(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    """Replace catalog table ``name`` with the mart, rows sorted by its cluster columns."""
    table = publish_table(spark, mart, name, fresh_dir(spark, name),
                          cluster_by=MART_CLUSTERING[name])
    return table.select(*MART_COLUMNS[name])


def mart_month_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """The monthly revenue mart, published as a table clustered by service."""
    return publish_mart(spark, "mart_month_revenue", Warehouse(spark, root).mart_month_revenue())


def mart_zones_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """The pickup zone mart, published as a table clustered by service and borough."""
    return publish_mart(spark, "mart_zones_stats", Warehouse(spark, root).mart_zones_stats())


def fact_and_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the fact and, read from it, both marts; return the fact's 24 columns.

    The row kept of each trip is fixed (``models.FACT_TIE_BREAK``), so another build from
    the same deliveries gives the same values in all three tables.
    """
    w = Warehouse(spark, root)
    fact = write_fact_table(spark, w.fact_trips()).select(*FACT_COLUMNS)
    publish_mart(spark, "mart_month_revenue", w.mart_month_revenue(fact))
    publish_mart(spark, "mart_zones_stats", w.mart_zones_stats(fact))
    return fact


def zone_pair_travel_times_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return agg.zone_pair_travel_times(w.fact_trips(), w.dim_zones())


def dropoff_zone_stats_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return agg.dropoff_zone_stats(w.fact_trips(), w.dim_zones())


def borough_month_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return agg.borough_month_revenue(w.fact_trips(), w.dim_zones())


def payment_mix_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return agg.payment_mix_by_month(w.fact_trips(), w.dim_payment_type())


def last_load_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.last_load(Warehouse(spark, root).fact_trips())


def trips_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.trips_per_month(Warehouse(spark, root).fact_trips())


# DuckDB SQL stating what the warehouse models return, over the raw tables registered
# as views under their own names.  The fact keeps, per trip key, the first union row in
# the order of models.FACT_TIE_BREAK, so these queries fix every value exactly.

def _staged_sql(service: str) -> str:
    p = "tpep" if service == "yellow" else "lpep"
    green = service == "green"
    money = "DECIMAL(38,9)"
    cols = [
        "CAST(VendorID AS BIGINT) AS vendor_id",
        "CAST(RatecodeID AS BIGINT) AS rate_code_id",
        "CAST(PULocationID AS BIGINT) AS pickup_location_id",
        "CAST(DOLocationID AS BIGINT) AS dropoff_location_id",
        f"{p}_pickup_datetime AS pickup_datetime",
        f"{p}_dropoff_datetime AS dropoff_datetime",
        "store_and_fwd_flag",
        "CAST(passenger_count AS BIGINT) AS passenger_count",
        f"CAST(trip_distance AS {money}) AS trip_distance",
    ]
    if green:
        cols.append("CAST(trip_type AS BIGINT) AS trip_type")
    cols += [f"CAST({c} AS {money}) AS {c}" for c in
             ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")]
    if green:
        cols.append(f"CAST(ehail_fee AS {money}) AS ehail_fee")
    cols += [f"CAST({c} AS {money}) AS {c}" for c in ("improvement_surcharge", "total_amount")]
    cols.append("CAST(payment_type AS BIGINT) AS payment_type")
    return (
        f"SELECT {', '.join(cols)} FROM {service}_trips "
        f"WHERE trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0 "
        f"AND passenger_count > 0 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL "
        f"AND date_sub('minute', {p}_pickup_datetime, {p}_dropoff_datetime) BETWEEN 1 AND 1440 "
        f"AND {p}_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' "
        f"AND {p}_pickup_datetime < TIMESTAMP '2021-01-01 00:00:00'"
    )


STAGE_YELLOW_SQL = _staged_sql("yellow")
STAGE_GREEN_SQL = _staged_sql("green")

TRIPS_UNION_SQL = f"""
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, payment_type, 'green' AS service_type
FROM ({STAGE_GREEN_SQL})
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
       CAST(1 AS BIGINT), fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       CAST(0 AS DECIMAL(38,9)), improvement_surcharge, total_amount, payment_type, 'yellow'
FROM ({STAGE_YELLOW_SQL})
"""

_TS = "'%Y-%m-%d %H:%M:%S'"

FACT_TRIPS_SQL = f"""
SELECT md5(concat_ws('-',
         coalesce(CAST(vendor_id AS VARCHAR), '_null_'),
         coalesce(strftime(pickup_datetime, {_TS}), '_null_'),
         coalesce(strftime(dropoff_datetime, {_TS}), '_null_'),
         coalesce(CAST(pickup_location_id AS VARCHAR), '_null_'),
         coalesce(CAST(dropoff_location_id AS VARCHAR), '_null_'))) AS trip_id,
       vendor_id, rate_code_id, pickup_location_id, dropoff_location_id,
       payment_type AS payment_type_id, pickup_datetime, dropoff_datetime, trip_distance,
       passenger_count, date_sub('minute', pickup_datetime, dropoff_datetime) AS trip_duration,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, service_type, trip_type,
       CASE CAST(trip_type AS INTEGER) WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch'
            ELSE 'Unknown' END AS trip_type_description,
       store_and_fwd_flag,
       CASE upper(store_and_fwd_flag) WHEN 'Y' THEN 'Store and forward trip'
            WHEN 'N' THEN 'Direct trip' ELSE 'Unknown' END AS store_and_fwd_description
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
                   dropoff_location_id
      ORDER BY service_type ASC NULLS LAST, total_amount ASC NULLS LAST,
               fare_amount ASC NULLS LAST, trip_distance ASC NULLS LAST,
               passenger_count ASC NULLS LAST, tip_amount ASC NULLS LAST,
               rate_code_id ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
               trip_type ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
               tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST,
               improvement_surcharge ASC NULLS LAST, payment_type ASC NULLS LAST) AS rn
  FROM ({TRIPS_UNION_SQL})
) WHERE rn = 1
"""

DIM_VENDOR_SQL = f"""
SELECT vendor_id, CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies'
       WHEN 2 THEN 'VeriFone Inc.' WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM ({TRIPS_UNION_SQL}))
"""

DIM_ZONES_SQL = """
SELECT CAST(locationid AS BIGINT) AS location_id, borough, zone, service_zone FROM taxi_zones
"""

DIM_PAYMENT_TYPE_SQL = """
SELECT CAST(payment_type AS BIGINT) AS payment_type_id,
       description AS payment_type_description FROM payment_types
"""


def exact_mean_sql(x: str) -> str:
    """DuckDB: mean of ``x`` rounded half away from zero to 2 places, in integer
    arithmetic on nano-units (DuckDB would otherwise divide decimals as doubles)."""
    u = f"CAST(sum(CAST({x} AS DECIMAL(38,9))) * 1000000000 AS HUGEINT)"
    n = f"count({x})"
    return (f"CASE WHEN {n} > 0 THEN sign({u}) * ((2 * abs({u}) + {n} * 10000000) "
            f"// (2 * {n} * 10000000)) / 100.0 END")


def exact_sum_sql(x: str) -> str:
    return f"CAST(round(sum(CAST({x} AS DECIMAL(38,9))), 2) AS DOUBLE)"


MART_MONTH_REVENUE_SQL = f"""
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month, service_type,
       count(*) AS total_trips, CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       {exact_mean_sql('trip_distance')} AS avg_distance_miles,
       {exact_sum_sql('trip_distance')} AS total_distance_miles,
       {exact_mean_sql('trip_duration')} AS avg_duration_minutes,
       {exact_sum_sql('fare_amount')} AS total_fare,
       {exact_sum_sql('tip_amount')} AS total_tips,
       {exact_sum_sql('total_amount')} AS total_revenue,
       {exact_mean_sql('fare_amount')} AS avg_fare,
       {exact_mean_sql('total_amount')} AS avg_total
FROM ({FACT_TRIPS_SQL}) WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
"""

MART_ZONES_STATS_SQL = f"""
SELECT f.service_type, f.pickup_location_id, z.borough AS pickup_borough,
       z.zone AS pickup_zone, z.service_zone AS pickup_service_zone,
       count(*) AS total_pickups,
       {exact_mean_sql('f.trip_distance')} AS avg_distance_miles,
       {exact_mean_sql('f.trip_duration')} AS avg_duration_minutes,
       {exact_mean_sql('f.fare_amount')} AS avg_fare,
       {exact_sum_sql('f.total_amount')} AS total_revenue
FROM ({FACT_TRIPS_SQL}) f LEFT JOIN ({DIM_ZONES_SQL}) z ON f.pickup_location_id = z.location_id
GROUP BY 1, 2, 3, 4, 5
"""

DROPOFF_ZONE_STATS_SQL = f"""
SELECT f.service_type, f.dropoff_location_id, z.borough AS dropoff_borough,
       z.zone AS dropoff_zone, z.service_zone AS dropoff_service_zone,
       count(*) AS total_dropoffs,
       {exact_mean_sql('f.fare_amount')} AS avg_fare,
       {exact_sum_sql('f.total_amount')} AS total_revenue
FROM ({FACT_TRIPS_SQL}) f LEFT JOIN ({DIM_ZONES_SQL}) z ON f.dropoff_location_id = z.location_id
GROUP BY 1, 2, 3, 4, 5
"""

BOROUGH_MONTH_REVENUE_SQL = f"""
SELECT CAST(year(f.pickup_datetime) AS INTEGER) AS year,
       CAST(month(f.pickup_datetime) AS INTEGER) AS month, f.service_type,
       z.borough AS pickup_borough, count(*) AS trips,
       {exact_sum_sql('f.total_amount')} AS revenue
FROM ({FACT_TRIPS_SQL}) f LEFT JOIN ({DIM_ZONES_SQL}) z ON f.pickup_location_id = z.location_id
GROUP BY 1, 2, 3, 4
"""

TRIPS_WITH_ZONES_SQL = f"""
SELECT f.trip_id, f.vendor_id, f.pickup_datetime, f.dropoff_datetime,
       f.pickup_location_id, f.dropoff_location_id,
       p.borough AS pickup_borough, p.zone AS pickup_zone, p.service_zone AS pickup_service_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone,
       d.service_zone AS dropoff_service_zone
FROM ({FACT_TRIPS_SQL}) f
LEFT JOIN ({DIM_ZONES_SQL}) p ON f.pickup_location_id = p.location_id
LEFT JOIN ({DIM_ZONES_SQL}) d ON f.dropoff_location_id = d.location_id
"""

PAYMENT_MIX_BY_MONTH_SQL = f"""
SELECT CAST(year(f.pickup_datetime) AS INTEGER) AS year,
       CAST(month(f.pickup_datetime) AS INTEGER) AS month, f.service_type,
       f.payment_type_id, p.payment_type_description, count(*) AS trips,
       {exact_sum_sql('f.total_amount')} AS revenue
FROM ({FACT_TRIPS_SQL}) f LEFT JOIN ({DIM_PAYMENT_TYPE_SQL}) p
  ON f.payment_type_id = p.payment_type_id
GROUP BY 1, 2, 3, 4, 5
"""

# The n-th smallest duration of a group is the smallest that n trips do not exceed.
ZONE_PAIR_TRAVEL_TIMES_SQL = f"""
SELECT t.pickup_location_id, p.zone AS pickup_zone, t.dropoff_location_id,
       d.zone AS dropoff_zone, t.pickup_hour, t.trips, t.minutes[(t.trips + 1) // 2] AS typical_minutes,
       t.minutes[(9 * t.trips + 9) // 10] AS slow_minutes
FROM (SELECT pickup_location_id, dropoff_location_id,
             CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
             list(trip_duration ORDER BY trip_duration) AS minutes
      FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2, 3) t
LEFT JOIN ({DIM_ZONES_SQL}) p ON t.pickup_location_id = p.location_id
LEFT JOIN ({DIM_ZONES_SQL}) d ON t.dropoff_location_id = d.location_id
"""

LAST_LOAD_SQL = f"""
SELECT service_type, max(pickup_datetime) AS last_trip_date, count(*) AS total_trips
FROM ({FACT_TRIPS_SQL}) GROUP BY 1
"""

TRIPS_PER_MONTH_SQL = f"""
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month, service_type, count(*) AS trips
FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""
