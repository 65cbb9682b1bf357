"""Jobs that run the declared data checks on the warehouse models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import quality as q
from tripyard.plans.warehouse import Warehouse, write_fact_table
from tripyard.schemas import FACT_COLUMNS, TRIP_KEY
from tripyard.operators import models


def check_not_null_dims_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return q.not_null_dims({
        "dim_vendor": w.dim_vendor(), "dim_zones": w.dim_zones(),
        "dim_payment_type": w.dim_payment_type(), "dim_rate_code": w.dim_rate_code(),
    })


def check_unique_trip_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return q.check_unique_key(Warehouse(spark, root).trips_union(), TRIP_KEY)


def check_accepted_values_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return q.accepted_values_report([
        ("trips_union", w.trips_union(), "service_type", ["yellow", "green"]),
        ("dim_rate_code", w.dim_rate_code(), "rate_code_group",
         ["Standard", "Airport", "Outer zone", "Special", "Unknown"]),
        ("yellow_trips", w.tables.yellow, "store_and_fwd_flag", ["Y", "N"]),
    ])


def check_relationships_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    zones = w.dim_zones()
    return q.relationships_report(w.fact_trips(), [
        ("vendor_id", w.dim_vendor(), "vendor_id"),
        ("pickup_location_id", zones, "location_id"),
        ("dropoff_location_id", zones, "location_id"),
    ])


def check_no_negative_measures_job(spark: SparkSession, root: str) -> DataFrame:
    return q.check_no_negative_measures(Warehouse(spark, root).fact_trips())


def check_trip_duration_job(spark: SparkSession, root: str) -> DataFrame:
    return q.check_trip_duration(Warehouse(spark, root).fact_trips())


def check_mart_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    fact = w.fact_trips()
    return q.check_mart_consistency(w.mart_month_revenue(fact), fact)


def warehouse_tables(w: Warehouse, fact: DataFrame) -> dict[str, DataFrame]:
    """The models the checks read, over an already written fact.

    The vendor dimension lists the vendors of the union before deduplication; since the
    vendor is part of the deduplication key, the written fact holds exactly the same
    vendors, so the dimension is read from the fact's one column instead of recomputing
    the union."""
    return {
        "trips_union": w.trips_union(), "fact_trips": fact,
        "dim_vendor": models.dim_vendor(fact), "dim_zones": w.dim_zones(),
        "dim_payment_type": w.dim_payment_type(), "dim_rate_code": w.dim_rate_code(),
        "mart_month_revenue": w.mart_month_revenue(fact),
    }


def run_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """All 37 declared checks over a written fact (the checks reread it rather than
    recomputing the deduplication once per check)."""
    w = Warehouse(spark, root)
    fact = write_fact_table(spark, w.fact_trips()).select(*FACT_COLUMNS)
    return q.run_checks(warehouse_tables(w, fact))


# DuckDB SQL stating what the checks return.
def _checks_sql() -> dict[str, str]:
    from tripyard.plans.warehouse import (
        DIM_PAYMENT_TYPE_SQL,
        DIM_VENDOR_SQL,
        DIM_ZONES_SQL,
        FACT_TRIPS_SQL,
        MART_MONTH_REVENUE_SQL,
        TRIPS_UNION_SQL,
    )
    key = ("vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, "
           "dropoff_location_id")
    groups = "('Standard', 'Airport', 'Outer zone', 'Special', 'Unknown')"
    rate_codes = ("(VALUES (1, 'Standard rate', 'Standard'), (2, 'JFK', 'Airport'), "
                  "(3, 'Newark', 'Airport'), (4, 'Nassau or Westchester', 'Outer zone'), "
                  "(5, 'Negotiated fare', 'Special'), (6, 'Group ride', 'Special'), "
                  "(99, 'Unknown', 'Unknown')) r(rate_code_id, rate_code_description, "
                  "rate_code_group)")

    def nn(table: str, src: str, cols: list[str]) -> str:
        return " UNION ALL ".join(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM ({src})" for c in cols)

    not_null = " UNION ALL ".join([
        nn("dim_vendor", DIM_VENDOR_SQL, ["vendor_id", "vendor_name"]),
        nn("dim_zones", DIM_ZONES_SQL, ["location_id", "borough", "zone", "service_zone"]),
        nn("dim_payment_type", DIM_PAYMENT_TYPE_SQL,
           ["payment_type_id", "payment_type_description"]),
        nn("dim_rate_code", f"SELECT * FROM {rate_codes}",
           ["rate_code_id", "rate_code_description", "rate_code_group"]),
    ])

    def orphans(col: str, parent: str, field: str) -> str:
        return (f"SELECT '{col}' AS column_name, CAST({col} AS BIGINT) AS value, "
                f"count(*) AS occurrences, 'warn' AS severity FROM ({FACT_TRIPS_SQL}) f "
                f"WHERE {col} IS NOT NULL AND {col} NOT IN "
                f"(SELECT {field} FROM ({parent}) WHERE {field} IS NOT NULL) GROUP BY 1, 2")

    return {
        "check_not_null_dims": f"SELECT table_name, column_name, failures, "
                               f"CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status "
                               f"FROM ({not_null})",
        "check_unique_trip_keys": f"SELECT {key}, count(*) AS occurrences FROM "
                                  f"({TRIPS_UNION_SQL}) GROUP BY ALL HAVING count(*) > 1",
        "check_accepted_values": (
            f"SELECT 'trips_union' AS table_name, 'service_type' AS column_name, "
            f"service_type AS value, count(*) AS occurrences FROM ({TRIPS_UNION_SQL}) "
            f"WHERE service_type NOT IN ('yellow', 'green') GROUP BY ALL UNION ALL "
            f"SELECT 'dim_rate_code', 'rate_code_group', rate_code_group, count(*) "
            f"FROM {rate_codes} WHERE rate_code_group NOT IN {groups} GROUP BY ALL UNION ALL "
            f"SELECT 'yellow_trips', 'store_and_fwd_flag', store_and_fwd_flag, count(*) "
            f"FROM yellow_trips WHERE store_and_fwd_flag IS NOT NULL "
            f"AND store_and_fwd_flag NOT IN ('Y', 'N') GROUP BY ALL"),
        "check_relationships": " UNION ALL ".join([
            orphans("vendor_id", DIM_VENDOR_SQL, "vendor_id"),
            orphans("pickup_location_id", DIM_ZONES_SQL, "location_id"),
            orphans("dropoff_location_id", DIM_ZONES_SQL, "location_id"),
        ]),
        "check_no_negative_measures": (
            f"SELECT trip_id, trip_distance, fare_amount, total_amount, passenger_count "
            f"FROM ({FACT_TRIPS_SQL}) WHERE trip_distance <= 0 OR fare_amount < 0 "
            f"OR total_amount < 0 OR passenger_count < 0"),
        "check_trip_duration": (
            f"SELECT service_type, count(*) AS trips_with_invalid_duration "
            f"FROM ({FACT_TRIPS_SQL}) WHERE trip_duration <= 0 OR trip_duration > 1440 "
            f"GROUP BY 1"),
        "check_mart_consistency": (
            f"SELECT m.year, m.month, m.service_type, m.total_trips AS mart_trips, "
            f"coalesce(f.n, 0) AS fact_trips, m.total_trips - coalesce(f.n, 0) AS difference "
            f"FROM ({MART_MONTH_REVENUE_SQL}) m LEFT JOIN (SELECT year(pickup_datetime) AS y, "
            f"month(pickup_datetime) AS mo, service_type, count(*) AS n "
            f"FROM ({FACT_TRIPS_SQL}) GROUP BY ALL) f ON m.year = f.y AND m.month = f.mo "
            f"AND m.service_type = f.service_type "
            f"WHERE m.total_trips <> coalesce(f.n, 0)"),
    }


CHECKS_SQL = _checks_sql()
CHECK_NOT_NULL_DIMS_SQL = CHECKS_SQL["check_not_null_dims"]
CHECK_UNIQUE_TRIP_KEYS_SQL = CHECKS_SQL["check_unique_trip_keys"]
CHECK_ACCEPTED_VALUES_SQL = CHECKS_SQL["check_accepted_values"]
CHECK_RELATIONSHIPS_SQL = CHECKS_SQL["check_relationships"]
CHECK_NO_NEGATIVE_MEASURES_SQL = CHECKS_SQL["check_no_negative_measures"]
CHECK_TRIP_DURATION_SQL = CHECKS_SQL["check_trip_duration"]
CHECK_MART_CONSISTENCY_SQL = CHECKS_SQL["check_mart_consistency"]
