"""Jobs that profile the raw deliveries before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import profiles as prof
from tripyard.plans.warehouse import Warehouse
from tripyard.schemas import TRIP_KEY
from tripyard.session import use_utc
from tripyard.sources.tables import TripTables


def _both(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    use_utc(spark)
    t = TripTables(spark, root)
    return {"yellow": t.yellow, "green": t.green}


def year_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    raw = TripTables(spark, root).yellow
    return prof.year_distribution(raw, "tpep_pickup_datetime")


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return prof.null_profile(TripTables(spark, root).yellow, prof.RAW_NULL_COLUMNS)


def invalid_value_profile_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return prof.invalid_value_profile(TripTables(spark, root).yellow,
                                      prof.raw_invalid_rules())


def late_row_report_job(spark: SparkSession, root: str) -> DataFrame:
    return prof.late_row_report(_both(spark, root))


def load_completeness_report_job(spark: SparkSession, root: str) -> DataFrame:
    return prof.load_completeness_report(spark, _both(spark, root))


def duplicate_key_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return prof.duplicate_key_profile(_both(spark, root))


def fingerprint_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return prof.fingerprint_collisions(_both(spark, root))


def cross_service_key_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return prof.cross_service_key_collisions(w.stage_yellow(), w.stage_green(), TRIP_KEY)


def corrected_redelivery_report_job(spark: SparkSession, root: str) -> DataFrame:
    return prof.corrected_redelivery_report(_both(spark, root))


def approx_distinct_trip_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return prof.approx_distinct_keys(Warehouse(spark, root).trips_union(), TRIP_KEY)


def preview_trips_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw yellow rows in the order of all columns, nulls first.

    ``orderBy(...).limit(n)`` is planned as a top-k: every task keeps its own best
    ``n`` rows and only those reach the final merge.
    """
    use_utc(spark)
    from tripyard.operators.aggregates import preview
    return preview(TripTables(spark, root).yellow, n)


# DuckDB SQL stating what the profiles return, over the raw tables as views.
YEAR_DISTRIBUTION_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, count(*) AS trips
FROM yellow_trips GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
       count(*) FILTER (WHERE PULocationID IS NULL) AS null_pickup_location,
       count(*) FILTER (WHERE total_amount IS NULL) AS null_total_amount
FROM yellow_trips
"""

INVALID_VALUE_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total,
       count(*) FILTER (WHERE trip_distance <= 0) AS zero_or_negative_distance,
       count(*) FILTER (WHERE passenger_count <= 0) AS zero_passengers
FROM yellow_trips
"""

_BOTH_RAW = """
SELECT 'yellow' AS service_type, source_file, VendorID, tpep_pickup_datetime AS pickup,
       tpep_dropoff_datetime AS dropoff, PULocationID, DOLocationID, fare_amount,
       trip_distance, total_amount FROM yellow_trips
UNION ALL
SELECT 'green', source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       PULocationID, DOLocationID, fare_amount, trip_distance, total_amount FROM green_trips
"""

LATE_ROW_REPORT_SQL = f"""
SELECT service_type, source_file, count(*) AS rows,
       count(*) FILTER (WHERE CAST(pickup AS DATE) < m) AS late_rows,
       count(*) FILTER (WHERE CAST(pickup AS DATE) >= m + INTERVAL 1 MONTH) AS early_rows,
       count(*) FILTER (WHERE year(pickup) NOT BETWEEN 2019 AND 2020) AS stray_year_rows
FROM (SELECT *, CAST(regexp_extract(source_file, '_(\\d{{4}}-\\d{{2}})', 1) || '-01' AS DATE) AS m
      FROM ({_BOTH_RAW}))
GROUP BY 1, 2
"""

LOAD_COMPLETENESS_REPORT_SQL = f"""
WITH cal AS (
  SELECT s AS service_type, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
         s || '_tripdata_' || CAST(y AS VARCHAR) || '-' || lpad(CAST(m AS VARCHAR), 2, '0')
           || '.csv' AS file
  FROM (VALUES ('yellow'), ('green')) a(s), range(2019, 2021) b(y), range(1, 13) c(m)
), raw AS ({_BOTH_RAW}),
delivered AS (SELECT service_type, source_file AS file, count(*) AS n FROM raw GROUP BY 1, 2),
in_month AS (SELECT service_type, year(pickup) AS year, month(pickup) AS month, count(*) AS n
             FROM raw WHERE pickup IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.service_type, c.year, c.month, c.file,
       CAST(coalesce(d.n, 0) AS BIGINT) AS delivered_rows,
       CAST(coalesce(i.n, 0) AS BIGINT) AS in_month_rows,
       CASE WHEN coalesce(d.n, 0) = 0 THEN 'missing' ELSE 'present' END AS status
FROM cal c LEFT JOIN delivered d ON c.service_type = d.service_type AND c.file = d.file
LEFT JOIN in_month i ON c.service_type = i.service_type AND c.year = i.year
  AND c.month = i.month
"""


def _render_sql(x: str, kind: str) -> str:
    if kind == "ts":
        return f"strftime({x}, '%Y-%m-%d %H:%M:%S')"
    if kind == "num":
        return f"rtrim(rtrim(CAST(CAST({x} AS DECIMAL(38,9)) AS VARCHAR), '0'), '.')"
    return f"CAST({x} AS VARCHAR)"


def _fingerprint_sql(parts: list[tuple[str, str]]) -> str:
    return "md5(" + " || ".join(f"coalesce({_render_sql(x, k)}, '')" for x, k in parts) + ")"


_KEY5 = [("VendorID", "int"), ("pickup", "ts"), ("dropoff", "ts"), ("PULocationID", "int"),
         ("DOLocationID", "int")]
_KEY7 = [*_KEY5, ("fare_amount", "num"), ("trip_distance", "num")]

DUPLICATE_KEY_PROFILE_SQL = f"""
SELECT service_type, source_file, count(*) AS rows,
       count(DISTINCT {_fingerprint_sql(_KEY5)}) AS distinct_key5,
       count(DISTINCT {_fingerprint_sql(_KEY7)}) AS distinct_key7,
       count(DISTINCT (VendorID, pickup, dropoff, PULocationID, DOLocationID))
         AS distinct_trip_keys
FROM ({_BOTH_RAW}) GROUP BY 1, 2
"""

FINGERPRINT_COLLISIONS_SQL = f"""
SELECT service_type, fp AS unique_row_id,
       count(DISTINCT (VendorID, pickup, dropoff, PULocationID, DOLocationID)) AS key_tuples,
       count(*) AS rows
FROM (SELECT *, {_fingerprint_sql(_KEY5)} AS fp FROM ({_BOTH_RAW}))
GROUP BY 1, 2 HAVING key_tuples > 1
"""

CORRECTED_REDELIVERY_REPORT_SQL = f"""
SELECT service_type, VendorID AS vendor_id, pickup AS pickup_datetime,
       dropoff AS dropoff_datetime, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, min(source_file) AS first_file,
       max(source_file) AS last_file, count(DISTINCT (fare_amount, total_amount)) AS versions
FROM ({_BOTH_RAW}) GROUP BY 1, 2, 3, 4, 5, 6
HAVING count(DISTINCT source_file) > 1 AND count(DISTINCT (fare_amount, total_amount)) > 1
"""

PREVIEW_TRIPS_SQL = """
SELECT * FROM yellow_trips ORDER BY ALL ASC NULLS FIRST LIMIT 10
"""


def _cross_service_sql() -> str:
    from tripyard.plans.warehouse import STAGE_GREEN_SQL, STAGE_YELLOW_SQL
    key = ("vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, "
           "dropoff_location_id")
    return f"""
SELECT y.vendor_id, y.pickup_datetime, y.dropoff_datetime, y.pickup_location_id,
       y.dropoff_location_id, y.n AS yellow_rows, g.n AS green_rows
FROM (SELECT {key}, count(*) AS n FROM ({STAGE_YELLOW_SQL}) GROUP BY ALL) y
JOIN (SELECT {key}, count(*) AS n FROM ({STAGE_GREEN_SQL}) GROUP BY ALL) g
  ON y.vendor_id IS NOT DISTINCT FROM g.vendor_id
 AND y.pickup_datetime IS NOT DISTINCT FROM g.pickup_datetime
 AND y.dropoff_datetime IS NOT DISTINCT FROM g.dropoff_datetime
 AND y.pickup_location_id IS NOT DISTINCT FROM g.pickup_location_id
 AND y.dropoff_location_id IS NOT DISTINCT FROM g.dropoff_location_id
"""


CROSS_SERVICE_KEY_COLLISIONS_SQL = _cross_service_sql()
