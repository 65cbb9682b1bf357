"""The basic-profile branch: a clean Parquet lake partitioned by year, month, service,
and the reports over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import aggregates as agg
from tripyard.operators.staging import filter_valid_basic, standardize_trips
from tripyard.session import fresh_dir, use_utc
from tripyard.sources.tables import TripTables

LAKE_PARTITIONS = ["year", "month", "service_type"]


def clean_trips(frames: dict[str, DataFrame], year: int = 2020) -> DataFrame:
    """Standardise and basic-clean every service; repeated rows stay."""
    out = None
    for service, raw in frames.items():
        part = filter_valid_basic(standardize_trips(raw, service), year)
        out = part if out is None else out.unionByName(part)
    return out


def append_partitioned(df: DataFrame, path: str, by: list[str] = LAKE_PARTITIONS) -> None:
    """Append Parquet partitioned by ``by``.

    Rows are dealt by the partition columns first, so each lake partition is written by few
    tasks; adaptive execution splits a busy month over several.  Appending again adds the rows again (not idempotent).
    """
    df.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(path)


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read the lake back; ``year``, ``month`` and ``service_type`` are recovered from
    the folder names (year and month as int)."""
    return spark.read.parquet(path)


def build_clean_lake(spark: SparkSession, frames: dict[str, DataFrame], path: str,
                     year: int = 2020) -> DataFrame:
    append_partitioned(clean_trips(frames, year), path)
    return read_lake(spark, path)


LAKE_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "ratecode_id", "passenger_count",
    "trip_distance", "PULocationID", "DOLocationID", "fare_amount", "total_amount",
    "payment_type", "service_type", "year", "month",
]


def _lake(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    t = TripTables(spark, root)
    path = fresh_dir(spark, "clean_trips")
    return build_clean_lake(spark, {"yellow": t.yellow, "green": t.green}, path)


def _cleaned_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The lake's rows, straight from the deliveries: a report need not store them."""
    use_utc(spark)
    t = TripTables(spark, root)
    return clean_trips({"yellow": t.yellow, "green": t.green})


def build_clean_lake_job(spark: SparkSession, root: str) -> DataFrame:
    return _lake(spark, root).select(*LAKE_COLUMNS)


def trips_by_service_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.trips_by_service(_cleaned_deliveries(spark, root))


def avg_distance_by_service_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.avg_distance_by_service(_cleaned_deliveries(spark, root))


def revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.revenue_by_month(_cleaned_deliveries(spark, root))


def avg_duration_by_service_job(spark: SparkSession, root: str) -> DataFrame:
    return agg.avg_duration_by_service(_cleaned_deliveries(spark, root))


def partition_stats(spark: SparkSession, path: str, table_name: str,
                    partition_by: list[str]) -> DataFrame:
    """Rows and data-file bytes per partition of a partitioned Parquet folder.

    Counts come from a scan that reads no data column (only the file metadata and row
    counts); rows are first counted per file, then files are added up per partition.
    """
    df = spark.read.parquet(path)
    per_file = df.groupBy(F.col("_metadata.file_path").alias("file"), *partition_by).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    pid = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string"))
                             for c in partition_by])
    return (
        per_file.groupBy(*partition_by)
        .agg(F.sum("rows").cast("bigint").alias("total_rows"),
             F.sum("bytes").cast("bigint").alias("total_bytes"))
        .select(F.lit(table_name).alias("table_name"), pid.alias("partition_id"),
                "total_rows", "total_bytes")
        .orderBy(F.col("total_rows").desc(), "partition_id")
    )


def partition_stats_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    t = TripTables(spark, root)
    path = fresh_dir(spark, "clean_trips")
    append_partitioned(clean_trips({"yellow": t.yellow, "green": t.green}), path)
    return partition_stats(spark, path, "clean_trips", LAKE_PARTITIONS)


# DuckDB SQL stating what the lake and its reports return.
def _clean(service: str) -> str:
    p = "tpep" if service == "yellow" else "lpep"
    return (
        f"SELECT CAST(VendorID AS BIGINT) AS vendor_id, {p}_pickup_datetime AS pickup_datetime, "
        f"{p}_dropoff_datetime AS dropoff_datetime, CAST(RatecodeID AS INTEGER) AS ratecode_id, "
        f"CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance, PULocationID, "
        f"DOLocationID, fare_amount, total_amount, CAST(payment_type AS INTEGER) AS payment_type, "
        f"'{service}' AS service_type, CAST(year({p}_pickup_datetime) AS INTEGER) AS year, "
        f"CAST(month({p}_pickup_datetime) AS INTEGER) AS month FROM {service}_trips "
        f"WHERE year({p}_pickup_datetime) = 2020 AND trip_distance > 0 AND fare_amount >= 0 "
        f"AND passenger_count > 0 AND {p}_dropoff_datetime >= {p}_pickup_datetime"
    )


BUILD_CLEAN_LAKE_SQL = f"{_clean('yellow')} UNION ALL {_clean('green')}"

TRIPS_BY_SERVICE_SQL = f"""
SELECT service_type, count(*) AS total_trips FROM ({BUILD_CLEAN_LAKE_SQL})
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def _avg_distance_sql() -> str:
    from tripyard.plans.warehouse import exact_mean_sql, exact_sum_sql
    return {
        "avg": f"SELECT service_type, {exact_mean_sql('trip_distance')} AS avg_distance "
               f"FROM ({BUILD_CLEAN_LAKE_SQL}) GROUP BY 1",
        "rev": f"SELECT year, month, service_type, {exact_sum_sql('total_amount')} AS revenue "
               f"FROM ({BUILD_CLEAN_LAKE_SQL}) GROUP BY 1, 2, 3 ORDER BY 1, 2, 3",
    }


AVG_DISTANCE_BY_SERVICE_SQL = _avg_distance_sql()["avg"]
REVENUE_BY_MONTH_SQL = _avg_distance_sql()["rev"]

AVG_DURATION_BY_SERVICE_SQL = f"""
SELECT service_type,
       avg(epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60.0 AS avg_trip_minutes
FROM ({BUILD_CLEAN_LAKE_SQL}) GROUP BY 1
"""
