"""Profiles of raw deliveries: years, nulls, invalid values, late rows, key behaviour.

Each profile is one aggregate over the raw rows (conditional counts evaluated in one
pass), grouped by a small key such as the delivered file, so the work is spread over all
tasks and only partial counts cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.keys import row_fingerprint
from tripyard.schemas import FIRST_YEAR, LAST_YEAR, dropoff_column, pickup_column

# Raw names of the trip key parts, per service.
def raw_key(service: str) -> list[str]:
    return ["VendorID", pickup_column(service), dropoff_column(service), "PULocationID",
            "DOLocationID"]


def raw_key7(service: str) -> list[str]:
    return [*raw_key(service), "fare_amount", "trip_distance"]


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def year_distribution(raw: DataFrame, ts: str) -> DataFrame:
    """Rows per pickup year, ascending (a null pickup is its own group)."""
    return (
        raw.groupBy(F.year(ts).alias("year")).agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("year").asc_nulls_first())
    )


def null_profile(raw: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row: for each ``{output: column}``, the number of rows where it is null."""
    return raw.agg(*[_count_if(F.col(c).isNull()).alias(name) for name, c in columns.items()])


def invalid_value_profile(raw: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row: for each ``{output: condition}``, rows where the condition is true
    (a null compared value is not counted)."""
    return raw.agg(*[_count_if(cond).alias(name) for name, cond in rules.items()])


RAW_NULL_COLUMNS = {
    "null_vendor": "VendorID",
    "null_pickup": "tpep_pickup_datetime",
    "null_pickup_location": "PULocationID",
    "null_total_amount": "total_amount",
}


def raw_invalid_rules() -> dict[str, Column]:
    return {
        "negative_fare": F.col("fare_amount") < 0,
        "negative_total": F.col("total_amount") < 0,
        "zero_or_negative_distance": F.col("trip_distance") <= 0,
        "zero_passengers": F.col("passenger_count") <= 0,
    }


def file_month(source_file: Column) -> Column:
    """First day of the month named in ``{service}_tripdata_{yyyy}-{mm}...``."""
    ym = F.regexp_extract(source_file, r"_(\d{4}-\d{2})", 1)
    return F.to_date(F.concat(ym, F.lit("-01")))


def tag_service(frames: dict[str, DataFrame], columns: dict[str, dict[str, str]]) -> DataFrame:
    """Union raw frames of several services under common names, with ``service_type``.

    ``columns`` maps each output name to the raw column per service.
    """
    parts = []
    for service, frame in frames.items():
        parts.append(frame.select(
            F.lit(service).alias("service_type"),
            *[F.col(spec[service]).alias(out) for out, spec in columns.items()],
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_row_report(frames: dict[str, DataFrame]) -> DataFrame:
    """Per service and delivered file: rows, pickups before and after the file's month,
    and pickups in stray years (outside the covered years)."""
    raw = tag_service(frames, {
        "source_file": {s: "source_file" for s in frames},
        "pickup": {s: pickup_column(s) for s in frames},
    })
    start = file_month(F.col("source_file"))
    pickup_date = F.to_date("pickup")
    return raw.groupBy("service_type", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(pickup_date < start).alias("late_rows"),
        _count_if(pickup_date >= F.add_months(start, 1)).alias("early_rows"),
        _count_if(~F.year("pickup").between(FIRST_YEAR, LAST_YEAR)).alias("stray_year_rows"),
    )


def expected_months(spark: SparkSession, services: list[str], start_year: int,
                    end_year: int) -> DataFrame:
    """One row per service and month of the covered years, with the expected file."""
    months = [(s, y, m) for s in services for y in range(start_year, end_year + 1)
              for m in range(1, 13)]
    df = spark.createDataFrame(months, "service_type string, year int, month int")
    return df.withColumn(
        "file",
        F.format_string("%s_tripdata_%04d-%02d.csv", "service_type", "year", "month"),
    )


def load_completeness_report(spark: SparkSession, frames: dict[str, DataFrame],
                             start_year: int = FIRST_YEAR,
                             end_year: int = LAST_YEAR) -> DataFrame:
    """Every expected monthly file: rows delivered in it, rows of that service whose
    pickup falls in that month (from any file), and 'present' or 'missing'.

    Both counts are aggregated to one row per file or month before being joined to the
    small calendar, so the raw rows are never joined.
    """
    raw = tag_service(frames, {
        "source_file": {s: "source_file" for s in frames},
        "pickup": {s: pickup_column(s) for s in frames},
    })
    delivered = raw.groupBy("service_type", F.col("source_file").alias("file")).agg(
        F.count(F.lit(1)).alias("delivered_rows"))
    in_month = (
        raw.where(F.col("pickup").isNotNull())
        .groupBy("service_type", F.year("pickup").alias("year"),
                 F.month("pickup").alias("month"))
        .agg(F.count(F.lit(1)).alias("in_month_rows"))
    )
    cal = expected_months(spark, list(frames), start_year, end_year)
    out = (
        cal.join(delivered, ["service_type", "file"], "left")
        .join(in_month, ["service_type", "year", "month"], "left")
        .select(
            "service_type", "year", "month", "file",
            F.coalesce("delivered_rows", F.lit(0)).cast("bigint").alias("delivered_rows"),
            F.coalesce("in_month_rows", F.lit(0)).cast("bigint").alias("in_month_rows"),
        )
    )
    return out.withColumn(
        "status", F.when(F.col("delivered_rows") == 0, "missing").otherwise("present")
    )


def _keyed(frames: dict[str, DataFrame]) -> DataFrame:
    """Raw rows of all services with both fingerprints and the raw key tuple."""
    parts = []
    for service, frame in frames.items():
        key = raw_key(service)
        parts.append(frame.select(
            F.lit(service).alias("service_type"),
            "source_file",
            row_fingerprint(frame, key, binary=False).alias("key5"),
            row_fingerprint(frame, raw_key7(service), binary=False).alias("key7"),
            F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(key)]).alias("trip_key"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_profile(frames: dict[str, DataFrame]) -> DataFrame:
    """Per service and file: rows against distinct values of each row-key profile.

    The trip key is compared as a struct, so a null part equals a null part.
    """
    return _keyed(frames).groupBy("service_type", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("key5").alias("distinct_key5"),
        F.countDistinct("key7").alias("distinct_key7"),
        F.countDistinct("trip_key").alias("distinct_trip_keys"),
    )


def fingerprint_collisions(frames: dict[str, DataFrame]) -> DataFrame:
    """Fingerprints (five-part, no separator) shared by more than one distinct key tuple.

    Grouped first by fingerprint and tuple (partial aggregation removes repeats on the
    map side), then by fingerprint.
    """
    per_tuple = _keyed(frames).groupBy("service_type", "key5", "trip_key").agg(
        F.count(F.lit(1)).alias("n"))
    return (
        per_tuple.groupBy("service_type", F.col("key5").alias("unique_row_id"))
        .agg(F.count(F.lit(1)).alias("key_tuples"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("key_tuples") > 1)
    )


def key_counts(staged: DataFrame, keys: list[str], name: str) -> DataFrame:
    return staged.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def cross_service_key_collisions(yellow_staged: DataFrame, green_staged: DataFrame,
                                 keys: list[str]) -> DataFrame:
    """Trip keys present in both staged services, with their row counts in each.

    Each side is reduced to one row per key before a null-safe equi-join.
    """
    y = key_counts(yellow_staged, keys, "yellow_rows")
    g = key_counts(green_staged, keys, "green_rows").select(
        *[F.col(k).alias(f"_g_{k}") for k in keys], "green_rows")
    cond = None
    for k in keys:
        c = y[k].eqNullSafe(g[f"_g_{k}"])
        cond = c if cond is None else cond & c
    return y.join(g, cond, "inner").select(*keys, "yellow_rows", "green_rows")


def corrected_redelivery_report(frames: dict[str, DataFrame]) -> DataFrame:
    """Trip keys delivered in more than one file with more than one distinct
    (fare, total) pair: corrections that an insert-only load ignores."""
    raw = tag_service(frames, {
        "vendor_id": {s: "VendorID" for s in frames},
        "pickup_datetime": {s: pickup_column(s) for s in frames},
        "dropoff_datetime": {s: dropoff_column(s) for s in frames},
        "pickup_location_id": {s: "PULocationID" for s in frames},
        "dropoff_location_id": {s: "DOLocationID" for s in frames},
        "source_file": {s: "source_file" for s in frames},
        "fare_amount": {s: "fare_amount" for s in frames},
        "total_amount": {s: "total_amount" for s in frames},
    })
    keys = ["service_type", "vendor_id", "pickup_datetime", "dropoff_datetime",
            "pickup_location_id", "dropoff_location_id"]
    return (
        raw.groupBy(*keys).agg(
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            F.countDistinct(F.struct("fare_amount", "total_amount")).alias("versions"),
        )
        .where((F.col("first_file") != F.col("last_file")) & (F.col("versions") > 1))
    )


def approx_distinct_keys(trips_union: DataFrame, keys: list[str],
                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trip keys per pickup month and service.

    The sketch is merged across tasks, so the cost is one small sketch per group and
    task whatever the number of rows; ``rsd`` 0.01 keeps estimates well within 5%.
    """
    return trips_union.groupBy(
        F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"),
        "service_type",
    ).agg(
        F.approx_count_distinct(F.struct(*keys), rsd).cast("double").alias("approx_trip_keys"),
        F.count(F.lit(1)).alias("rows"),
    )
