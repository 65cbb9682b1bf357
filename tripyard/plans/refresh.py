"""Bringing a published warehouse up to date with newly delivered files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.codes import RATE_CODES, vendor_name
from tripyard.functions.measures import month_start
from tripyard.operators import models
from tripyard.operators.aggregates import ZONE_ATTRIBUTES
from tripyard.operators.changes import by_delivery, by_withdrawal
from tripyard.operators.layout import COMPRESSION, cluster, publish_table
from tripyard.operators.partials import month_revenue, trip_partials, zones_stats
from tripyard.plans.warehouse import (
    DIM_PAYMENT_TYPE_SQL,
    DIM_VENDOR_SQL,
    DIM_ZONES_SQL,
    FACT_TRIPS_SQL,
    Warehouse,
    exact_sum_sql,
    publish_mart,
    write_fact_table,
)
from tripyard.schemas import FACT_COLUMNS, TRIP_KEY, UNION_COLUMNS
from tripyard.session import fresh_dir, list_dirs

Columns = Callable[[DataFrame], DataFrame]
REFRESH_MONTH = "2020-07"


def refresh_fact(spark: SparkSession, new_trips: DataFrame, name: str = "fact_trips") -> list[str]:
    """Merge staged trips (union shape) into the published fact; returns the pickup months
    written.

    Only months that the new trips fall into are read and written again.  The row kept of a
    trip is the first in a fixed order, so that of the old fact row and the new ones is that
    of a full build.  Each month is written to a new folder, to which its partition then
    points: a stopped refresh leaves every month either old or new, and running it again
    completes it.
    """
    month = month_start("pickup_datetime")
    # At most one row per calendar month.
    months = sorted(str(r[0]) for r in new_trips.select(month).distinct().collect() if r[0])
    if not months:
        return []
    old = spark.table(name).where(F.col("pickup_month").isin([F.lit(m).cast("date") for m in months]))
    old = old.withColumn("payment_type", F.col("payment_type_id")).select(*UNION_COLUMNS)
    merged = models.fact_trips(old.unionByName(new_trips.select(*UNION_COLUMNS)))
    replace_months(spark, name, merged.withColumn("pickup_month", month), months)
    return months


def replace_months(spark: SparkSession, name: str, rows: DataFrame, months: list[str],
                   cluster_by: tuple[str, ...] = ("service_type", "payment_type_id"),
                   finish: Columns | None = None) -> None:
    """Let the partitions of ``months`` in table ``name`` hold ``rows``; other months stay as written.

    Each month is written to a new folder, to which its partition then points.  A month without
    rows loses its partition.  ``finish`` adds columns that follow from others after the rows are
    dealt out.
    """
    path = fresh_dir(spark, name)
    out = cluster(rows, ["pickup_month"], list(cluster_by))
    (finish(out) if finish else out).write.partitionBy("pickup_month").parquet(path, compression=COMPRESSION)
    written = set(list_dirs(spark, path))
    for m in months:
        part = f"PARTITION (pickup_month = DATE'{m}')"
        if f"pickup_month={m}" in written:
            where = f"{path}/pickup_month={m}"
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part} LOCATION '{where}'")
            spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{where}'")
        else:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {part}")
    spark.catalog.refreshTable(name)


PARTIALS = "trip_partials"


def publish_marts(spark: SparkSession, w: Warehouse, months: list[str] | None = None) -> DataFrame:
    """Both marts of the published fact; returns the monthly one.

    They are added up from a stored table of partial results.  With ``months``, the only ones
    that changed since the last call, no other month of the fact is read.
    """
    fact = spark.table("fact_trips")
    if months is None:
        publish_table(spark, trip_partials(fact), PARTIALS, fresh_dir(spark, PARTIALS), ["pickup_month"])
    elif months:
        changed = fact.where(F.col("pickup_month").isin([F.lit(m).cast("date") for m in months]))
        replace_months(spark, PARTIALS, trip_partials(changed), months, ())
    partials = spark.table(PARTIALS)
    publish_mart(spark, "mart_zones_stats", zones_stats(partials, w.dim_zones()))
    return publish_mart(spark, "mart_month_revenue", month_revenue(partials))


def apply_changes(spark: SparkSession, name: str, changes: DataFrame, columns: Columns | None = None) -> list[str]:
    """Bring table ``name`` (trip_id, ..., pickup_month) up to date with stored :func:`differences`.

    ``columns`` turns new fact rows into rows of the table.  Only the months of changed trips are
    read and written, each as in :func:`replace_months`; returns them.
    """
    months = sorted(str(r[0]) for r in changes.select("pickup_month").distinct().collect() if r[0])
    if months:
        table = spark.table(name)
        old = table.where(F.col("pickup_month").isin([F.lit(m).cast("date") for m in months]))
        new = changes.where(F.col("after").isNotNull()).select("after.*", "pickup_month")
        new = (columns(new) if columns else new).select(*table.columns)
        rows = old.join(changes.select("trip_id"), "trip_id", "left_anti").select(*table.columns).unionByName(new)
        if columns:
            replace_months(spark, name, rows, months)
        else:
            replace_months(spark, name, rows.drop(*models.DERIVED_COLUMNS), months, finish=models.with_derived)
    return months


def _stored(changes: DataFrame) -> DataFrame:
    """The changes written apart, as they are read several times and the fact changes meanwhile."""
    path = fresh_dir(changes.sparkSession, "trip_changes")
    changes.write.parquet(path)
    return changes.sparkSession.read.schema(changes.schema).parquet(path)


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips and revenue of each group of the monthly mart in two of its versions."""
    group = ["year", "month", "service_type"]

    def version(mart: DataFrame, when: str) -> DataFrame:
        return mart.select(*group, F.col("total_trips").alias(f"trips_{when}"),
                           F.col("total_revenue").alias(f"revenue_{when}"))

    return version(before, "before").join(version(after, "after"), group, "full").select(
        *group, "trips_before", "trips_after", "revenue_before", "revenue_after")


def refresh_marts_with_month_job(spark: SparkSession, root: str, month: str = REFRESH_MONTH) -> DataFrame:
    """Build the warehouse from the files before ``month``, add the files of that month, and
    report what this changed in the monthly revenue mart."""
    whole = Warehouse(spark, root)
    write_fact_table(spark, delivered(whole, file_month() < month).fact_trips())
    before = publish_marts(spark, whole)
    months = refresh_fact(spark, delivered(whole, file_month() == month).trips_union())
    return mart_changes(before, publish_marts(spark, whole, months))


def file_month() -> Column:
    """The month that a delivered file is named for, as ``yyyy-mm``."""
    return F.regexp_extract("source_file", r"_(\d{4}-\d{2})", 1)


def delivered(w: Warehouse, condition: Column) -> Warehouse:
    """The warehouse over the delivered rows that meet a condition."""
    trips = {s: w.tables.raw(s).where(condition) for s in ("yellow", "green")}
    return Warehouse(w.spark, w.root, trips=trips)


WITHDRAWN_FILE = "yellow_tripdata_2020-03.csv"


def withdraw_file(spark: SparkSession, w: Warehouse, file: str) -> DataFrame:
    """Take the rows of a delivered file out of the published fact and marts.

    Returns the stored :func:`differences` that this made; months without any stay as written.
    """
    changes = _stored(by_withdrawal(
        spark.table("fact_trips"), delivered(w, F.col("source_file") == file).trips_union(),
        delivered(w, F.col("source_file") != file).trips_union()))
    publish_marts(spark, w, apply_changes(spark, "fact_trips", changes))
    return changes


def withdraw_trip_file_job(spark: SparkSession, root: str, file: str = WITHDRAWN_FILE) -> DataFrame:
    """Build the warehouse from all files, withdraw one, and list the trips that this removes or changes."""
    w = Warehouse(spark, root)
    write_fact_table(spark, w.fact_trips())
    publish_marts(spark, w)
    changes = withdraw_file(spark, w, file)
    return changes.select(
        *[F.col(f"before.{c}") for c in TRIP_KEY], F.when(F.col("after").isNull(), "removed").otherwise("replaced").alias("change"),
        *[F.col(f"{when}.{c}_amount").alias(f"{c}_{when}") for when in ("before", "after") for c in ("fare", "total")])


WIDE_TABLE = "dashboard_trips"


def dashboard_trips(w: Warehouse, fact: DataFrame) -> DataFrame:
    """Fact rows with the names behind their codes and zones; unknown codes get nulls.

    The lookups are small, so the planner sends them to the trips; of the seven rate codes it does
    not know the size.
    """
    rates = F.broadcast(w.dim_rate_code().select("rate_code_id", "rate_code_description", "rate_code_group"))
    out = (fact.withColumn("vendor_name", vendor_name("vendor_id"))
           .join(rates, "rate_code_id", "left").join(w.dim_payment_type(), "payment_type_id", "left"))
    for end in ("pickup", "dropoff"):
        zones = w.dim_zones().select(F.col("location_id").alias(f"{end}_location_id"),
                                     *[F.col(a).alias(f"{end}_{a}") for a in ZONE_ATTRIBUTES])
        out = out.join(zones, f"{end}_location_id", "left")
    return out.select(*FACT_COLUMNS, *WIDE_LABELS, *[c for c in ("pickup_month",) if c in fact.columns])


WIDE_LABELS = ["vendor_name", "rate_code_description", "rate_code_group", "payment_type_description",
               *[f"{end}_{a}" for end in ("pickup", "dropoff") for a in ZONE_ATTRIBUTES]]


def refresh_dashboard_trips(spark: SparkSession, w: Warehouse, new_trips: DataFrame) -> list[str]:
    """Merge staged trips into the published fact and wide table; returns the months written."""
    changes = _stored(by_delivery(spark.table("fact_trips"), new_trips))
    apply_changes(spark, WIDE_TABLE, changes, lambda rows: dashboard_trips(w, rows))
    return apply_changes(spark, "fact_trips", changes)


def dashboard_tables_job(spark: SparkSession, root: str, month: str = "2020-12") -> DataFrame:
    """The wide table of trips, built from the files of all months but ``month`` and then refreshed with its files."""
    w = Warehouse(spark, root)
    fact = write_fact_table(spark, delivered(w, file_month() != month).fact_trips())
    publish_table(spark, dashboard_trips(w, fact), WIDE_TABLE, fresh_dir(spark, WIDE_TABLE), ["pickup_month"],
                  ["service_type", "payment_type_id"], dealt=True)
    refresh_dashboard_trips(spark, w, delivered(w, file_month() == month).trips_union())
    return spark.table(WIDE_TABLE).select(*FACT_COLUMNS, *WIDE_LABELS)


def _mart_until_sql(files: str) -> str:
    """The monthly mart over the delivered files that meet a condition."""
    fact = FACT_TRIPS_SQL
    for service in ("yellow", "green"):
        fact = fact.replace(
            f"FROM {service}_trips",
            f"FROM (SELECT * FROM {service}_trips WHERE regexp_extract(source_file, "
            f"'_([0-9]{{4}}-[0-9]{{2}})', 1) {files})")
    return f"""SELECT CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month, service_type, count(*) AS trips,
       {exact_sum_sql('total_amount')} AS revenue FROM ({fact}) GROUP BY 1, 2, 3"""


REFRESH_MARTS_WITH_MONTH_SQL = f"""
SELECT year, month, service_type, b.trips AS trips_before, a.trips AS trips_after,
       b.revenue AS revenue_before, a.revenue AS revenue_after
FROM ({_mart_until_sql(f"< '{REFRESH_MONTH}'")}) b
FULL JOIN ({_mart_until_sql(f"<= '{REFRESH_MONTH}'")}) a USING (year, month, service_type)
"""

_OTHER_FILES_SQL = FACT_TRIPS_SQL.replace(
    "FROM yellow_trips", f"FROM (SELECT * FROM yellow_trips WHERE source_file <> '{WITHDRAWN_FILE}')")
WITHDRAW_TRIP_FILE_SQL = f"""
SELECT {', '.join(f'b.{c}' for c in TRIP_KEY)},
       CASE WHEN a.trip_id IS NULL THEN 'removed' ELSE 'replaced' END AS change,
       b.fare_amount AS fare_before, b.total_amount AS total_before,
       a.fare_amount AS fare_after, a.total_amount AS total_after
FROM ({FACT_TRIPS_SQL}) b LEFT JOIN ({_OTHER_FILES_SQL}) a ON a.trip_id = b.trip_id
WHERE {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in FACT_COLUMNS)}
"""

_RATES_SQL = ", ".join(f"({code}, '{text}', '{group}')" for code, text, group in RATE_CODES)
DASHBOARD_TABLES_SQL = f"""
SELECT f.*, v.vendor_name, r.rate_code_description, r.rate_code_group, t.payment_type_description,
       p.borough AS pickup_borough, p.zone AS pickup_zone, p.service_zone AS pickup_service_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM ({FACT_TRIPS_SQL}) f
LEFT JOIN ({DIM_VENDOR_SQL}) v ON f.vendor_id = v.vendor_id
LEFT JOIN (VALUES {_RATES_SQL}) r(id, rate_code_description, rate_code_group) ON f.rate_code_id = r.id
LEFT JOIN ({DIM_PAYMENT_TYPE_SQL}) t ON f.payment_type_id = t.payment_type_id
LEFT JOIN ({DIM_ZONES_SQL}) p ON f.pickup_location_id = p.location_id
LEFT JOIN ({DIM_ZONES_SQL}) d ON f.dropoff_location_id = d.location_id
"""
