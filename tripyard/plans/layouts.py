"""Table layouts of the fact and of raw trips, and queries whose answers must not
depend on the layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripyard.operators import aggregates as agg
from tripyard.operators import models
from tripyard.operators.layout import (
    add_time_partition,
    publish_table,
    publish_view,
    write_partitioned,
)
from tripyard.operators.quality import row_check_metrics, run_checks
from tripyard.operators.zorder import zorder
from tripyard.plans.checks import warehouse_tables
from tripyard.plans.files import read_typed_csv
from tripyard.plans.warehouse import Warehouse, publish_mart, write_fact_table
from tripyard.schemas import FACT_COLUMNS
from tripyard.session import fresh_dir, use_utc
from tripyard.sources.tables import TripTables


def write_time_partitioned_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the fact as a table partitioned by pickup month and read it back
    (with ``pickup_month``, the first day of the pickup month)."""
    table = write_fact_table(spark, Warehouse(spark, root).fact_trips(),
                             name="fact_trips_by_month", cluster_by=[])
    return table.select(*FACT_COLUMNS, "pickup_month")


def write_clustered_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the fact partitioned by pickup month and sorted inside each month's
    files by service and payment type; read it back."""
    table = write_fact_table(spark, Warehouse(spark, root).fact_trips(),
                             name="fact_trips_clustered",
                             cluster_by=["service_type", "payment_type_id"])
    return table.select(*FACT_COLUMNS)


def write_zone_ordered_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the fact as a table in which filters on the pickup zone, the dropoff zone or the pickup
    time each skip files; read it back."""
    stored = write_fact_table(spark, Warehouse(spark, root).fact_trips()).select(*FACT_COLUMNS)
    ordered = zorder(stored.drop(*models.DERIVED_COLUMNS), ["pickup_location_id", "dropoff_location_id", "pickup_datetime"])
    return publish_table(spark, ordered, "fact_trips_by_zone", fresh_dir(spark, "fact_trips_by_zone"),
                         finish=models.with_derived)


def raw_layout(spark: SparkSession, raw: DataFrame, ts: str, layout: str,
               cluster_by: list[str] | None = None) -> tuple[DataFrame, str | None]:
    """A copy of a raw table in one of three layouts: ``plain`` (as delivered),
    ``partitioned`` (by pickup date) or ``clustered`` (by pickup date, rows sorted by
    ``cluster_by`` inside each date).  Returns ``(frame, partition column or None)``.
    """
    if layout == "plain":
        return raw, None
    with_date, date_col = add_time_partition(raw, ts, "day", "pickup_date")
    path = fresh_dir(spark, f"trips_{layout}")
    if layout == "partitioned":
        write_partitioned(with_date, path, [date_col])
    elif layout == "clustered":
        write_partitioned(with_date, path, [date_col], cluster_by or [])
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return spark.read.parquet(path), date_col


JUNE_2019 = (dt.date(2019, 6, 1), dt.date(2019, 6, 30))
VENDOR_RANGE = (dt.date(2019, 6, 1), dt.date(2020, 12, 31))


def distinct_vendors_in_range(raw_or_layout: DataFrame, partition_col: str | None,
                              start: dt.date = JUNE_2019[0],
                              end: dt.date = JUNE_2019[1]) -> DataFrame:
    return agg.distinct_in_range(raw_or_layout, "VendorID", "tpep_pickup_datetime",
                                 start, end, partition_col)


def vendor_trips_in_range(raw_or_layout: DataFrame, partition_col: str | None,
                          vendor: int = 1, start: dt.date = VENDOR_RANGE[0],
                          end: dt.date = VENDOR_RANGE[1]) -> DataFrame:
    return agg.count_in_range(raw_or_layout, "tpep_pickup_datetime", start, end,
                              {"VendorID": vendor}, partition_col)


def distinct_vendors_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vendors with June 2019 pickups, read from the date-partitioned copy,
    where only the 30 matching date partitions are listed and scanned."""
    use_utc(spark)
    frame, col = raw_layout(spark, TripTables(spark, root).yellow, "tpep_pickup_datetime",
                            "partitioned")
    return distinct_vendors_in_range(frame, col)


def vendor_trips_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Vendor 1 trips from June 2019 to December 2020, read from the clustered copy,
    where date partitions are pruned and files are skipped on their VendorID range."""
    use_utc(spark)
    frame, col = raw_layout(spark, TripTables(spark, root).yellow, "tpep_pickup_datetime",
                            "clustered", ["VendorID"])
    return vendor_trips_in_range(frame, col)




def materialize(spark: SparkSession, w: Warehouse,
                observe: tuple[Observation, list[Column]] | None = None) -> dict[str, tuple[str, DataFrame]]:
    """Publish the union as a view and the fact, dimensions and marts as replaced
    tables.  The marts are computed from the published fact, so the fact's
    deduplication runs once.  ``observe`` counts metrics of the fact as it is written.  Returns
    ``{name: (kind, frame)}``."""
    published: dict[str, tuple[str, DataFrame]] = {}
    published["trips_union"] = ("view", publish_view(w.trips_union(), "trips_union"))
    fact = write_fact_table(spark, w.fact_trips(), observe=observe).select(*FACT_COLUMNS)
    published["fact_trips"] = ("table", fact)
    dims = {
        # Same vendors as the union: the vendor is part of the deduplication key.
        "dim_vendor": models.dim_vendor(fact), "dim_zones": w.dim_zones(),
        "dim_payment_type": w.dim_payment_type(), "dim_rate_code": w.dim_rate_code(),
    }
    for name, df in dims.items():
        published[name] = ("table", publish_table(spark, df, name, fresh_dir(spark, name)))
    marts = {"mart_month_revenue": w.mart_month_revenue(fact),
             "mart_zones_stats": w.mart_zones_stats(fact)}
    for name, df in marts.items():
        published[name] = ("table", publish_mart(spark, name, df))
    return published


def published_report(spark: SparkSession,
                     published: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """One row per published object: name, kind and its row count when queried."""
    parts = []
    for name, (kind, df) in published.items():
        parts.append(df.groupBy().count().selectExpr(
            f"'{name}' as name", f"'{kind}' as kind", "cast(count as bigint) as rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def materialize_marts_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return published_report(spark, materialize(spark, w))


def build_warehouse(spark: SparkSession, w: Warehouse) -> tuple[dict[str, DataFrame], DataFrame]:
    """The whole build: staging, union, fact, four dimensions and two marts in their
    layouts, then all declared checks over the published tables.  Returns the published
    tables and the check report (table, check, column, severity, failures, status)."""
    counts = Observation()
    published = materialize(spark, w, (counts, row_check_metrics("fact_trips")))
    tables = warehouse_tables(w, published["fact_trips"][1])
    for name in ("dim_vendor", "dim_zones", "dim_payment_type", "dim_rate_code",
                 "mart_month_revenue"):
        tables[name] = published[name][1]
    return {name: df for name, (_, df) in published.items()}, run_checks(
        tables, {"fact_trips": counts.get})


def build_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse and return the report of its checks."""
    return build_warehouse(spark, Warehouse(spark, root))[1]


def warehouse_from_csv_job(spark: SparkSession, csv_folder: str, lookup_folder: str) -> DataFrame:
    """From monthly CSV files to the published warehouse; returns the monthly revenue mart.

    Malformed lines go to a quarantine table with their file and line number.  The report of
    the checks is published as table ``check_report``.  Lookups come from ``lookup_folder``.
    """
    trips = {"yellow": read_typed_csv(spark, csv_folder, fresh_dir(spark, "quarantine_yellow")),
             "green": read_typed_csv(spark, csv_folder, fresh_dir(spark, "quarantine_green"), "green")}
    tables, report = build_warehouse(spark, Warehouse(spark, lookup_folder, trips=trips))
    publish_table(spark, report, "check_report", fresh_dir(spark, "check_report"))
    return tables["mart_month_revenue"]


# DuckDB SQL stating what the layout-independent range queries return.
DISTINCT_VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
"""

VENDOR_TRIPS_IN_RANGE_SQL = """
SELECT count(*) AS trips FROM yellow_trips WHERE VendorID = 1
AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31'
"""


def _layout_sql() -> dict[str, str]:
    from tripyard.plans.warehouse import (
        DIM_PAYMENT_TYPE_SQL,
        DIM_VENDOR_SQL,
        DIM_ZONES_SQL,
        FACT_TRIPS_SQL,
        MART_MONTH_REVENUE_SQL,
        MART_ZONES_STATS_SQL,
        TRIPS_UNION_SQL,
    )
    objects = [("trips_union", "view", TRIPS_UNION_SQL), ("fact_trips", "table", FACT_TRIPS_SQL),
               ("dim_vendor", "table", DIM_VENDOR_SQL), ("dim_zones", "table", DIM_ZONES_SQL),
               ("dim_payment_type", "table", DIM_PAYMENT_TYPE_SQL),
               ("dim_rate_code", "table", "SELECT * FROM range(7)"),
               ("mart_month_revenue", "table", MART_MONTH_REVENUE_SQL),
               ("mart_zones_stats", "table", MART_ZONES_STATS_SQL)]
    return {
        "time": f"SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month "
                f"FROM ({FACT_TRIPS_SQL})",
        "clustered": FACT_TRIPS_SQL,
        "materialize": " UNION ALL ".join(
            f"SELECT '{n}' AS name, '{k}' AS kind, count(*) AS rows FROM ({q})"
            for n, k, q in objects),
    }


# DuckDB SQL stating what the fact layouts and the published objects hold.
WRITE_TIME_PARTITIONED_FACT_SQL = _layout_sql()["time"]
WRITE_CLUSTERED_FACT_SQL = _layout_sql()["clustered"]
MATERIALIZE_MARTS_SQL = _layout_sql()["materialize"]
