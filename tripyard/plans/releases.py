"""Warehouse releases: fact and marts that replace each other together under fixed names.

Each release is written in full as a partition of three tables.  Readers use views that show one
release, named by a one-row view.  Redefining that view is a single change in the catalog, so all
three tables switch at once, are complete at every moment, and an earlier release can be shown
again without building it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import models
from tripyard.operators.layout import COMPRESSION, cluster
from tripyard.plans.refresh import delivered, file_month
from tripyard.plans.warehouse import FACT_TRIPS_SQL, MART_CLUSTERING, Warehouse, exact_sum_sql
from tripyard.schemas import TRIP_KEY
from tripyard.session import fresh_dir

CLUSTERING = {"fact_trips": ["pickup_datetime"], **MART_CLUSTERING}


class Releases:
    """The releases in catalog database ``database``, with readers' views ``fact_trips``,
    ``mart_month_revenue`` and ``mart_zones_stats``.  One publisher may run at a time."""

    def __init__(self, spark: SparkSession, database: str = "trip_releases"):
        self.spark, self.database = spark, database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def read(self, name: str) -> DataFrame:
        """A table as readers find it, with its ``release``."""
        return self.spark.table(f"{self.database}.{name}")

    def numbers(self) -> list[int]:
        """Complete releases, oldest first: one number each."""
        if not self.spark.catalog.tableExists(f"{self.database}.release_log"):
            return []
        return sorted(r[0] for r in self.spark.table(f"{self.database}.release_log").collect())

    def publish(self, w: Warehouse) -> int:
        """Build fact and marts as the next release and show it; returns its number.

        If this fails before the end, readers keep the release they have.
        """
        number = self._next_number()
        # The pickup time is part of a trip's key, so trips dealt out by it are deduplicated where they lie.
        trips = w.trips_union().repartitionByRange("pickup_datetime", *[c for c in TRIP_KEY if c != "pickup_datetime"])
        fact = self._add("fact_trips", number, models.fact_trips(trips), dealt=True)
        self._add("mart_month_revenue", number, w.mart_month_revenue(fact))
        self._add("mart_zones_stats", number, w.mart_zones_stats(fact))
        self._log(number)
        self.show(number)
        return number

    def show(self, number: int) -> None:
        """Let all readers' views show a release that is complete."""
        if number not in self.numbers():
            raise ValueError(f"there is no complete release {number}")
        current = f"{self.database}.current_release"
        change = "ALTER" if self.spark.catalog.tableExists(current) else "CREATE"
        self.spark.sql(f"{change} VIEW {current} AS SELECT {number} AS release")
        for name in CLUSTERING:
            if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
                self.spark.sql(f"CREATE VIEW {self.database}.{name} AS SELECT * FROM {self.database}.all_{name} "
                               f"WHERE release = (SELECT release FROM {current})")

    def _next_number(self) -> int:
        """One more than any release that was begun, so that what a failed one left is never shown."""
        table = f"{self.database}.all_fact_trips"
        if not self.spark.catalog.tableExists(table):
            return 1
        begun = self.spark.sql(f"SHOW PARTITIONS {table}").select(F.regexp_extract("partition", r"=(\d+)", 1).cast("int")).collect()
        return max((r[0] for r in begun), default=0) + 1

    def _add(self, name: str, number: int, rows: DataFrame, dealt: bool = False) -> DataFrame:
        """Store ``rows`` as part ``number`` of a table; returns them as stored.

        Rows that are ``dealt`` out by the table's order are only sorted where they lie.
        """
        path, table = fresh_dir(self.spark, f"release_{name}"), f"{self.database}.all_{name}"
        out = rows.sortWithinPartitions(*CLUSTERING[name]) if dealt else cluster(rows, [], CLUSTERING[name])
        out.write.parquet(path, compression=COMPRESSION)
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
            self.spark.sql(f"CREATE TABLE {table} ({columns}, release int) USING parquet PARTITIONED BY (release) "
                           f"LOCATION '{fresh_dir(self.spark, table)}'")
        self.spark.sql(f"ALTER TABLE {table} ADD PARTITION (release = {number}) LOCATION '{path}'")
        return self.spark.read.schema(rows.schema).parquet(path)

    def _log(self, number: int) -> None:
        log = f"{self.database}.release_log"
        if not self.spark.catalog.tableExists(log):
            self.spark.sql(f"CREATE TABLE {log} (release int) USING parquet LOCATION '{fresh_dir(self.spark, log)}'")
        self.spark.sql(f"INSERT INTO {log} VALUES ({number})")


def publish_warehouse_releases_job(spark: SparkSession, root: str, month: str = "2020-07") -> DataFrame:
    """Publish the files before ``month`` and then all files, and go back to the first release.

    Returns the monthly mart as readers find it after each step.
    """
    w, releases, seen = Warehouse(spark, root), Releases(spark), fresh_dir(spark, "release_steps")
    first = None

    def note(step: int) -> None:
        mart = releases.read("mart_month_revenue").select(
            F.lit(step).alias("step"), (F.col("release") - first + 1).alias("release"), "year", "month", "service_type",
            "total_trips", "total_revenue")
        mart.write.mode("append").parquet(seen)

    first = releases.publish(delivered(w, file_month() < month))
    note(1)
    releases.publish(w)
    note(2)
    releases.show(first)
    note(3)
    return spark.read.parquet(seen)


def _release_sql(release: int, files: str, steps: str) -> str:
    fact = FACT_TRIPS_SQL
    for service in ("yellow", "green"):
        fact = fact.replace(f"FROM {service}_trips", f"FROM (SELECT * FROM {service}_trips WHERE {files})")
    return f"""
SELECT step, CAST({release} AS INTEGER) AS release, year, month, service_type, total_trips, total_revenue
FROM (SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, service_type,
             count(*) AS total_trips, {exact_sum_sql('total_amount')} AS total_revenue FROM ({fact}) GROUP BY 1, 2, 3)
CROSS JOIN (VALUES {steps}) s(step)"""


PUBLISH_WAREHOUSE_RELEASES_SQL = (
    _release_sql(1, "regexp_extract(source_file, '_([0-9]{4}-[0-9]{2})', 1) < '2020-07'", "(1), (3)")
    + " UNION ALL " + _release_sql(2, "true", "(2)"))
