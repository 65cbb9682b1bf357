"""Access to the raw tables of one delivery folder (one Parquet dataset per table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; Parquet keeps the column types of the delivery."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class TripTables:
    """Lazily opened raw tables under ``root``.

    Opening a table only reads its footer; the scans run when a job acts, and Catalyst
    prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def yellow(self) -> DataFrame:
        return self.table("yellow_trips")

    @cached_property
    def green(self) -> DataFrame:
        return self.table("green_trips")

    def raw(self, service: str) -> DataFrame:
        if service == "yellow":
            return self.yellow
        if service == "green":
            return self.green
        raise ValueError(f"unknown service {service!r}; expected 'yellow' or 'green'")

    @cached_property
    def zones(self) -> DataFrame:
        return self.table("taxi_zones")

    @cached_property
    def payment_types(self) -> DataFrame:
        return self.table("payment_types")

    @cached_property
    def file_lines(self) -> DataFrame:
        return self.table("tripfile_lines")

    @cached_property
    def product_feeds(self) -> DataFrame:
        return self.table("product_feeds")
