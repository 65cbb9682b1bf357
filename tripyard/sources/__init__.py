"""Readers: the Parquet tables of a delivery folder, CSV text lines, JSON feeds, seeds."""

from tripyard.sources.tables import TripTables, read_table

__all__ = ["TripTables", "read_table"]
