"""tripyard: a monthly taxi-trip warehouse built from composable Spark DataFrame operators.

The package loads monthly trip files, cleans and unions the yellow and green services,
deduplicates them into a star schema, builds revenue and zone reports and checks data
quality.  Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one logical plan per job and can push filters and projections down to the scans.

Sub-packages:

* ``sources``   - readers: Parquet tables, text lines of CSV files, JSON feed pages, seeds.
* ``functions`` - column expressions: code descriptions, row keys, durations, exact rounding.
* ``operators`` - DataFrame -> DataFrame building blocks: staging, union, dedup, joins,
  aggregates, data checks, merges and layouts.
* ``plans``     - the composed jobs (warehouse, landing loads, lake, file checks, reports).
* ``streaming`` - Structured Streaming versions of the loads and counters.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
