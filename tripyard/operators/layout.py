"""Table layouts: time partitioning, clustering and publishing to the catalog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.measures import month_start
from tripyard.session import list_dirs


#: Compression of stored tables: ids and other texts of digits take half the space that they do in Parquet's usual one.
COMPRESSION = "zstd"


def add_time_partition(df: DataFrame, ts: str, grain: str = "month",
                       name: str | None = None) -> tuple[DataFrame, str]:
    """Add the date partition column for ``ts``: the first day of its month or its date."""
    if grain == "month":
        name = name or f"{ts.split('_')[0]}_month"
        return df.withColumn(name, month_start(ts)), name
    if grain == "day":
        name = name or f"{ts.split('_')[0]}_date"
        return df.withColumn(name, F.to_date(ts)), name
    raise ValueError(f"unknown grain {grain!r}; expected 'month' or 'day'")


def cluster(df: DataFrame, partition_by: list[str], cluster_by: list[str],
            num_partitions: int | None = None) -> DataFrame:
    """Spread rows over write tasks, then sort inside tasks.

    With cluster columns, tasks get ranges of the partition and cluster columns: a busy month
    is split where its cluster values change, and each file holds few of them, so a filter on
    a cluster column skips the other files by their min/max statistics.  Without cluster
    columns a ``rebalance`` on the partition columns splits busy months without sampling the
    input.  Adaptive execution merges small tasks; ``num_partitions`` fixes their number.
    """
    keys = [*partition_by, *cluster_by]
    if not keys:
        return df
    if cluster_by:
        # The hash splits a range whose rows all have the same keys.
        ranges = [*keys, F.xxhash64(*df.columns)]
        out = df.repartitionByRange(*([num_partitions] if num_partitions else []), *ranges)
    elif num_partitions:
        out = df.repartition(num_partitions, *partition_by)
    else:
        out = df.hint("rebalance", *partition_by)
    return out.sortWithinPartitions(*keys)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      cluster_by: list[str] | None = None, mode: str = "errorifexists",
                      max_records_per_file: int = 5_000_000) -> None:
    """Write Parquet partitioned by ``partition_by`` and clustered by ``cluster_by``."""
    out = cluster(df, partition_by, cluster_by or [])
    writer = out.write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_table(spark: SparkSession, df: DataFrame, name: str, path: str,
                  partition_by: list[str] | None = None,
                  cluster_by: list[str] | None = None,
                  observe: tuple[Observation, list[Column]] | None = None,
                  finish: Callable[[DataFrame], DataFrame] | None = None, dealt: bool = False) -> DataFrame:
    """Replace catalog table ``name`` with ``df``, stored at the fresh folder ``path``.

    The new data is written in full to its own folder; only then is the old definition
    dropped and the name pointed at the new folder.  Readers never see a half-written
    table, though between the drop and the create the name is briefly absent (Parquet
    tables have no atomic replace).  Nothing is deleted: the earlier version's folder is
    left to the storage's retention rules.

    ``observe`` counts metrics while the rows are written.  ``finish`` adds columns that follow
    from others after the rows are dealt out, so that they are not moved.  With ``dealt`` the rows
    come from a table with the same layout and are only sorted where they lie.
    """
    keys = [*(partition_by or []), *(cluster_by or [])]
    out = df.sortWithinPartitions(*keys) if dealt else cluster(df, partition_by or [], cluster_by or [])
    if finish:
        out = finish(out)
    if observe:
        # After the rows are dealt out: a sample taken for that, or a repeated stage, counts nothing twice.
        out = out.observe(observe[0], *observe[1])
    writer = out.write.format("parquet").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if partition_by and not list_dirs(spark, path):
        # Without rows there are no partition folders to take the columns from.
        spark.catalog.createTable(name, path=path, source="parquet", schema=out.schema)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    if partition_by and list_dirs(spark, path):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view: it stays lazy over its inputs."""
    df.createOrReplaceTempView(name)
    return df
