"""Joins: size-checked dimension enrichment and count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is joined by a
    shuffle instead, where adaptive execution can still switch strategy at run time.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def enrich_with_dimension(fact: DataFrame, dim: DataFrame, fk: str, pk: str,
                          prefix: str, attributes: list[str],
                          max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left join ``dim`` on ``fact[fk] == dim[pk]`` and add its attributes as
    ``{prefix}{attribute}``.  Unmatched and null keys keep the row with null attributes."""
    side = dim.select(
        F.col(pk).alias("_dim_key"),
        *[F.col(a).alias(f"{prefix}{a}") for a in attributes],
    )
    side = bounded_broadcast(side, max_rows)
    return fact.join(side, fact[fk] == side["_dim_key"], "left").drop("_dim_key")


def reconcile_counts(summary: DataFrame, detail: DataFrame, keys: list[str],
                     count_col: str, summary_name: str, detail_name: str) -> DataFrame:
    """Rows of ``summary`` whose ``count_col`` differs from the number of ``detail`` rows
    with the same keys.  The detail is aggregated before the join, so the join sees one
    row per group instead of every detail row."""
    counted = detail.groupBy(*keys).agg(F.count(F.lit(1)).alias(detail_name))
    joined = summary.select(*keys, F.col(count_col).alias(summary_name)).join(
        counted, keys, "left"
    )
    return (
        joined.withColumn(detail_name, F.coalesce(F.col(detail_name), F.lit(0)))
        .withColumn("difference", F.col(summary_name) - F.col(detail_name))
        .where(F.col("difference") != 0)
    )
