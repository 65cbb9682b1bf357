"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of all rows is frequent; there are at most 1,000 such keys.
FREQUENT = 1000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of their ``lookup`` row; unmatched and null keys get nulls.

    ``lookup`` holds each non-null key of ``rows`` at most once, with the number of its rows in
    ``count``, which the result leaves out.  Frequent keys, whose number is bounded, are joined
    where their rows lie; only the other rows are shuffled by key, and none of their keys has
    many.  ``lookup`` should be a stored table, as it is read three times.
    """
    total = lookup.agg(F.sum("count")).first()[0] or 0
    often = F.col("count") * FREQUENT > total
    frequent = F.broadcast(lookup.where(often).drop("count").withColumn("_frequent", F.lit(True)))
    met = rows.join(frequent, key, "left")
    found = met.where(F.col("_frequent")).drop("_frequent")
    others = met.where(F.col("_frequent").isNull()).select(*rows.columns)
    return found.unionByName(others.join(lookup.where(~often).drop("count"), key, "left"))
