"""Keep one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, keys: list[str], order_by: list[Column | str]) -> DataFrame:
    """The first row per key in ``order_by`` order (nulls in a key compare equal).

    Spark plans ``row_number() == 1`` with a partial window group limit before the
    shuffle, so repeated keys are thinned on the map side; the shuffle is by the key
    hash, which spreads evenly because the key is nearly unique.
    """
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_row", F.row_number().over(w))
        .where(F.col("_row") == 1)
        .drop("_row")
    )
