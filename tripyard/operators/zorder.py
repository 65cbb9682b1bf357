"""Z-order: files that hold narrow ranges of several columns at once.

Sorting by two columns only lets filters on the first skip files.  Here each column is cut into
ranges with equally many rows, and the bits of a row's range numbers are interleaved, so that rows
near each other in all columns share files and a filter on any one column skips most of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

#: Each column is cut into two to this power of ranges.
BITS = 6


def _number(df: DataFrame, column: str) -> Column:
    """A number in the order of the column's values; of texts the first six bytes count."""
    kind = df.schema[column].dataType
    if isinstance(kind, StringType):
        start = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 6)), 12, "0")
        return F.conv(start, 16, 10).cast("double")
    if isinstance(kind, TimestampNTZType):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    if isinstance(kind, DateType):
        return F.unix_date(column).cast("double")
    if isinstance(kind, (NumericType, BooleanType, TimestampType)):
        return F.col(column).cast("double")
    raise TypeError(f"cannot order by {column!r} of type {kind.simpleString()}")


def zorder_key(df: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """The place of a row on the curve through the ranges of ``columns``; nulls come first.

    Reads the columns once for their quantiles, a few numbers each.
    """
    if len(columns) * bits > 62:
        raise ValueError("too many columns or bits for one key")
    parts = 1 << bits
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    numbers = [_number(df, c) for c in columns]
    ends = df.agg(*[F.percentile_approx(n, shares, 100 * parts).alias(f"_{i}") for i, n in enumerate(numbers)]).first()
    key = F.lit(0).cast("long")
    for i, number in enumerate(numbers):
        # Ranges of frequent values are one; the others are numbered without gaps.
        place = F.lit(0)
        for end in sorted(set(ends[i] or [])):
            place = place + F.when(number > end, 1).otherwise(0)
        place = F.coalesce(place, F.lit(0)).cast("long")
        for bit in range(bits):
            one = F.shiftright(place, bit).bitwiseAND(F.lit(1).cast("long"))
            key = key.bitwiseOR(F.shiftleft(one, bit * len(columns) + i))
    return key


def zorder(df: DataFrame, columns: list[str], files: int | None = None, bits: int = BITS) -> DataFrame:
    """``df`` dealt to write tasks along the curve and sorted in each; ``files`` fixes their number.

    Store an expensive ``df`` first, as it is read three times.
    """
    keyed = df.withColumn("_place", zorder_key(df, columns, bits))
    # The hash splits places with very many rows.
    ranges = ["_place", F.xxhash64(*df.columns)]
    return keyed.repartitionByRange(*([files] if files else []), *ranges).sortWithinPartitions("_place").drop("_place")
