"""Durations, month keys and exactly rounded aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval with no time zone
    involved, so a daylight-saving change never alters the result.
    """
    return (_c(end) - _c(start)).cast("interval second").cast("bigint")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed minutes, truncated toward zero (59 s is 0, 86,459 s is 1440)."""
    return (_c(end) - _c(start)).cast("interval minute").cast("bigint")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def exact_sum(col: Column | str, places: int = 2) -> Column:
    """Sum in decimal arithmetic, rounded half away from zero, returned as double."""
    return F.round(F.sum(_c(col).cast("decimal(38,9)")), places).cast("double")


def exact_mean(col: Column | str, places: int = 2) -> Column:
    """Mean of the non-null values in decimal arithmetic, rounded half away from zero.

    The sum is held as decimal(28,9) and divided by the count as decimal(20,0), which
    keeps 19 fractional digits before the final rounding, so no half-cent case is lost
    to an intermediate rounding.  Null when the group has no value.
    """
    c = _c(col).cast("decimal(28,9)")
    total = F.sum(c).cast("decimal(28,9)")
    count = F.count(c).cast("decimal(20,0)")
    return F.round(F.when(count > 0, total / count), places).cast("double")


def mean_of(total: Column, count: Column, places: int = 2) -> Column:
    """Mean from an exact total and the number of its values, rounded as :func:`exact_mean` does."""
    mean = total.cast("decimal(28,9)") / count.cast("decimal(20,0)")
    return F.round(F.when(count > 0, mean), places).cast("double")
