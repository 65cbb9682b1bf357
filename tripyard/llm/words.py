"""Words as every operator of this package counts them: runs of characters other than
ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAP = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAP), "")


def count_words(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")

