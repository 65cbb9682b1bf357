"""Row keys: load fingerprints and the trip surrogate key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

# Marker that stands for a null key part in the surrogate key.
NULL_MARKER = "_null_"


def render_text(df: DataFrame, column: str) -> Column:
    """Render a value as key text: integers as digits, timestamps as
    ``yyyy-MM-dd HH:mm:ss``, fractional numbers in shortest form without trailing zeros
    or exponent (10, 1.5, -0.5).  Null stays null."""
    dtype = df.schema[column].dataType
    col = F.col(column)
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(col, TIMESTAMP_TEXT)
    if isinstance(dtype, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        # decimal(38,9) text always has a point and nine digits, so stripping trailing
        # zeros and then a bare point leaves the shortest plain form.
        text = col.cast("decimal(38,9)").cast("string")
        return F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")
    return col.cast("string")


def row_fingerprint(df: DataFrame, columns: list[str], binary: bool = True) -> Column:
    """MD5 of the rendered values joined with no separator, null as empty text.

    ``binary=True`` gives the 16-byte digest, otherwise 32 lower-case hex characters.
    Joining without a separator lets different rows share a fingerprint (zones 1 and 23
    against 12 and 3); that is the documented behaviour of these load keys.
    """
    text = F.concat(*[F.coalesce(render_text(df, c), F.lit("")) for c in columns])
    digest = F.md5(text)
    return F.unhex(digest) if binary else digest


def surrogate_key(df: DataFrame, columns: list[str]) -> Column:
    """Null-safe, delimited MD5 of a business key, as 32 lower-case hex characters.

    Unlike the load fingerprints it tells timestamps apart that differ by less than a second.
    """
    def text(column: str) -> Column:
        if isinstance(df.schema[column].dataType, (TimestampNTZType, TimestampType)):
            return F.col(column).cast("string")  # a fraction is written only if there is one
        return render_text(df, column)

    parts = [F.coalesce(text(c), F.lit(NULL_MARKER)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))
