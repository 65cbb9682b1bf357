"""Code-to-label expressions.  Each builds a CASE expression, evaluated inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meter vendor codes and names; any other code (or null) has no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

# Trip type codes of green trips (yellow trips are always street hails).
TRIP_TYPES = {1: "Street-hail", 2: "Dispatch"}

# Store-and-forward flag values.
STORE_AND_FWD = {"Y": "Store and forward trip", "N": "Direct trip"}

# Rate codes: (rate_code_id, rate_code_description, rate_code_group).
RATE_CODES = [
    (1, "Standard rate", "Standard"),
    (2, "JFK", "Airport"),
    (3, "Newark", "Airport"),
    (4, "Nassau or Westchester", "Outer zone"),
    (5, "Negotiated fare", "Special"),
    (6, "Group ride", "Special"),
    (99, "Unknown", "Unknown"),
]
RATE_CODE_GROUPS = ["Standard", "Airport", "Outer zone", "Special", "Unknown"]


def _case(col: Column, mapping: dict, otherwise=None) -> Column:
    expr = None
    for code, label in mapping.items():
        expr = (F.when(col == F.lit(code), F.lit(label)) if expr is None
                else expr.when(col == F.lit(code), F.lit(label)))
    return expr.otherwise(F.lit(otherwise).cast("string"))


def vendor_name(col: Column | str) -> Column:
    """Vendor name for a vendor code; null for unknown codes and null."""
    return _case(F.col(col) if isinstance(col, str) else col, VENDOR_NAMES)


def trip_type_description(col: Column | str) -> Column:
    """'Street-hail', 'Dispatch', else 'Unknown' (null included)."""
    c = F.col(col) if isinstance(col, str) else col
    return _case(c.cast("int"), TRIP_TYPES, "Unknown")


def store_and_fwd_description(col: Column | str) -> Column:
    """Label of the upper-cased, untrimmed flag: ' N' and null are 'Unknown'."""
    c = F.col(col) if isinstance(col, str) else col
    return _case(F.upper(c.cast("string")), STORE_AND_FWD, "Unknown")
