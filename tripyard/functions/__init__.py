"""Column expressions used by the operators.  None of them runs Python per row."""

from tripyard.functions.codes import (
    RATE_CODES,
    store_and_fwd_description,
    trip_type_description,
    vendor_name,
)
from tripyard.functions.keys import render_text, row_fingerprint, surrogate_key
from tripyard.functions.measures import (
    duration_minutes,
    elapsed_seconds,
    exact_mean,
    exact_sum,
    month_start,
)

__all__ = [
    "RATE_CODES",
    "duration_minutes",
    "elapsed_seconds",
    "exact_mean",
    "exact_sum",
    "month_start",
    "render_text",
    "row_fingerprint",
    "store_and_fwd_description",
    "surrogate_key",
    "trip_type_description",
    "vendor_name",
]
