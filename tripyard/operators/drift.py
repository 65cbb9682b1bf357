"""Quantiles of delivered files from stored sketches.

A file is summed up once, in a few kilobytes for each measure.  Sketches of earlier files are
merged, so that a new file is compared with all of them without reading them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Entries kept by a sketch: ranks are off by about 0.3 percent, far below the 1 percent promised.
SKETCH_SIZE = 1200
SHARES = {"typical": 0.5, "high": 0.9}


def file_sketches(rows: DataFrame, measures: list[str]) -> DataFrame:
    """One row per file and measure: source_file, measure, filled_values and a quantile ``sketch``.

    Nulls and NaN are left out; a file without values has a null sketch.
    """
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    value = F.when(~F.isnan("v.value"), F.col("v.value"))
    return rows.select("source_file", values.alias("v")).groupBy("source_file", F.col("v.measure").alias("measure")).agg(
        F.count(value).alias("filled_values"),
        F.when(F.count(value) > 0, F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE))).alias("sketch"))


def _quantiles(sketch: Column, suffix: str = "") -> list[Column]:
    return [F.when(sketch.isNotNull(), F.kll_sketch_get_quantile_double(sketch, F.lit(share))).alias(f"{name}{suffix}")
            for name, share in SHARES.items()]


def drift_report(sketches: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Median and 0.9 quantile of each file beside those of all files with smaller names.

    ``drifted`` files differ from these in one of the two by more than ``tolerance`` of its value.
    """
    earlier = Window.partitionBy("measure").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    # Few rows, one per file: each merges the small sketches before it.
    merged = F.kll_merge_agg_double("sketch").over(earlier)
    held = F.count("sketch").over(earlier) > 0
    out = sketches.withColumn("_before", F.when(held, merged)).select(
        "source_file", "measure", "filled_values", *_quantiles(F.col("sketch")), *_quantiles(F.col("_before"), "_before"))
    far = [F.coalesce(F.abs(F.col(n) - F.col(f"{n}_before")) > tolerance * F.abs(f"{n}_before"), F.lit(False)) for n in SHARES]
    return out.withColumn("drifted", far[0] | far[1])
