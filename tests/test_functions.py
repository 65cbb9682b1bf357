"""Column functions: key rendering, durations, exact rounding and code labels.

The values below are made up for the test.
"""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tripyard.functions import (
    duration_minutes,
    exact_mean,
    render_text,
    row_fingerprint,
    store_and_fwd_description,
    trip_type_description,
    vendor_name,
)


def test_render_numbers_and_times(spark):
    df = spark.createDataFrame(
        [(10.0, 1.5, -0.5, 250000.0, dt.datetime(2020, 1, 1, 10, 0), 7)],
        "a double, b double, c double, d double, t timestamp_ntz, i bigint")
    row = df.select(*[render_text(df, c).alias(c) for c in df.columns]).first()
    assert tuple(row) == ("10", "1.5", "-0.5", "250000", "2020-01-01 10:00:00", "7")


def test_fingerprint_joins_without_separator(spark):
    t = dt.datetime(2020, 1, 1, 10, 0)
    df = spark.createDataFrame([(1, t, 1, 23), (1, t, 12, 3), (None, t, 1, 23)],
                               "v bigint, t timestamp_ntz, a bigint, b bigint")
    fps = [r[0] for r in df.select(row_fingerprint(df, ["v", "t", "a", "b"])).collect()]
    assert fps[0] == fps[1] and fps[0] != fps[2]
    assert len(fps[0]) == 16


def test_duration_truncates_and_ignores_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([
            (dt.datetime(2020, 1, 2, 10, 0, 30), dt.datetime(2020, 1, 2, 10, 1, 29)),
            (dt.datetime(2020, 1, 3, 10, 0), dt.datetime(2020, 1, 4, 10, 0, 59)),
            (dt.datetime(2020, 1, 3, 10, 0), dt.datetime(2020, 1, 3, 9, 58, 1)),
            (dt.datetime(2020, 3, 8, 1, 50), dt.datetime(2020, 3, 8, 2, 10)),
        ], "p timestamp_ntz, d timestamp_ntz")
        got = [r[0] for r in df.select(duration_minutes("p", "d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [0, 1440, -1, 20]


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(decimal.Decimal("2.345"),), (decimal.Decimal("2.345"),),
                                (decimal.Decimal("-1.005"),)], "x decimal(38,9)")
    assert df.agg(exact_mean("x")).first()[0] == 1.23
    one = spark.createDataFrame([(decimal.Decimal("-1.005"),)], "x decimal(38,9)")
    assert one.agg(exact_mean("x")).first()[0] == -1.01
    empty = spark.createDataFrame([(None,)], "x decimal(38,9)")
    assert empty.agg(exact_mean("x")).first()[0] is None


def test_code_labels(spark):
    df = spark.createDataFrame([(1, 1, "y"), (2, 2, " N"), (4, None, None), (5, 3, "N")],
                               "v bigint, t bigint, f string")
    rows = df.select(vendor_name("v"), trip_type_description("t"),
                     store_and_fwd_description("f")).collect()
    assert [tuple(r) for r in rows] == [
        ("Creative Mobile Technologies", "Street-hail", "Store and forward trip"),
        ("VeriFone Inc.", "Dispatch", "Unknown"),
        ("Unknown/Other", "Unknown", "Unknown"),
        (None, "Unknown", "Direct trip"),
    ]
    assert df.select(F.lit(1)).count() == 4
