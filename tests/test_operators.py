"""Small operators: dimension enrichment, single relationship check, dataset read,
preview, unique and accepted-value checks.  The rows are made up for the test."""

import tempfile

from tripyard.operators.aggregates import preview
from tripyard.operators.joins import bounded_broadcast, enrich_with_dimension
from tripyard.operators.quality import (
    check_accepted_values,
    check_relationship,
    check_unique,
)
from tripyard.sources.files import read_dataset


def _frames(spark):
    fact = spark.createDataFrame([(1, 1), (2, 266), (3, None), (4, 1)],
                                 "trip bigint, zone bigint")
    zones = spark.createDataFrame([(1, "Airfield", "NA"), (2, "N/A", "Glen")],
                                  "location_id bigint, borough string, zone string")
    return fact, zones


def test_enrich_keeps_unmatched_rows(spark):
    fact, zones = _frames(spark)
    out = {r["trip"]: r for r in enrich_with_dimension(
        fact, zones, "zone", "location_id", "pickup_", ["borough", "zone"]).collect()}
    assert len(out) == 4
    assert out[1]["pickup_borough"] == "Airfield" and out[1]["pickup_zone"] == "NA"
    assert out[2]["pickup_borough"] is None and out[3]["pickup_zone"] is None


def test_bounded_broadcast_falls_back_for_large_sides(spark):
    _, zones = _frames(spark)
    assert bounded_broadcast(zones, max_rows=1) is zones


def test_single_relationship_check(spark):
    fact, zones = _frames(spark)
    rows = [tuple(r) for r in check_relationship(fact, "zone", zones, "location_id").collect()]
    assert rows == [(266, 1)]


def test_unique_and_accepted_values(spark):
    df = spark.createDataFrame([("y",), ("y",), ("N",), (None,), (None,), (" N",)], "f string")
    assert [tuple(r) for r in check_unique(df, "f").collect()] == [("y", 2)]
    bad = sorted(tuple(r) for r in check_accepted_values(df, "f", ["Y", "N"]).collect())
    assert bad == [(" N", 1), ("y", 2)]


def test_read_dataset_recovers_partitions(spark):
    folder = tempfile.mkdtemp(prefix="dataset-")
    spark.createDataFrame([(1, 2020, "green"), (2, 2020, "yellow")],
                          "n bigint, year int, service_type string") \
        .write.partitionBy("year", "service_type").parquet(f"{folder}/lake")
    df = read_dataset(spark, f"{folder}/lake", view="lake_view")
    assert set(df.columns) == {"n", "year", "service_type"}
    assert spark.sql("SELECT sum(n) FROM lake_view WHERE service_type = 'yellow'").first()[0] == 2


def test_preview_orders_nulls_first(spark):
    df = spark.createDataFrame([(2, "b"), (None, "z"), (1, "a"), (1, None)], "k bigint, v string")
    assert [tuple(r) for r in preview(df, 3).collect()] == [(None, "z"), (1, None), (1, "a")]
