"""Deliveries that are easy to lose: old time stamps, corrected months, compressed files,
broken pages, and moves that fail."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from tripyard.functions.keys import surrogate_key
from tripyard.operators.layout import publish_table, write_partitioned
from tripyard.plans import files, products
from tripyard.session import fresh_dir, rename
from tripyard.sources.files import read_months
from tripyard.streaming.jobs import file_stream

HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance"


def trip(vendor, day=1):
    return f"{vendor},2020-03-{day:02d} 10:00:00,2020-03-{day:02d} 10:20:00,1.5"


def test_stream_takes_files_with_old_time_stamps(spark, tmp_path):
    source, out, state = tmp_path / "in", tmp_path / "out", tmp_path / "state"
    for n, age_days in enumerate([0, 30]):
        spark.range(n, n + 1).coalesce(1).write.mode("append").parquet(str(source))
        for f in source.glob("part-*"):
            if not f.name.startswith("part-old") and age_days:
                os.utime(f, (1_500_000_000, 1_500_000_000))
        stream = file_stream(spark, str(source), spark.range(1).schema)
        stream.writeStream.trigger(availableNow=True).option("checkpointLocation", str(state)).start(
            str(out), format="parquet").awaitTermination()
    assert {r.id for r in spark.read.parquet(str(out)).collect()} == {0, 1}


def test_compressed_and_corrected_months(spark, tmp_path):
    first = tmp_path / "yellow_tripdata_2020-03_0.csv.gz"
    first.write_bytes(gzip.compress("\n".join([HEADER, trip(1)]).encode()))
    lake = fresh_dir(spark, "lake_test")
    report = lambda: [(r.status, r["rows"]) for r in files.ingest_months(
        spark, str(tmp_path), lake, "yellow", [2020], [3]).collect()]
    assert report() == [("ok", 1)]
    first.write_bytes(gzip.compress("\n".join([HEADER, trip(1), trip(2)]).encode()))
    assert report() == [("exists", 0)]
    assert spark.read.parquet(f"{lake}/yellow").count() == 1


def test_failed_move_raises(spark, tmp_path):
    with pytest.raises(Exception):
        rename(spark, str(tmp_path / "missing"), str(tmp_path / "there"))


def test_product_pages_keep_nulls_numbers_and_broken_pages(spark):
    good = '{"products": [{"id": 1, "brand": null, "price": 1e7}, {"id": 2, "brand": "b", "price": "10.5"}, ' \
           '{"id": 3, "price": 2.25}, {"id": 4, "brand": "b", "price": "1e3"}, {"id": 5, "brand": "b", "price": true}]}'
    feeds = spark.createDataFrame(
        [(1, good), (2, "{broken"), (3, '{"products": [], "products": []}')], "doc_id long, body string")
    quarantine, out = fresh_dir(spark, "pages_test"), fresh_dir(spark, "products_test")
    prices = {r.product_id: r.price for r in products.read_product_records(feeds, quarantine).collect()}
    assert prices == {1: 1e7, 2: 10.5, 3: 2.25, 4: None, 5: None}
    assert {r.doc_id for r in spark.read.parquet(quarantine).collect()} == {2, 3}
    report = {r.brand: r.avg_price for r in products.products_report(spark, feeds, out).collect()}
    assert report == {None: 1e7, "b": 10.5, "N/A": 2.25}
    written = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert {"brand": None, "price": 1e7} in written and {"brand": "N/A", "price": 2.25} in written


def test_months_with_drifting_types_are_tagged(spark, tmp_path):
    for month, kind in ((1, "long"), (2, "double")):
        spark.range(2).select(F.col("id").cast(kind).alias("code")).coalesce(1).write.parquet(str(tmp_path / "w"), mode="overwrite")
        part = next((tmp_path / "w").glob("part-*.parquet"))
        part.rename(tmp_path / f"yellow_tripdata_2020-{month:02d}.parquet")
    schema = spark.createDataFrame([], "code double").schema
    rows = read_months(spark, str(tmp_path), "yellow", 2020, schema=schema).collect()
    assert {r.source_file for r in rows} == {f"yellow_tripdata_2020-0{m}.parquet" for m in (1, 2)}


def test_keys_tell_fractions_of_a_second_apart(spark):
    times = spark.sql("SELECT timestamp_ntz'2020-01-01 00:00:00.000001' t UNION ALL SELECT timestamp_ntz'2020-01-01 00:00:00'")
    assert times.select(surrogate_key(times, ["t"])).distinct().count() == 2


def test_empty_partitioned_table_can_be_published(spark):
    empty = spark.createDataFrame([], "a long, month date")
    assert publish_table(spark, empty, "empty_fact_test", fresh_dir(spark, "empty"), ["month"]).count() == 0


def test_filters_on_cluster_columns_skip_files(spark):
    rows = spark.range(40_000, numPartitions=8).select(
        (F.col("id") % 2).alias("month"), F.when(F.col("id") % 5 == 0, "green").otherwise("yellow").alias("service"),
        F.sha2(F.col("id").cast("string"), 256).alias("filler"))
    path = fresh_dir(spark, "clustered_test")
    # Small targets, as if the table were large.
    keys = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for key in keys:
        spark.conf.set(key, "64k")
    try:
        write_partitioned(rows, path, ["month"], ["service"])
    finally:
        for key in keys:
            spark.conf.unset(key)
    files_of = lambda df: df.select("_metadata.file_path").distinct().count()
    table = spark.read.parquet(path)
    assert files_of(table.where("service = 'green'")) <= files_of(table) / 2
