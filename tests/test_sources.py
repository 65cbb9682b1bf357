"""File readers: schema drift, month selection, seeds and atomic conversion.

Every file here is made up for the test.
"""

import os
import tempfile

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tripyard.plans.files import MalformedFileError, csv_to_parquet
from tripyard.schemas import YELLOW_CSV_COLUMNS
from tripyard.sources.files import load_seed, read_months, read_typed_parquet


def test_read_typed_parquet_conforms_drifting_months(spark):
    folder = tempfile.mkdtemp(prefix="drift-")
    spark.createDataFrame([(1, 2)], "VendorID bigint, payment_type bigint").write.parquet(
        f"{folder}/green_tripdata_2020-01.parquet")
    spark.createDataFrame([(2, 1.0, None)], "VendorID bigint, payment_type double, ehail_fee int") \
        .write.parquet(f"{folder}/green_tripdata_2020-02.parquet")
    schema = StructType([StructField("VendorID", LongType()),
                         StructField("payment_type", DoubleType()),
                         StructField("ehail_fee", DoubleType())])
    df = read_typed_parquet(spark, [f"{folder}/green_tripdata_2020-01.parquet",
                                    f"{folder}/green_tripdata_2020-02.parquet"], schema)
    assert df.schema == schema
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2.0, None), (2, 1.0, None)]


def test_read_months_skips_missing_month(spark):
    folder = tempfile.mkdtemp(prefix="months-")
    for m in (1, 3):
        spark.createDataFrame([(m,)], "VendorID bigint").write.parquet(
            f"{folder}/yellow_tripdata_2020-{m:02d}.parquet")
    df = read_months(spark, folder, "yellow", 2020, [1, 2, 3])
    assert sorted(r["VendorID"] for r in df.collect()) == [1, 3]
    assert df.select("source_file").distinct().count() == 2


def test_seed_keeps_literal_na(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    with open(os.path.join(folder, "zones.csv"), "w") as fh:
        fh.write("locationid,borough,zone,service_zone\n1,EWR,Newark Airport,EWR\n"
                 "264,Unknown,NV,N/A\n265,N/A,NA,\n")
    schema = StructType([StructField("locationid", LongType()),
                         StructField("borough", StringType()),
                         StructField("zone", StringType()),
                         StructField("service_zone", StringType())])
    rows = {r["locationid"]: r for r in load_seed(spark, folder, schema).collect()}
    assert rows[265]["borough"] == "N/A" and rows[265]["zone"] == "NA"
    assert rows[265]["service_zone"] is None and rows[264]["service_zone"] == "N/A"


def test_csv_to_parquet_is_all_or_nothing(spark):
    folder = tempfile.mkdtemp(prefix="convert-")
    header = ",".join(YELLOW_CSV_COLUMNS)
    good = "1,2020-01-01 10:00:00,2020-01-01 10:10:00,1,1.5,1,N,1,2,1,10,0,0.5,0,0,0.3,10.8,2.5"
    with open(os.path.join(folder, "yellow_tripdata_2020-01.csv"), "w") as fh:
        fh.write(f"{header}\n{good}\n{good}\n")
    with open(os.path.join(folder, "yellow_tripdata_2020-02.csv"), "w") as fh:
        fh.write(f"{header}\n{good}\n{good.replace(',1.5,', ',N/A,')}\n")
    out = tempfile.mkdtemp(prefix="lake-")
    n = csv_to_parquet(spark, f"{folder}/yellow_tripdata_2020-01.csv", f"{out}/jan", "yellow")
    assert n == 2 and spark.read.parquet(f"{out}/jan").count() == 2
    with pytest.raises(MalformedFileError):
        csv_to_parquet(spark, f"{folder}/yellow_tripdata_2020-02.csv", f"{out}/feb", "yellow")
    assert not os.path.exists(f"{out}/feb")
