"""CSV line parsing, line numbering of real files, and JSON records.

The lines and feed pages below are made up for the test, including the malformed ones.
"""

import json
import os
import tempfile

from tripyard.plans.products import avg_price_by_brand, product_records
from tripyard.schemas import YELLOW_CSV_COLUMNS
from tripyard.sources import csv_lines as csv
from pyspark.sql import functions as F
from tripyard.sources.json_records import explode_records, project_with_default
from tripyard.plans import files
from tripyard.sources.files import read_inferred_csv
from tripyard.sources.text_lines import read_lines_and_firsts, read_text_lines

HEADER = ",".join(YELLOW_CSV_COLUMNS)
GOOD = "1,2020-01-01 10:00:00,2020-01-01 10:10:00,1.0,1.5,1,N,1,23,1,10,0,0.5,0,0,0.3,12.8,2.5"


def lines_frame(spark, files):
    rows = [(name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def test_bind_by_header_and_quarantine(spark):
    files = {
        "yellow_tripdata_2020-01_0000.csv": [
            HEADER + "\r", GOOD + "\r", "", GOOD.replace(",1.0,", ",1.5,"),
            GOOD + ",9", GOOD.replace("10,0,0.5", "N/A,0,0.5"),
            GOOD.replace("2020-01-01 10:10:00", "2020-02-30 10:10:00"),
            "2,2020-01-01 11:00:00",
        ],
        "yellow_tripdata_2020-02_0000.csv": ["vendorid,tpep_pickup_datetime", "2,2020-02-01 00:00:00"],
    }
    rows, bad = csv.bind_by_header(lines_frame(spark, files), YELLOW_CSV_COLUMNS)
    got = {(r["file_name"], r["line_number"]): r for r in rows.collect()}
    assert sorted(got) == [("yellow_tripdata_2020-01_0000.csv", 2),
                           ("yellow_tripdata_2020-01_0000.csv", 8),
                           ("yellow_tripdata_2020-02_0000.csv", 2)]
    first = got[("yellow_tripdata_2020-01_0000.csv", 2)]
    assert first["passenger_count"] == 1 and first["congestion_surcharge"] == 2.5
    short = got[("yellow_tripdata_2020-01_0000.csv", 8)]
    assert short["VendorID"] == 2 and short["tpep_dropoff_datetime"] is None
    partial = got[("yellow_tripdata_2020-02_0000.csv", 2)]
    assert partial["VendorID"] == 2 and partial["fare_amount"] is None
    assert sorted(r["line_number"] for r in bad.collect()) == [4, 5, 6, 7]


def test_validate_reasons(spark):
    files = {"green_tripdata_2020-01_0000.csv": ["VendorID,lpep_pickup_datetime,trip_distance",
                                                  "1.5,2020-01-01 00:00:00,1", "1,bad,x",
                                                  "1,2020-01-01 00:00:00,1,4", "1,,"]}
    out = {r["line_number"]: (r["reason"], r["column_name"])
           for r in csv.validate_lines(lines_frame(spark, files)).collect()}
    assert out == {2: ("bad_value", "VendorID"), 3: ("bad_value", "lpep_pickup_datetime"),
                   4: ("too_many_values", None)}


def test_long_form(spark):
    files = {"green_tripdata_2020-01_0000.csv": ["A,b\r", "1,", "2,3,4", ""]}
    rows = sorted(tuple(r) for r in csv.long_form(lines_frame(spark, files)).collect())
    assert rows == [("green_tripdata_2020-01_0000.csv", 2, "A", "1"),
                    ("green_tripdata_2020-01_0000.csv", 2, "b", None),
                    ("green_tripdata_2020-01_0000.csv", 3, "A", "2"),
                    ("green_tripdata_2020-01_0000.csv", 3, "b", "3")]


def test_line_numbers_of_split_files(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    lines = [f"row {i}" + ("\r" if i % 3 == 0 else "") for i in range(1, 20001)]
    with open(os.path.join(folder, "big.csv"), "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "small.csv"), "w", newline="") as fh:
        fh.write("h\n\nx\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = {r["line_number"]: r["line"] for r in got if r["file_name"] == "big.csv"}
    assert len(big) == 20000 and all(big[i + 1] == line for i, line in enumerate(lines))
    small = sorted((r["line_number"], r["line"]) for r in got if r["file_name"] == "small.csv")
    assert small == [(1, "h"), (2, ""), (3, "x")]


def _feeds(spark):
    pages = [
        {"products": [{"id": 1, "title": "a", "brand": "Acme", "price": 10.5, "tags": ["x"]},
                      {"id": 2, "brand": None, "price": "3.25", "tags": []},
                      {"id": 3, "price": "cheap"}], "total": 3},
        {"products": []},
        {"products": [{"id": 1, "brand": "Acme", "price": 11.5}, {"id": 4, "brand": " Acme"}]},
    ]
    return spark.createDataFrame([(i, json.dumps(p)) for i, p in enumerate(pages)],
                                 "doc_id bigint, body string")


def test_product_records(spark):
    rows = sorted(tuple(r) for r in product_records(_feeds(spark))
                  .select("doc_id", "item_index", "product_id", "brand", "price").collect())
    assert rows == [(0, 0, 1, "Acme", 10.5), (0, 1, 2, None, 3.25), (0, 2, 3, None, None),
                    (2, 0, 1, "Acme", 11.5), (2, 1, 4, " Acme", None)]


def test_projection_default_and_brand_report(spark):
    items = explode_records(_feeds(spark), "body", "products")
    projected = project_with_default(items, "record", ["brand", "price"]).select(
        F.try_variant_get("brand", "$", "string").alias("brand"),
        "price", F.try_variant_get("price", "$", "string").alias("price_text"))
    got = sorted((r["brand"] or "<null>", r["price_text"] or "<null>") for r in projected.collect())
    assert ("N/A", "cheap") in got and ("<null>", "3.25") in got and (" Acme", "N/A") in got
    report = [tuple(r) for r in avg_price_by_brand(projected).collect()]
    assert report[0] == ("Acme", 11.0)
    assert dict(report)[None] == 3.25 and dict(report)["N/A"] is None


def test_external_table_splits_on_line_feeds_only(spark, tmp_path):
    body = "\n".join([HEADER, GOOD.replace(",N,", ",N\rY,"), GOOD + "\r", "", GOOD])
    (tmp_path / "yellow_tripdata_2020-01_0.csv").write_bytes(body.encode())
    table = files.external_trip_tables_job(spark, str(tmp_path), "external_test")
    got = {r.line_number: (r.store_and_fwd_flag, r.congestion_surcharge) for r in table.collect()}
    assert got == {2: ("N\rY", "2.5"), 3: ("N", "2.5"), 5: ("N", "2.5")}


def test_lines_are_not_shuffled_to_be_numbered_and_bound(spark, tmp_path):
    (tmp_path / "yellow_tripdata_2020-01_0.csv").write_text("\n".join([HEADER, GOOD, GOOD]))
    lines, firsts = read_lines_and_firsts(spark, str(tmp_path))
    rows, _ = csv.bind_by_header(lines, YELLOW_CSV_COLUMNS, firsts)
    assert rows.count() == 2
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and plan.count("BroadcastHashJoin") >= 2


def test_inferred_types(spark, tmp_path):
    (tmp_path / "trips.csv").write_text(HEADER + "\n" + GOOD + "\n")
    kinds = dict(read_inferred_csv(spark, str(tmp_path), infer=True).dtypes)
    assert (kinds["VendorID"], kinds["trip_distance"], kinds["store_and_fwd_flag"]) == ("int", "double", "string")
    assert kinds["tpep_pickup_datetime"].startswith("timestamp")
    assert set(dict(read_inferred_csv(spark, str(tmp_path)).dtypes).values()) == {"string"}
