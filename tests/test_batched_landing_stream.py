"""First arrivals of a stream do not depend on how many files a batch holds."""

import os

from tripyard.session import fresh_dir
from tripyard.streaming.jobs import start_batched_landing_stream
from tripyard.streaming.sinks import FirstArrivalSink

COLUMNS = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
           "PULocationID bigint, DOLocationID bigint, fare_amount double, source_file string")


def test_every_batch_size_and_a_restart_give_the_same_rows(spark, tmp_path):
    # The trips are made up for the test: vendors by file, 1 and 9 repeated within and across files.
    files = {"a.csv": [1, 2, 2], "b.csv": [2, 3, 1, None], "c.csv": [None, 9, 9, 3], "d.csv": [9, 1]}

    def deliver(folder, names):
        for name in names:
            rows = [(v, None, None, 5, 6, float(i), name) for i, v in enumerate(files[name])]
            spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{folder}")
            for f in os.listdir(tmp_path / folder):
                if f.startswith("part-") and f not in seen:
                    seen[f] = 1_600_000_000 + len(seen)
                    os.utime(tmp_path / folder / f, (seen[f], seen[f]))

    def load(folder, target, checkpoint, size):
        schema = spark.read.parquet(f"{tmp_path}/{folder}").schema
        start_batched_landing_stream(
            spark, f"{tmp_path}/{folder}", schema, target, checkpoint, size).awaitTermination()
        return sorted((str(r.VendorID), r.filename) for r in spark.read.parquet(target).collect())

    seen = {}
    expected = [("1", "a.csv"), ("2", "a.csv"), ("3", "b.csv"), ("9", "c.csv"), ("None", "b.csv")]
    deliver("all", files)
    for size in (1, 3, None):
        assert load("all", fresh_dir(spark, "first"), fresh_dir(spark, "first_ckpt"), size) == expected
    target, checkpoint = fresh_dir(spark, "first"), fresh_dir(spark, "first_ckpt")
    deliver("parts", ["a.csv", "b.csv"])
    load("parts", target, checkpoint, None)
    deliver("parts", ["c.csv", "d.csv"])
    assert load("parts", target, checkpoint, None) == expected


def test_rows_are_sorted_only_where_their_keys_meet(spark, tmp_path):
    spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "id long, file string").write.parquet(f"{tmp_path}/in")
    firsts = FirstArrivalSink(str(tmp_path), "id", "file", []).firsts(spark.read.parquet(f"{tmp_path}/in"))
    assert sorted(map(tuple, firsts.collect())) == [(1, "a"), (2, "c")]
    plan = firsts._jdf.queryExecution().sparkPlan().toString() + firsts._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan.split("Exchange hashpartitioning")[-1]
