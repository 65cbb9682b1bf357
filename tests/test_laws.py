"""Laws of the loads, layouts and streams: reruns, restarts and layouts change nothing."""

import os
import tempfile
import time
from pyspark.sql import functions as F
from tripyard.plans import layouts
from tripyard.session import fresh_dir
from tripyard.sources.tables import TripTables
from tripyard.streaming import jobs


def test_layouts_give_the_same_answers_and_prune(spark, small_root):
    raw = TripTables(spark, small_root).yellow
    answers = []
    for layout in ("plain", "partitioned", "clustered"):
        frame, col = layouts.raw_layout(spark, raw, "tpep_pickup_datetime", layout, ["VendorID"])
        v = sorted(r[0] if r[0] is not None else -1
                   for r in layouts.distinct_vendors_in_range(frame, col).collect())
        n = layouts.vendor_trips_in_range(frame, col).first()[0]
        answers.append((v, n))
        if col is not None:
            plan = layouts.vendor_trips_in_range(frame, col)._jdf.queryExecution() \
                .executedPlan().toString()
            assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert answers[0] == answers[1] == answers[2]


def test_fact_table_is_partitioned_by_month_and_prunes(spark, small_root):
    fact = layouts.write_time_partitioned_fact_job(spark, small_root)
    months = fact.select("pickup_month").distinct().count()
    pruned = fact.where(F.col("pickup_month") == F.lit("2020-01-01").cast("date"))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and months >= 24


def _arrivals(spark, root, service):
    raw = spark.read.parquet(f"{root}/{service}_trips.parquet")
    folder = tempfile.mkdtemp(prefix=f"arrivals-{service}-")
    files = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    return raw, folder, files


def _deliver(raw, folder, files, start):
    for i, f in enumerate(files):
        path = os.path.join(folder, f.replace(".csv", ""))
        raw.where(F.col("source_file") == f).coalesce(1).write.parquet(path + "-tmp")
        part = [p for p in os.listdir(path + "-tmp") if p.startswith("part-")][0]
        os.rename(os.path.join(path + "-tmp", part), path + ".parquet")
        os.utime(path + ".parquet", (start + i, start + i))


def test_stream_state_saves_only_changes_unless_told_otherwise(spark):
    changes, count = jobs.ROCKSDB_SETTINGS
    spark.conf.unset(changes)
    spark.conf.set(count, "true")
    try:
        jobs.prefer_rocksdb(spark)
        assert (spark.conf.get(changes), spark.conf.get(count)) == ("true", "true")
    finally:
        spark.conf.unset(count)


def test_quality_counters_restart_equal_batch_counts(spark, small_root):
    raw, folder, files = _arrivals(spark, small_root, "yellow")
    stamp = time.time() - 10000
    _deliver(raw, folder, files[:10], stamp)
    out, ckpt = fresh_dir(spark, "q_out"), fresh_dir(spark, "q_ckpt")
    jobs.start_quality_counters(spark, folder, raw.schema, out, ckpt).awaitTermination()
    _deliver(raw, folder, files[10:], stamp + 100)
    jobs.start_quality_counters(spark, folder, raw.schema, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_snapshot(spark, out, jobs.QUALITY_SCHEMA).collect())
    expected = sorted(tuple(r) for r in jobs.quality_counters(raw).collect())
    assert got == expected


def test_month_partition_filter_keeps_the_first_month(spark, small_root):
    import datetime as dt

    from tripyard.operators.aggregates import date_range_filter
    fact = layouts.write_time_partitioned_fact_job(spark, small_root)
    start, end = dt.date(2019, 6, 15), dt.date(2019, 7, 10)
    pruned = date_range_filter(fact, "pickup_datetime", start, end, "pickup_month", "month")
    plain = date_range_filter(fact, "pickup_datetime", start, end)
    assert pruned.count() == plain.count() > 0
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_approx_distinct_keys_within_five_percent(spark, small_root, odd_root):
    from tripyard.plans import profiles
    from tripyard.plans.warehouse import Warehouse
    from tripyard.schemas import TRIP_KEY
    for root in (small_root, odd_root):
        approx = profiles.approx_distinct_trip_keys_job(spark, root)
        union = Warehouse(spark, root).trips_union()
        exact = union.groupBy(
            F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"),
            "service_type").agg(F.countDistinct(F.struct(*TRIP_KEY)).alias("exact"),
                                F.count(F.lit(1)).alias("n"))
        joined = approx.join(exact, ["year", "month", "service_type"], "full")
        assert joined.where(F.col("exact").isNull() | F.col("approx_trip_keys").isNull()).count() == 0
        assert joined.where(F.col("rows") != F.col("n")).count() == 0
        worst = joined.select(F.max(F.abs(F.col("approx_trip_keys") / F.col("exact") - 1))).first()[0]
        assert worst <= 0.05


def test_month_counts_restart_equal_batch_counts(spark, small_root):
    from tripyard.plans.warehouse import Warehouse
    folders, schemas, stamp = {}, {}, time.time() - 20000
    for service in ("yellow", "green"):
        raw, folder, files = _arrivals(spark, small_root, service)
        _deliver(raw, folder, files[:7], stamp)
        folders[service], schemas[service] = folder, raw.schema
    out, ckpt = fresh_dir(spark, "m_out"), fresh_dir(spark, "m_ckpt")
    jobs.start_month_counts(spark, folders, schemas, out, ckpt).awaitTermination()
    for service in ("yellow", "green"):
        raw, _, files = _arrivals(spark, small_root, service)
        _deliver(raw, folders[service], files[7:], stamp + 100)
    jobs.start_month_counts(spark, folders, schemas, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_snapshot(spark, out, jobs.MONTH_COUNTS_SCHEMA).collect())
    union = Warehouse(spark, small_root).trips_union()
    expected = sorted(tuple(r) for r in union.groupBy(
        F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"),
        "service_type").agg(F.count(F.lit(1)).alias("trips")).collect())
    assert got == expected
