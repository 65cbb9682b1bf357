"""Streaming loads and counters over trip files arriving in a folder.

Files are picked up in arrival order (modification time), one or a few per
micro-batch.  Every job keeps its progress in a checkpoint folder: restarting with the
same checkpoint continues after the last committed batch, so no file is lost or counted
twice.  ``available_now`` processes what has arrived and stops; otherwise the query
keeps running and polls for new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripyard.functions.keys import row_fingerprint
from tripyard.operators.profiles import RAW_NULL_COLUMNS, raw_invalid_rules, raw_key
from tripyard.operators.staging import stage_trips
from tripyard.operators.union import union_services
from tripyard.streaming.sinks import FirstArrivalSink, SnapshotSink

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A batch saves only its changes, and a new key is not looked up once more to count the keys.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state (such as every seen fingerprint) in RocksDB, on local
    disk with checkpointed increments, rather than on the JVM heap.  Left alone when the
    session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    for name, value in ROCKSDB_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def file_stream(spark: SparkSession, folder: str, schema: StructType,
                files_per_batch: int = 1) -> DataFrame:
    """New Parquet files of ``folder``, whatever their time stamps: copies often keep those
    of the original, and Spark would pass over files a week older than the newest."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(folder))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")


def start_landing_stream(spark: SparkSession, folder: str, schema: StructType,
                         target: str, checkpoint: str, service: str = "yellow",
                         available_now: bool = True) -> StreamingQuery:
    """Append the first arrival of each row fingerprint to the landing folder.

    One delivered file per micro-batch keeps arrival order; the seen fingerprints are
    streaming deduplication state, saved with the checkpoint.  The Parquet file sink
    commits each batch exactly once through its own log.
    """
    prefer_rocksdb(spark)
    stream = file_stream(spark, folder, schema, 1)
    keyed = stream.select(row_fingerprint(stream, raw_key(service)).alias("unique_row_id"),
                          *stream.columns)
    cols = [c for c in stream.columns if c != "source_file"]
    out = keyed.dropDuplicates(["unique_row_id"]).select(
        "unique_row_id", F.col("source_file").alias("filename"), *cols)
    writer = (out.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


def start_batched_landing_stream(spark: SparkSession, folder: str, schema: StructType, target: str,
                                 checkpoint: str, files_per_batch: int | None = None,
                                 service: str = "yellow", available_now: bool = True) -> StreamingQuery:
    """Append the first arrival of each row fingerprint, however many files a batch holds.

    Files must arrive in the order of their names (``source_file``); within a batch the
    smallest name comes first.
    """
    stream = file_stream(spark, folder, schema, files_per_batch or 1_000_000)
    key = raw_key(service)
    keyed = stream.select(row_fingerprint(stream, key).alias("unique_row_id"),
                          F.col("source_file").alias("filename"),
                          *[c for c in stream.columns if c != "source_file"])
    sink = FirstArrivalSink(target, "unique_row_id", "filename", key[1:3])
    writer = keyed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _trigger(writer, available_now).start()


def month_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Staged rows per pickup year, month and service (no deduplication, no lateness
    cut-off: a late row counts in its pickup month whenever it arrives)."""
    staged = union_services({s: stage_trips(df, s) for s, df in frames.items()})
    return staged.groupBy(
        F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"),
        "service_type",
    ).agg(F.count(F.lit(1)).alias("trips"))


def start_month_counts(spark: SparkSession, folders: dict[str, str],
                       schemas: dict[str, StructType], out: str, checkpoint: str,
                       files_per_batch: int = 4,
                       available_now: bool = True) -> StreamingQuery:
    """Running staged-trip counts per pickup month and service over both services'
    arriving files; a full snapshot of the counts is written after every batch."""
    frames = {s: file_stream(spark, folders[s], schemas[s], files_per_batch)
              for s in folders}
    writer = (month_counts(frames).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(SnapshotSink(out)))
    return _trigger(writer, available_now).start()


def quality_counters(raw: DataFrame) -> DataFrame:
    """Null and invalid-value counters per delivered file."""
    rules = raw_invalid_rules()
    return raw.groupBy("source_file").agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(n) for n, c in RAW_NULL_COLUMNS.items()],
        *[F.count(F.when(cond, 1)).alias(n) for n, cond in rules.items()],
    )


def start_quality_counters(spark: SparkSession, folder: str, schema: StructType,
                           out: str, checkpoint: str, files_per_batch: int = 4,
                           available_now: bool = True) -> StreamingQuery:
    writer = (quality_counters(file_stream(spark, folder, schema, files_per_batch))
              .writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(SnapshotSink(out)))
    return _trigger(writer, available_now).start()


MONTH_COUNTS_SCHEMA = "year int, month int, service_type string, trips bigint"
QUALITY_SCHEMA = (
    "source_file string, null_vendor bigint, null_pickup bigint, "
    "null_pickup_location bigint, null_total_amount bigint, negative_fare bigint, "
    "negative_total bigint, zero_or_negative_distance bigint, zero_passengers bigint"
)


def read_snapshot(spark: SparkSession, out: str, schema: str) -> DataFrame:
    return SnapshotSink(out).latest(spark, schema)


# DuckDB SQL stating the final results of the streaming counters (equal to the same
# counts over all rows, whatever the arrival batches were).
def _stream_sql() -> dict[str, str]:
    from tripyard.plans.warehouse import TRIPS_UNION_SQL
    return {
        "months": f"SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, "
                  f"CAST(month(pickup_datetime) AS INTEGER) AS month, service_type, "
                  f"count(*) AS trips FROM ({TRIPS_UNION_SQL}) GROUP BY 1, 2, 3",
        "quality": """
SELECT source_file,
       count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
       count(*) FILTER (WHERE PULocationID IS NULL) AS null_pickup_location,
       count(*) FILTER (WHERE total_amount IS NULL) AS null_total_amount,
       count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total,
       count(*) FILTER (WHERE trip_distance <= 0) AS zero_or_negative_distance,
       count(*) FILTER (WHERE passenger_count <= 0) AS zero_passengers
FROM yellow_trips GROUP BY 1
""",
    }


STREAM_MONTH_COUNTS_SQL = _stream_sql()["months"]
STREAM_QUALITY_COUNTERS_SQL = _stream_sql()["quality"]
