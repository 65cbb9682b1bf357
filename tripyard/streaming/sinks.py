"""Restart-safe sinks: snapshots of streaming aggregates, and first arrivals of rows.

In complete output mode every micro-batch carries the whole current result.  Each one
is written to its own folder ``epoch=<batch id>``, staged and then renamed into place,
so a replayed batch (after a failure between the write and the checkpoint commit) finds
its folder and writes nothing twice.  Readers take the newest complete snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.operators.merge import merge_insert_only, same_months
from tripyard.session import list_dirs, path_exists, remove_own, rename


class SnapshotSink:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dest = f"{self.path}/epoch={batch_id:012d}"
        if path_exists(spark, dest):
            return
        stage = f"{self.path}/_staging/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(stage)
        rename(spark, stage, dest)

    def latest(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        epochs = [d for d in list_dirs(spark, self.path) if d.startswith("epoch=")]
        if not epochs:
            if schema is None:
                raise FileNotFoundError(f"no snapshot under {self.path}")
            return spark.createDataFrame([], schema)
        return spark.read.parquet(f"{self.path}/{max(epochs)}")


class FirstArrivalSink:
    """Appends the rows whose ``key`` no earlier batch had, one per key: that of the smallest
    ``order``.

    Each batch has a folder of its own, staged and then renamed into place, so a replayed
    batch adds nothing.  ``times`` are time columns that the key covers; only stored rows of
    the batch's months are compared.
    """

    def __init__(self, path: str, key: str, order: str, times: list[str]):
        self.path, self.key, self.order, self.times = path.rstrip("/"), key, order, times

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dest = f"{self.path}/batch={batch_id:012d}"
        if path_exists(spark, dest):
            return
        stage = f"{self.path}/_staging/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        self.firsts(batch).write.parquet(f"{stage}/firsts")
        firsts = spark.read.schema(batch.schema).parquet(f"{stage}/firsts")
        if any(d.startswith("batch=") for d in list_dirs(spark, self.path)):
            known = same_months(self.read(spark, batch.schema), firsts, self.times)
            firsts = merge_insert_only(known, firsts, self.key)
            firsts.write.parquet(f"{stage}/new")
            rename(spark, f"{stage}/new", dest)
        else:
            rename(spark, f"{stage}/firsts", dest)
        remove_own(spark, stage)

    def firsts(self, batch: DataFrame) -> DataFrame:
        """The first row of each key.  Rows are sorted only after they are dealt out by key: a task
        that reads a packed file would hold many times its size."""
        place = F.row_number().over(Window.partitionBy(self.key).orderBy(self.order))
        return batch.repartition(self.key).withColumn("_place", place).where(F.col("_place") == 1).drop("_place")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path).select(*schema.fieldNames())
