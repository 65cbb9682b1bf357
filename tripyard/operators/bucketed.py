"""Landing tables in the catalog, bucketed by row key and partitioned by month.

A load compares its rows with the table bucket by bucket: only the new rows are moved between
machines, never those of the table, and only the calendar months that the new rows have are read.
Its cost thus follows the size of the delivery, not that of the table.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.functions.measures import month_start
from tripyard.session import list_dirs, remove_own

#: Buckets of a new table.  A task handles one bucket of the months that a load touches, so large
#: tables need more: about one for each 10 million rows of a month.
BUCKETS = 16
DELIVERY, MONTH = "delivery", "trip_month"


class BucketedTable:
    """An insert-only catalog table of rows with a key, stored below ``path``.

    ``times`` are the time columns that the key covers, in its order: rows with equal keys have
    equal times, so a row's month (of its first non-null time) tells where its key can be.  Each
    load forms its own partitions, which the catalog shows only once all their files are there; a
    stopped load leaves nothing visible and can be repeated.  One load may run at a time.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, schema: StructType, times: list[str],
                 key: str = "unique_row_id", buckets: int = BUCKETS):
        self.spark, self.name, self.path, self.schema, self.key = spark, name, path, schema, key
        self.month = month_start(F.coalesce(*times)).cast("string")
        if not spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            spark.sql(f"""CREATE TABLE {name} ({columns}, {DELIVERY} string, {MONTH} string) USING parquet
                PARTITIONED BY ({DELIVERY}, {MONTH}) CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'""")
            if list_dirs(spark, path):
                spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self.buckets = self._bucket_count()

    def _bucket_count(self) -> int:
        found = self.spark.sql(f"DESCRIBE EXTENDED {self.name}").where("col_name = 'Num Buckets'").first()
        return int(found["data_type"])

    def read(self) -> DataFrame:
        """All rows, with the label of their load in ``delivery``."""
        return self.spark.table(self.name)

    def deliveries(self) -> list[str]:
        """Labels of the loads that added rows: one short text per load."""
        return [r[0] for r in self.read().select(DELIVERY).distinct().orderBy(DELIVERY).collect()]

    def new_rows(self, batch: DataFrame) -> DataFrame:
        """Rows of ``batch`` whose key the table lacks; repeats within the batch all stay.

        ``batch`` should be a stored table, as it is read three times.  The table's keys are
        streamed past those of the batch, which form a hash table per bucket, so that neither
        side of the table is moved or sorted.
        """
        dealt = batch.withColumn(MONTH, F.coalesce(self.month, F.lit(""))).repartition(self.buckets, self.key)
        # At most one short text per calendar month.
        months = [r[0] for r in dealt.select(MONTH).distinct().collect()]
        there = self.read().where(F.coalesce(MONTH, F.lit("")).isin(months)).select(self.key)
        keys = dealt.select(self.key).distinct().hint("shuffle_hash")
        known = there.join(keys, self.key, "left_semi").hint("shuffle_hash")
        return dealt.join(known, self.key, "left_anti")

    def load(self, batch: DataFrame, delivery: str) -> DataFrame:
        """Insert the rows of ``batch`` whose key is new, labelled ``delivery``; returns them.

        A label used before gets a number, such as ``march.csv~2``, so that a repeated or late
        delivery adds its new rows beside the earlier ones.
        """
        if not re.fullmatch(r"[\w.-]+", delivery):
            raise ValueError(f"a delivery's label holds letters, digits, '.', '_' and '-' only: {delivery!r}")
        stage = f"{self.path.rstrip('/')}-staging/{uuid.uuid4().hex[:12]}"
        batch.select(*self.schema.fieldNames()).write.parquet(stage)
        staged = self.spark.read.schema(self.schema).parquet(stage)
        # A folder that a stopped load left is not used again.
        used, label, number = set(list_dirs(self.spark, self.path)), delivery, 1
        while f"{DELIVERY}={label}" in used:
            number += 1
            label = f"{delivery}~{number}"
        view = f"_new_rows_{uuid.uuid4().hex[:12]}"
        self.new_rows(staged).withColumn(MONTH, F.nullif(MONTH, F.lit(""))).createOrReplaceTempView(view)
        columns = ", ".join(f"`{c}`" for c in self.schema.fieldNames())
        self.spark.sql(f"INSERT INTO {self.name} PARTITION ({DELIVERY} = '{label}', {MONTH}) "
                       f"SELECT {columns}, {MONTH} FROM {view}")
        self.spark.catalog.dropTempView(view)
        remove_own(self.spark, stage)
        return self.read().where(F.col(DELIVERY) == label).drop(DELIVERY, MONTH)
