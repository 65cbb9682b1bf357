"""Read text files as numbered lines: (file_name, line_number, line).

Spark's text reader splits large files into blocks that different tasks read, and it
does not number lines.  The line number is rebuilt without sending a file to one task:

1. each row gets ``monotonically_increasing_id()``; inside one block the ids are
   consecutive and increasing, because a task reads its blocks one after another;
2. a small aggregate counts rows per (file, block start) and keeps the first id;
3. a running sum over the blocks of each file, in block order, gives each block's
   first line number;
4. line number = block offset + (id - first id of the block) + 1.

Only the per-block table (one row per file block) is shuffled.  It is written first and read
back, so the planner knows its size and can send it to the line rows instead of shuffling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.session import fresh_dir

_SPLITS = "spark.sql.files.minPartitionNum"


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the files at ``paths`` (files, folders or globs), split on ``\\n`` only,
    so a carriage return stays part of its line for the parser to judge."""
    return read_lines_and_firsts(spark, paths)[0]


def read_lines_and_firsts(spark: SparkSession,
                          paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """The numbered lines, and apart from them the first line of each file."""
    if spark.conf.get(_SPLITS, None) is None:
        # By default the number of running cores decides where small inputs are split; the
        # blocks counted first must still be the same when an executor comes or goes.
        spark.conf.set(_SPLITS, str(spark.sparkContext.defaultParallelism))
    paths = [paths] if isinstance(paths, str) else list(paths)
    rows = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    stored = fresh_dir(spark, "file_blocks")
    _blocks(rows).write.parquet(stored)
    blocks = spark.read.parquet(stored)
    firsts = blocks.where("block_start = 0").select(
        "file_name", F.lit(1).cast("bigint").alias("line_number"), F.col("first_line").alias("line"))
    return _numbered(rows, blocks), firsts


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows of each file block, the lines before it, and the line that a file starts with."""
    first_line = F.min_by(F.when(F.col("block_start") == 0, F.col("line")), "row_id")
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.groupBy("file_path", "file_name", "block_start")
            .agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id"),
                 first_line.alias("first_line"))
            .withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))))


def _numbered(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Line numbers from the counted blocks; an error if files are no longer split alike."""
    place = F.col("row_id") - F.col("first_id")
    known = F.coalesce((place >= 0) & (place < F.col("n")), F.lit(False))
    number = F.when(known, F.col("offset") + place + 1).otherwise(
        F.raise_error(F.lit("files or their splits changed while lines were counted")))
    counted = blocks.select("file_path", "block_start", "offset", "first_id", "n")
    return rows.join(counted, ["file_path", "block_start"], "left").select(
        "file_name", number.cast("bigint").alias("line_number"), "line")
