"""Readers of delivered files: typed Parquet months, datasets, month selection, seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.session import hadoop_fs


def read_typed_parquet(spark: SparkSession, paths: list[str], schema: StructType,
                       file_column: str | None = None) -> DataFrame:
    """Monthly Parquet files conformed to ``schema``.

    Files of one service drift between months (a code stored as long in one month and
    as double in another; an all-null column written with no type).  Reading them with
    one schema fails, so each group of files with the same physical schema is read
    natively, cast to the declared types (missing columns become typed nulls), and the
    groups are unioned by name.  ``file_column`` adds each row's file name under that name.
    """
    groups: dict[str, list[str]] = {}
    for path in paths:
        groups.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    out = None
    for group in groups.values():
        df = spark.read.parquet(*group)
        cols = [(F.col(f.name) if f.name in df.columns else F.lit(None))
                .cast(f.dataType).alias(f.name) for f in schema.fields]
        if file_column:
            cols.append(F.col("_metadata.file_name").alias(file_column))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def read_dataset(spark: SparkSession, uri: str, view: str | None = None) -> DataFrame:
    """A Parquet folder on any Hadoop file system, with partition columns recovered
    from ``key=value`` folders; registered as a temporary view when ``view`` is given."""
    df = spark.read.parquet(uri)
    if view:
        df.createOrReplaceTempView(view)
    return df


def month_paths(spark: SparkSession, root: str, service: str, year: int,
                months: list[int] | None = None, suffix: str = "*") -> list[str]:
    """Existing files of the chosen months (1-12, default all): a month that was
    never delivered is skipped rather than failing the read."""
    out = []
    for m in months or range(1, 13):
        pattern = f"{root.rstrip('/')}/{service}_tripdata_{year:04d}-{m:02d}{suffix}"
        fs, jpath = hadoop_fs(spark, pattern)
        found = fs.globStatus(jpath)
        if found:
            out.extend(sorted(s.getPath().toString() for s in found))
    return out


def read_months(spark: SparkSession, root: str, service: str, year: int,
                months: list[int] | None = None, schema: StructType | None = None) -> DataFrame:
    """One multi-path Parquet scan over the chosen months, tagged with ``source_file``
    (the file's base name)."""
    paths = month_paths(spark, root, service, year, months, ".parquet")
    if not paths:
        raise FileNotFoundError(f"no {service} files for {year} in {root}")
    if schema:
        return read_typed_parquet(spark, paths, schema, "source_file")
    return spark.read.parquet(*paths).withColumn("source_file", F.col("_metadata.file_name"))


def load_seed(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A lookup CSV with a header, read under declared column types.  Only empty fields
    are null: literal texts such as 'NA' and 'N/A' stay values."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", "")
            .option("mode", "FAILFAST").csv(path))


def read_inferred_csv(spark: SparkSession, paths: str | list[str],
                      infer: bool = False) -> DataFrame:
    """Header CSV with inferred column types, or with every value as text."""
    return spark.read.option("header", True).option("inferSchema", infer).csv(paths)
