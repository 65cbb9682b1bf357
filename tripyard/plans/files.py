"""Jobs over raw monthly CSV files: typed and positional reads with quarantine, text
exploration, an external table, line validation and conversion to a Parquet lake.

Every job takes the folder holding the delivered files, named
``{service}_tripdata_{yyyy}-{mm}_{chunk}.csv``, plain or compressed (``.csv.gz``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import GREEN_CSV_COLUMNS, YELLOW_CSV_COLUMNS, service_columns
from tripyard.session import fresh_dir, hadoop_fs, list_dirs, path_exists, rename, use_utc
from tripyard.sources import csv_lines as csv
from tripyard.sources.text_lines import read_lines_and_firsts, read_text_lines


def service_glob(folder: str, service: str) -> str:
    return f"{folder.rstrip('/')}/{service}_tripdata_*.{{csv,csv.gz}}"


def read_typed_csv(spark: SparkSession, folder: str, quarantine_path: str | None = None,
                   service: str = "yellow") -> DataFrame:
    """Files of a service bound by header name under its typed schema.  Malformed lines are
    written to ``quarantine_path`` (file name, line number, line) when given."""
    use_utc(spark)
    lines, firsts = read_lines_and_firsts(spark, service_glob(folder, service))
    store = fresh_dir(spark, "parsed_lines") if quarantine_path else None
    rows, bad = csv.bind_by_header(lines, service_columns(service), firsts, store)
    if quarantine_path:
        bad.write.mode("append").parquet(quarantine_path)
    return rows


def read_typed_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_typed_csv(spark, folder, fresh_dir(spark, "quarantine_typed"))


def read_positional_csv(spark: SparkSession, folder: str,
                        quarantine_path: str | None = None) -> DataFrame:
    """Green files bound by position to the 20 green columns."""
    use_utc(spark)
    lines = read_text_lines(spark, service_glob(folder, "green"))
    store = fresh_dir(spark, "parsed_lines") if quarantine_path else None
    rows, bad = csv.bind_by_position(lines, GREEN_CSV_COLUMNS, store=store)
    if quarantine_path:
        bad.write.mode("append").parquet(quarantine_path)
    return rows


def read_positional_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_positional_csv(spark, folder, fresh_dir(spark, "quarantine_positional"))


def read_inferred_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """All files read with their own headers, every value as text, in long form."""
    return csv.long_form(*read_lines_and_firsts(spark, service_glob(folder, "*")))


def infer_trip_file_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """The type of every column of every file, which shows files that drift."""
    return csv.inferred_types(*read_lines_and_firsts(spark, service_glob(folder, "*")))


def external_trip_tables_job(spark: SparkSession, folder: str,
                             name: str = "yellow_trips_external") -> DataFrame:
    return csv.declare_external_table(spark, name, service_glob(folder, "yellow"),
                                      YELLOW_CSV_COLUMNS)


def validate_trip_files(spark: SparkSession, folder: str,
                        quarantine_path: str | None = None) -> DataFrame:
    """Every malformed line of every file with its reason; the lines themselves are
    kept in the quarantine table when ``quarantine_path`` is given."""
    bad = csv.validate_lines(*read_lines_and_firsts(spark, service_glob(folder, "*")))
    if quarantine_path:
        bad.write.mode("append").parquet(quarantine_path)
        bad = spark.read.parquet(quarantine_path)
    return bad.select("file_name", "line_number", "reason", "column_name")


def validate_trip_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_trip_files(spark, folder, fresh_dir(spark, "quarantine_lines"))


def with_file_month(df: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` named in ``file_name`` (``..._yyyy-mm_...``)."""
    pattern = r"_(\d{4})-(\d{2})"
    return (df.withColumn("year", F.regexp_extract("file_name", pattern, 1).cast("int"))
            .withColumn("month", F.regexp_extract("file_name", pattern, 2).cast("int")))


def _keep_files(lines: DataFrame, path: str) -> None:
    """Write the lines of each CSV file as one file of its name below ``path``, by year and month."""
    spark = lines.sparkSession
    name = F.regexp_replace("file_name", r"\.gz$", "").alias("name")
    parts = f"{path}-parts"
    (lines.select("line", "year", "month", name, "line_number").repartition("name")
     .sortWithinPartitions("year", "month", "name", "line_number").drop("line_number")
     .write.partitionBy("year", "month", "name").text(parts))
    fs, root = hadoop_fs(spark, parts)
    base, found = fs.makeQualified(root).toString(), fs.listFiles(root, True)
    while found.hasNext():
        part = found.next().getPath()
        if part.getName().startswith("part-"):
            year, month, file = part.getParent().toString()[len(base) + 1:].split("/")
            rename(spark, part.toString(), f"{path}/{year}/{month}/{file.partition('=')[2]}")


def ingest_months(spark: SparkSession, folder: str, lake: str, service: str,
                  years: list[int], months: list[int] | None = None,
                  keep_csv: bool = False) -> DataFrame:
    """Convert monthly CSV chunks to typed Parquet under ``lake`` and report per
    requested month: 'skip' (no chunk), 'error' (a malformed line; nothing written),
    'exists' (the lake has the month already; it stays as it is and nothing is written) or
    'ok' (rows written).

    All chunks are parsed in one distributed pass; a per-month aggregate decides the
    status; one write then stores every ok month, staged and renamed into
    ``{lake}/{service}/year=Y/month=M`` so that a month appears whole or not at all.
    With ``keep_csv`` the files of ok months are kept under ``{lake}/csv``, each under its own
    name and decompressed.
    """
    use_utc(spark)
    months = months or list(range(1, 13))
    columns = service_columns(service)
    lines, firsts = read_lines_and_firsts(spark, service_glob(folder, service))
    lines = with_file_month(lines)
    wanted = lines.where(F.col("year").isin(years) & F.col("month").isin(months))
    rows, bad = csv.bind_by_header(wanted, columns, firsts, fresh_dir(spark, "parsed_lines"))
    rows, bad = with_file_month(rows), with_file_month(bad)
    status = (
        wanted.groupBy("year", "month").agg(F.count(F.lit(1)).alias("_lines"))
        .join(bad.groupBy("year", "month").agg(F.count(F.lit(1)).alias("bad")),
              ["year", "month"], "left")
        .join(rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")),
              ["year", "month"], "left")
    )
    # One row per delivered month: small enough for the driver.
    found = {(r["year"], r["month"]): (r["bad"] or 0, r["n"] or 0) for r in status.collect()}
    there = {(y, m) for y, m in found
             if path_exists(spark, f"{lake.rstrip('/')}/{service}/year={y}/month={m}")}
    ok = [(y, m) for (y, m), (b, _) in found.items() if b == 0 and (y, m) not in there]
    if ok:
        ok_cond = None
        for y, m in ok:
            c = (F.col("year") == y) & (F.col("month") == m)
            ok_cond = c if ok_cond is None else ok_cond | c
        stage = f"{lake.rstrip('/')}/_staging/{uuid.uuid4().hex[:12]}"
        (rows.where(ok_cond).hint("rebalance", "year", "month")
         .write.partitionBy("year", "month").parquet(f"{stage}/{service}"))
        if keep_csv:
            _keep_files(wanted.where(ok_cond), f"{stage}/csv")
        for sub in [service] + (["csv"] if keep_csv else []):
            for ydir in list_dirs(spark, f"{stage}/{sub}"):
                for mdir in list_dirs(spark, f"{stage}/{sub}/{ydir}"):
                    dest = f"{lake.rstrip('/')}/{sub}/{ydir}/{mdir}"
                    if not path_exists(spark, dest):
                        rename(spark, f"{stage}/{sub}/{ydir}/{mdir}", dest)
        fs, jstage = hadoop_fs(spark, stage)
        fs.delete(jstage, True)
    report = []
    for y in years:
        for m in months:
            name = f"{service}_tripdata_{y:04d}-{m:02d}"
            if (y, m) not in found:
                report.append((y, m, name, "skip", 0))
            elif found[(y, m)][0] > 0:
                report.append((y, m, name, "error", 0))
            elif (y, m) in there:
                report.append((y, m, name, "exists", 0))
            else:
                report.append((y, m, name, "ok", int(found[(y, m)][1])))
    return spark.createDataFrame(
        report, "year int, month int, file string, status string, rows bigint")


def ingest_months_to_lake_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_months(spark, folder, fresh_dir(spark, "lake"), "yellow", [2019, 2020],
                         keep_csv=True)



class MalformedFileError(ValueError):
    """A delivered file holds lines that do not parse under its declared schema."""


def csv_to_parquet(spark: SparkSession, src: str, dst: str, service: str) -> int:
    """Convert the CSV file(s) at ``src`` to typed Parquet at ``dst``.

    The output is staged beside ``dst`` and renamed into place only when every line
    parsed, so a failed conversion leaves no partial output.  Returns the rows written;
    raises ``MalformedFileError`` naming the first bad line otherwise.
    """
    use_utc(spark)
    columns = service_columns(service)
    lines, firsts = read_lines_and_firsts(spark, src)
    rows, bad = csv.bind_by_header(lines, columns, firsts, fresh_dir(spark, "parsed_lines"))
    first_bad = bad.orderBy("file_name", "line_number").limit(1).collect()
    if first_bad:
        r = first_bad[0]
        raise MalformedFileError(f"{r['file_name']} line {r['line_number']} is malformed")
    stage = f"{dst.rstrip('/')}.staging-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(stage)
    written = spark.read.parquet(stage).count()
    rename(spark, stage, dst)
    return written
