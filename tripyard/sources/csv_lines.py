"""Parse CSV lines of the monthly trip files, with per-line validation.

Input is a DataFrame of numbered lines ``(file_name, line_number, line)`` (see
``text_lines``).  Line 1 of each file is its header.  Values are split on commas;
a trailing carriage return is ignored and blank lines are skipped.

Malformed lines are never silently altered: a value that does not parse as its
column's type, or a line with more values than its header names, sends the whole line
to a quarantine frame with its file name, line number and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import GREEN_CSV_COLUMNS, YELLOW_CSV_COLUMNS, csv_kind

# A whole number, optionally written with a zero fraction (1 or 1.0, not 1.5).
INT_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
# A plain decimal number (no exponent, no NaN or text such as N/A).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# yyyy-MM-dd HH:mm:ss; the calendar check is done by the cast.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# The same shapes with the value to keep captured as group 1.
INT_CAPTURE = r"^([+-]?[0-9]+)(\.0*)?\z"
DECIMAL_CAPTURE = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\z"
TIMESTAMP_CAPTURE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def clean_text(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_values(text: Column) -> Column:
    return F.split(text, ",", -1)


def empty_to_null(value: Column) -> Column:
    return F.when(value != "", value)


def parse_value(value: Column, kind: str) -> tuple[Column, Column]:
    """``(typed value, well-formed flag)`` of a text value (null counts as well-formed).

    One anchored ``regexp_extract`` per value keeps only text of the right shape (an
    empty string otherwise) and one ``try_cast`` checks the range or calendar, so each
    column costs two small expressions in the generated code.
    """
    if kind == "int":
        typed = F.regexp_extract(value, INT_CAPTURE, 1).try_cast("bigint")
    elif kind == "timestamp":
        typed = F.regexp_extract(value, TIMESTAMP_CAPTURE, 1).try_cast("timestamp_ntz")
    elif kind == "double":
        typed = F.regexp_extract(value, DECIMAL_CAPTURE, 1).try_cast("double")
    else:
        typed = value
    return typed, value.isNull() | typed.isNotNull()


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names as written (carriage return removed)."""
    return lines.where(F.col("line_number") == 1).select(
        "file_name", split_values(clean_text(F.col("line"))).alias("names"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, with ``text`` and split ``values``."""
    text = clean_text(F.col("line"))
    return (
        lines.where(F.col("line_number") > 1)
        .withColumn("text", text).where(F.col("text") != "")
        .withColumn("values", split_values(F.col("text")))
    )


def with_headers(lines: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Data lines joined to their file's header.

    ``firsts`` are the files' first lines where the reader has them apart: a small stored
    table, so the planner can send it to the data lines.  Else they are sought in ``lines``.
    """
    return data_lines(lines).join(headers(lines if firsts is None else firsts), "file_name")


def _typed_and_flagged(df: DataFrame, columns: list[str], too_many: Column,
                       validate: bool = True,
                       store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """From a frame holding raw text values ``_r{i}`` per column, type each value and
    flag malformed lines.  Raw values, typed values and the flag are built in separate
    projections so that each expression is generated once and the generated code stays
    small enough to compile.  With ``store`` the parsed lines are written there once, and
    both results read them."""
    raw = df.select("file_name", "line_number", "line", too_many.alias("_many"),
                    *[F.col(f"_r{i}") for i in range(len(columns))])
    typed_cols, ok_cols = [], []
    for i, c in enumerate(columns):
        value, good = (parse_value(F.col(f"_r{i}"), csv_kind(c)) if validate
                       else (F.col(f"_r{i}"), F.lit(True)))
        typed_cols.append(value.alias(c))
        ok_cols.append(good.alias(f"_ok{i}"))
    typed = raw.select("file_name", "line_number", "line", "_many", *typed_cols, *ok_cols)
    bad = F.col("_many")
    for i in range(len(columns)):
        bad = bad | ~F.col(f"_ok{i}")
    flagged = typed.select("file_name", "line_number", F.when(bad, F.col("line")).alias("line"),
                           *columns, bad.alias("_bad"))
    if store:
        flagged.write.parquet(store)
        flagged = df.sparkSession.read.parquet(store)
    rows = flagged.where(~F.col("_bad")).select("file_name", "line_number", *columns)
    quarantine = flagged.where(F.col("_bad")).select("file_name", "line_number", "line")
    return rows, quarantine


def bind_by_header(lines: DataFrame, columns: list[str], firsts: DataFrame | None = None,
                   store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Bind values by header name (any case) to ``columns``, typed by ``csv_kind``.

    A column missing from a header is null; header columns not in ``columns`` are
    ignored; missing tail values are null.  Returns ``(rows, quarantine)``: rows are
    ``file_name, line_number, *columns``; the quarantine is ``file_name, line_number,
    line`` of malformed lines.
    """
    df = with_headers(lines, firsts).withColumn(
        "_lower", F.transform("names", lambda n: F.lower(n)))
    raws = []
    for i, c in enumerate(columns):
        idx = F.array_position("_lower", c.lower()).cast("int")
        raws.append(empty_to_null(F.when(idx > 0, F.try_element_at("values", idx)))
                    .alias(f"_r{i}"))
    df = df.select("file_name", "line_number", "line", "values", "names", *raws)
    return _typed_and_flagged(df, columns, F.size("values") > F.size("names"),
                              store=store)


def bind_by_position(lines: DataFrame, columns: list[str], validate: bool = True,
                     store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Bind values by position, whatever the header says.  Values after the last
    column are ignored; missing tail values are null.  With ``validate``, values are
    typed by ``csv_kind`` and unparseable lines go to the quarantine; otherwise all
    values stay text."""
    df = data_lines(lines)
    raws = [empty_to_null(F.try_element_at("values", F.lit(i + 1))).alias(f"_r{i}")
            for i in range(len(columns))]
    df = df.select("file_name", "line_number", "line", *raws)
    return _typed_and_flagged(df, columns, F.lit(False), validate, store)


def long_form(lines: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """One row per data line and header column, every value as text: ``file_name,
    line_number, column_name, value`` (null when empty or missing)."""
    df = with_headers(lines, firsts)
    exploded = df.select("file_name", "line_number", "values",
                         F.posexplode("names").alias("pos", "column_name"))
    return exploded.select(
        "file_name", "line_number", "column_name",
        empty_to_null(F.try_element_at("values", (F.col("pos") + 1).cast("int")))
        .alias("value"),
    )


def inferred_types(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """The type that fits all values of each file's columns: ``file_name, position,
    column_name, inferred_type, filled_values``.

    The first of bigint, double (an exponent is allowed), timestamp and string that fits;
    null for a column without values.  Every data line counts, malformed ones too.
    """
    names = headers(firsts).select(
        "file_name", F.posexplode("names").alias("_at", "column_name"))
    # Values beyond the header meet no column in the join below.
    value = F.col("_value")
    values = data_lines(lines).select("file_name", F.posexplode("values").alias("_at", "_value")).where(value != "")
    fits = {
        "bigint": value.rlike(r"^[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
        "timestamp": value.rlike(TIMESTAMP_PATTERN) & value.try_cast("timestamp_ntz").isNotNull(),
    }
    found = values.groupBy("file_name", "_at").agg(
        F.count(F.lit(1)).alias("_filled"), *[F.bool_and(fit).alias(f"_{kind}") for kind, fit in fits.items()])
    kind = F.when(F.col("_filled").isNull(), F.lit(None).cast("string"))
    for name in fits:
        kind = kind.when(F.col(f"_{name}"), name)
    return names.join(found, ["file_name", "_at"], "left").select(
        "file_name", (F.col("_at") + 1).alias("position"), "column_name",
        kind.otherwise("string").alias("inferred_type"),
        F.coalesce("_filled", F.lit(0)).cast("bigint").alias("filled_values"))


def _declared_sql(columns: list[str]) -> str:
    return ", ".join(f"'{c.lower()}'" for c in columns)


def _sql_literal(pattern: str) -> str:
    """A regex as the body of a Spark SQL string literal (backslashes escaped)."""
    return pattern.replace("\\", "\\\\")


def _kind_check_sql(name: str, value: str, declared: list[str]) -> str:
    """SQL: true when ``value`` is well formed for header column ``name``."""
    ints = [c for c in declared if csv_kind(c) == "int"]
    stamps = [c for c in declared if csv_kind(c) == "timestamp"]
    doubles = [c for c in declared if csv_kind(c) == "double"]
    return (
        f"({value} IS NULL OR {value} = '' OR CASE "
        f"WHEN lower({name}) IN ({_declared_sql(ints)}) THEN "
        f"({value} RLIKE '{_sql_literal(INT_PATTERN)}' AND try_cast(regexp_extract({value}, "
        f"'^([+-]?[0-9]+)', 1) AS bigint) IS NOT NULL) "
        f"WHEN lower({name}) IN ({_declared_sql(stamps)}) THEN "
        f"({value} RLIKE '{_sql_literal(TIMESTAMP_PATTERN)}' AND try_cast({value} AS timestamp_ntz) "
        f"IS NOT NULL) "
        f"WHEN lower({name}) IN ({_declared_sql(doubles)}) THEN "
        f"({value} RLIKE '{_sql_literal(DECIMAL_PATTERN)}' AND try_cast({value} AS double) IS NOT NULL) "
        f"ELSE true END)"
    )


def validate_lines(lines: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Every malformed data line, checked against its own header and the declared
    types of its service (by file name prefix): ``file_name, line_number, reason,
    column_name, line``.  ``reason`` is 'too_many_values', or 'bad_value' with the
    first header column (in header order) whose value does not parse."""
    df = with_headers(lines, firsts)
    checks = {}
    for service, declared in (("yellow", YELLOW_CSV_COLUMNS), ("green", GREEN_CSV_COLUMNS)):
        ok = _kind_check_sql("names[i - 1]", "try_element_at(values, i)", declared)
        checks[service] = F.expr(
            f"filter(sequence(1, size(names)), i -> NOT {ok})")
    failing = (F.when(F.col("file_name").startswith("yellow_"), checks["yellow"])
               .when(F.col("file_name").startswith("green_"), checks["green"]))
    first = F.try_element_at(failing, F.lit(1))
    too_many = F.size("values") > F.size("names")
    out = df.select(
        "file_name", "line_number", "line",
        F.when(too_many, "too_many_values").when(first.isNotNull(), "bad_value")
        .alias("reason"),
        F.when(~too_many, F.try_element_at("names", first)).alias("column_name"),
    )
    return out.where(F.col("reason").isNotNull()).select(
        "file_name", "line_number", "reason", "column_name", "line")


def external_table_sql(name: str, glob: str, columns: list[str]) -> str:
    """SQL that declares temporary view ``name`` over the text files matching
    ``glob``: header skipped, values bound by position to ``columns`` as text.

    The view stores the query, not a file list, so every query of the view lists the
    folder again and sees files added after the declaration.
    """
    cols = ",\n  ".join(
        f"nullif(try_element_at(v, {i + 1}), '') AS `{c}`" for i, c in enumerate(columns))
    return f"""
CREATE OR REPLACE TEMPORARY VIEW {name} AS
WITH raw AS (
  SELECT _metadata.file_path AS file_path, _metadata.file_name AS file_name,
         _metadata.file_block_start AS block_start,
         monotonically_increasing_id() AS row_id, value AS line
  FROM text.`{glob}` WITH ('lineSep' = '\\n')
),
blocks AS (
  SELECT file_path, block_start, count(*) AS n, min(row_id) AS first_id
  FROM raw GROUP BY file_path, block_start
),
offsets AS (
  SELECT file_path, block_start, first_id,
         coalesce(sum(n) OVER (PARTITION BY file_path ORDER BY block_start
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset
  FROM blocks
),
numbered AS (
  SELECT r.file_name, o.offset + r.row_id - o.first_id + 1 AS line_number,
         regexp_replace(r.line, '\\r$', '') AS text
  FROM raw r JOIN offsets o ON r.file_path = o.file_path AND r.block_start = o.block_start
)
SELECT file_name, line_number,
  {cols}
FROM (SELECT file_name, line_number, split(text, ',', -1) AS v
      FROM numbered WHERE line_number > 1 AND text <> '')
"""


def declare_external_table(spark: SparkSession, name: str, glob: str,
                           columns: list[str]) -> DataFrame:
    """Declare ``name`` over the files matching ``glob`` (no data is copied) and return
    a query of it."""
    spark.sql(external_table_sql(name, glob, columns))
    return spark.table(name)
