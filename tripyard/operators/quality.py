"""Data checks.  Each check returns its violations; an empty result passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.joins import reconcile_counts


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` occurring more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull()).groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key tuples (null equal to null) occurring more than once, with their counts."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Values of ``col`` outside ``values`` (exact comparison), with counts; nulls pass."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame,
                       field: str) -> DataFrame:
    """Non-null ``child[col]`` values with no ``parent[field]``, with child row counts.

    The child is first reduced to one row per value, so the anti join compares
    distinct keys only; Spark broadcasts the parent's keys when their size is under the
    broadcast threshold (measured at run time under adaptive execution).
    """
    counted = (
        child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("value")).distinct()
    return counted.join(keys, "value", "left_anti")


def check_relationships_together(child: DataFrame,
                                 checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Several foreign-key checks of one child in a single pass.

    The child's key columns are stacked into ``(column_name, value)`` pairs and counted
    per pair (one scan, one shuffle of partial counts); the parents' distinct keys,
    tagged with the column they serve, are anti-joined once.  Returns ``column_name,
    value, occurrences`` for every orphan value.
    """
    cols = [c for c, _, _ in checks]
    stacked = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in cols)
    pairs = child.selectExpr(f"stack({len(cols)}, {stacked}) AS (column_name, value)")
    counted = (pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value")
               .agg(F.count(F.lit(1)).alias("occurrences")))
    parents = None
    for col, parent, field in checks:
        keys = parent.where(F.col(field).isNotNull()).select(
            F.lit(col).alias("column_name"), F.col(field).cast("bigint").alias("value"))
        parents = keys if parents is None else parents.unionByName(keys)
    parents = parents.distinct()
    return counted.join(parents, ["column_name", "value"], "left_anti")


def check_no_negative_measures(fact: DataFrame) -> DataFrame:
    return fact.where(
        (F.col("trip_distance") <= 0) | (F.col("fare_amount") < 0)
        | (F.col("total_amount") < 0) | (F.col("passenger_count") < 0)
    ).select("trip_id", "trip_distance", "fare_amount", "total_amount", "passenger_count")


def check_trip_duration(fact: DataFrame) -> DataFrame:
    return (
        fact.where((F.col("trip_duration") <= 0) | (F.col("trip_duration") > 1440))
        .groupBy("service_type")
        .agg(F.count(F.lit(1)).alias("trips_with_invalid_duration"))
    )


def check_mart_consistency(mart: DataFrame, fact: DataFrame) -> DataFrame:
    """Mart rows whose trip count differs from the fact's for the same month and service.
    Groups absent from the mart are not examined."""
    detail = fact.select(F.year("pickup_datetime").alias("year"),
                         F.month("pickup_datetime").alias("month"), "service_type")
    return reconcile_counts(mart, detail, ["year", "month", "service_type"],
                            "total_trips", "mart_trips", "fact_trips")


# Declared checks of the warehouse models.
NOT_NULL = {
    "dim_vendor": ["vendor_id", "vendor_name"],
    "dim_zones": ["location_id", "borough", "zone", "service_zone"],
    "dim_payment_type": ["payment_type_id", "payment_type_description"],
    "dim_rate_code": ["rate_code_id", "rate_code_description", "rate_code_group"],
    "fact_trips": ["trip_id", "vendor_id", "pickup_location_id", "dropoff_location_id",
                   "payment_type_id", "rate_code_id", "pickup_datetime",
                   "dropoff_datetime", "service_type"],
    "trips_union": ["service_type"],
}
UNIQUE = {
    "dim_vendor": "vendor_id",
    "dim_zones": "location_id",
    "dim_payment_type": "payment_type_id",
    "dim_rate_code": "rate_code_id",
    "fact_trips": "trip_id",
}
ACCEPTED = [
    ("dim_rate_code", "rate_code_group", ["Standard", "Airport", "Outer zone", "Special",
                                          "Unknown"]),
    ("fact_trips", "service_type", ["yellow", "green"]),
    ("trips_union", "service_type", ["yellow", "green"]),
]
RELATIONSHIPS = [
    ("fact_trips", "vendor_id", "dim_vendor", "vendor_id"),
    ("fact_trips", "pickup_location_id", "dim_zones", "location_id"),
    ("fact_trips", "dropoff_location_id", "dim_zones", "location_id"),
    ("fact_trips", "payment_type_id", "dim_payment_type", "payment_type_id"),
    ("fact_trips", "rate_code_id", "dim_rate_code", "rate_code_id"),
]

def not_null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """All not-null checks of one table in a single pass: one row per column."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, failures)") \
        .select(F.lit(table).alias("table_name"), F.lit("not_null").alias("check_name"),
                "column_name", F.lit("error").alias("severity"),
                F.col("failures").cast("bigint").alias("failures"))


def row_check_counts(df: DataFrame, table: str,
                     specs: list[tuple[str, str | None, str, Column]]) -> DataFrame:
    """Several row-level checks of one table in a single scan.

    ``specs`` holds ``(check_name, column_name, severity, violation condition)``; the
    result has one row per spec with the number of violating rows.
    """
    return _row_check_report(df.agg(*_row_check_metrics(specs)), table, specs)


def _row_check_metrics(specs: list[tuple[str, str | None, str, Column]]) -> list[Column]:
    return [F.count(F.when(cond, 1)).alias(f"_c{i}") for i, (_, _, _, cond) in enumerate(specs)]


def row_check_metrics(table: str) -> list[Column]:
    """Counts that the row-level checks of a table need, to be observed while it is written."""
    return _row_check_metrics(_row_specs(table))


def _row_check_report(counts: DataFrame, table: str,
                      specs: list[tuple[str, str | None, str, Column]]) -> DataFrame:
    rows = ", ".join(
        f"'{check}', {'NULL' if col is None else repr(col)}, '{sev}', `_c{i}`"
        for i, (check, col, sev, _) in enumerate(specs))
    return counts.selectExpr(
        f"stack({len(specs)}, {rows}) AS (check_name, column_name, severity, failures)"
    ).select(F.lit(table).alias("table_name"), "check_name",
             F.col("column_name").cast("string"), "severity",
             F.col("failures").cast("bigint"))


def _row_count(df: DataFrame, table: str, check: str, column: str | None,
               severity: str = "error") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"), F.lit(severity).alias("severity"),
        F.col("failures").cast("bigint"),
    )


def _row_specs(table: str) -> list[tuple[str, str | None, str, Column]]:
    specs = [("not_null", c, "error", F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    for t, col, values in ACCEPTED:
        if t == table:
            specs.append(("accepted_values", col, "error",
                          F.col(col).isNotNull() & ~F.col(col).isin(values)))
    if table == "fact_trips":
        specs.append(("no_negative_measures", None, "error",
                      (F.col("trip_distance") <= 0) | (F.col("fare_amount") < 0)
                      | (F.col("total_amount") < 0) | (F.col("passenger_count") < 0)))
        specs.append(("trip_duration", None, "error",
                      (F.col("trip_duration") <= 0) | (F.col("trip_duration") > 1440)))
    return specs


CHECK_ORDER = ["not_null", "unique", "accepted_values", "relationships",
               "no_negative_measures", "trip_duration", "mart_consistency"]


def run_checks(tables: dict[str, DataFrame],
               observed: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Evaluate the 37 declared checks: 21 not-null, 5 unique, 3 accepted values,
    5 relationships (warn) and the 3 model tests.

    Row-level checks of a table share one scan; the relationship checks share one
    aggregate of the fact's keys.  ``failures`` counts violating rows (for unique:
    duplicated values; for relationships: child rows without a parent).  ``status`` is
    'pass', 'warn' or 'fail'.  ``observed`` holds :func:`row_check_metrics` of tables that were
    counted while they were written; these are not scanned again for their row-level checks.
    """
    parts = []
    for table in ("dim_vendor", "dim_zones", "dim_payment_type", "dim_rate_code",
                  "fact_trips", "trips_union"):
        counts = (observed or {}).get(table)
        if counts is None:
            parts.append(row_check_counts(tables[table], table, _row_specs(table)))
        else:
            names = ", ".join(f"{name} bigint" for name in counts)
            one = tables[table].sparkSession.createDataFrame([tuple(counts.values())], names)
            parts.append(_row_check_report(one, table, _row_specs(table)))
    for table, col in UNIQUE.items():
        parts.append(_row_count(check_unique(tables[table], col), table, "unique", col))
    fact = tables["fact_trips"]
    orphans = check_relationships_together(
        fact, [(col, tables[parent], field) for _, col, parent, field in RELATIONSHIPS])
    per_column = orphans.groupBy("column_name").agg(F.sum("occurrences").alias("n"))
    checked = fact.sparkSession.createDataFrame(
        [(child, col) for child, col, _, _ in RELATIONSHIPS], "table_name string, column_name string")
    parts.append(checked.join(per_column, "column_name", "left").select(
        "table_name", F.lit("relationships").alias("check_name"), "column_name",
        F.lit("warn").alias("severity"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("failures")))
    parts.append(_row_count(check_mart_consistency(tables["mart_month_revenue"],
                                                   tables["fact_trips"]),
                            "mart_month_revenue", "mart_consistency", None))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn(
        "status",
        F.when(F.col("failures") == 0, "pass")
        .when(F.col("severity") == "warn", "warn").otherwise("fail"),
    )


def not_null_dims(tables: dict[str, DataFrame]) -> DataFrame:
    """The twelve not-null checks of the four dimensions, with failures and status."""
    parts = [not_null_counts(tables[t], t, NOT_NULL[t])
             for t in ("dim_vendor", "dim_zones", "dim_payment_type", "dim_rate_code")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def accepted_values_report(checks: list[tuple[str, DataFrame, str, list]]) -> DataFrame:
    """One row per check and failing value: table_name, column_name, value, occurrences."""
    parts = [check_accepted_values(df, col, values).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value",
        "occurrences") for table, df, col, values in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relationships_report(child: DataFrame, checks: list[tuple[str, DataFrame, str]],
                         severity: str = "warn") -> DataFrame:
    """Orphan values of several foreign keys of ``child``, with counts and severity."""
    return check_relationships_together(child, checks).select(
        "column_name", "value", "occurrences", F.lit(severity).alias("severity"))
