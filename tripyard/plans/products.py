"""Product catalogue feed pages: records, projection with defaults, price report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.measures import exact_mean
from tripyard.session import fresh_dir
from tripyard.sources.json_records import (
    explode_records,
    field,
    number,
    project_with_default,
    unparsed,
)
from tripyard.sources.tables import TripTables


def product_records(feeds: DataFrame) -> DataFrame:
    """One row per product of each fetched page (repeated products stay)."""
    items = explode_records(feeds, "body", "products", keep=["doc_id"])
    rec = F.col("record")
    return items.select(
        "doc_id",
        F.col("item_index").cast("int").alias("item_index"),
        field(rec, "id", "bigint").alias("product_id"),
        field(rec, "title", "string").alias("title"),
        field(rec, "category", "string").alias("category"),
        field(rec, "brand", "string").alias("brand"),
        number(field(rec, "price", "variant"), "double").alias("price"),
        field(rec, "tags", "array<string>").alias("tags"),
    )


def price_history(records: DataFrame) -> DataFrame:
    """Periods in which the price of a product held: product_id, valid_from, valid_to, price, times_seen.

    ``records`` have product_id, fetched_at, doc_id, item_index and price; nulls in product_id or
    price play no part.  Of several at one time that with the highest doc_id and item_index
    counts.  A period ends when the next begins; the last has no end.
    """
    seen = records.dropna(subset=["product_id", "price"]).groupBy("product_id", "fetched_at").agg(
        F.max_by("price", F.struct("doc_id", "item_index")).alias("price"))
    by_time = Window.partitionBy("product_id").orderBy("fetched_at")
    starts = ~F.lag("price").over(by_time).eqNullSafe(F.col("price"))
    periods = seen.withColumn("_start", starts).withColumn("_period", F.count_if("_start").over(by_time)).groupBy(
        "product_id", "_period").agg(
        F.min("fetched_at").alias("valid_from"), F.any_value("price").alias("price"), F.count(F.lit(1)).alias("times_seen"))
    return periods.select(
        "product_id", "valid_from", F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from")).alias("valid_to"),
        "price", "times_seen")


def avg_price_by_brand(projected: DataFrame) -> DataFrame:
    """Exact mean price per projected brand, rounded half away from zero, highest
    first; a brand with no numeric price has a null average."""
    return (
        projected.groupBy("brand").agg(exact_mean(number(F.col("price"), "decimal(38,9)")).alias("avg_price"))
        .orderBy(F.col("avg_price").desc_nulls_last(), F.col("brand").asc_nulls_last())
    )


def products_report(spark: SparkSession, feeds: DataFrame, out_path: str,
                    columns: list[str] | None = None, default: str = "N/A") -> DataFrame:
    """Project the chosen fields with a default for absent keys, write the projected
    records as JSON lines to ``out_path`` and report the average price per brand over
    what was written."""
    columns = columns or ["brand", "price"]
    items = explode_records(feeds, "body", "products")
    projected = project_with_default(items, "record", columns, default)
    projected.write.option("ignoreNullFields", False).json(out_path)
    kinds = {"brand": "string"}
    written = spark.read.schema(
        ", ".join(f"`{c}` {kinds.get(c, 'variant')}" for c in columns)).json(out_path)
    return avg_price_by_brand(written)


def read_product_records(feeds: DataFrame, quarantine_path: str) -> DataFrame:
    """Products of all pages; pages that do not parse are kept at ``quarantine_path``."""
    unparsed(feeds, "body").write.mode("append").parquet(quarantine_path)
    return product_records(feeds)


def product_price_history_job(spark: SparkSession, root: str) -> DataFrame:
    """When each product had which price, over all fetches of the catalogue."""
    feeds = TripTables(spark, root).product_feeds
    records = read_product_records(feeds, fresh_dir(spark, "quarantine_feeds"))
    return price_history(records.join(feeds.select("doc_id", "fetched_at"), "doc_id"))


def read_product_records_job(spark: SparkSession, root: str) -> DataFrame:
    return read_product_records(
        TripTables(spark, root).product_feeds, fresh_dir(spark, "quarantine_pages"))


def products_json_report_job(spark: SparkSession, root: str) -> DataFrame:
    return products_report(spark, TripTables(spark, root).product_feeds,
                           fresh_dir(spark, "products_json"))


# DuckDB SQL stating the product records and the brand report.
_ITEMS_SQL = """
SELECT doc_id, CAST(i - 1 AS INTEGER) AS item_index, arr[i] AS p
FROM (SELECT doc_id, CAST(json_extract(body, '$.products') AS JSON[]) AS arr
      FROM product_feeds), range(1, len(arr) + 1) r(i)
"""
_PRICE_TEXT = "json_extract_string(p, '$.price')"
_DECIMAL_TEXT_SQL = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"

READ_PRODUCT_RECORDS_SQL = f"""
SELECT doc_id, item_index, TRY_CAST(json_extract(p, '$.id') AS BIGINT) AS product_id,
       json_extract_string(p, '$.title') AS title,
       json_extract_string(p, '$.category') AS category,
       json_extract_string(p, '$.brand') AS brand,
       CASE WHEN regexp_full_match(trim({_PRICE_TEXT}), '{_DECIMAL_TEXT_SQL}')
            THEN TRY_CAST(trim({_PRICE_TEXT}) AS DOUBLE) END AS price,
       CASE WHEN json_type(p, '$.tags') = 'ARRAY'
            THEN json_extract_string(p, '$.tags[*]') END AS tags
FROM ({_ITEMS_SQL})
"""


def _report_sql() -> str:
    from tripyard.plans.warehouse import exact_mean_sql
    price = (f"CASE WHEN regexp_full_match(trim(price), '{_DECIMAL_TEXT_SQL}') "
             f"THEN TRY_CAST(trim(price) AS DECIMAL(38,9)) END")
    return f"""
SELECT brand, {exact_mean_sql('pv')} AS avg_price
FROM (SELECT CASE WHEN json_exists(p, '$.brand') THEN json_extract_string(p, '$.brand')
                  ELSE 'N/A' END AS brand,
             {price.replace('price', "CASE WHEN json_exists(p, '$.price') THEN json_extract_string(p, '$.price') ELSE 'N/A' END")} AS pv
      FROM ({_ITEMS_SQL}))
GROUP BY brand ORDER BY avg_price DESC NULLS LAST, brand
"""


PRODUCTS_JSON_REPORT_SQL = _report_sql()

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH r AS (SELECT r.product_id, f.fetched_at, r.price, row_number() OVER (
             PARTITION BY r.product_id, f.fetched_at ORDER BY r.doc_id DESC, r.item_index DESC) AS place
           FROM ({READ_PRODUCT_RECORDS_SQL}) r JOIN product_feeds f ON r.doc_id = f.doc_id
           WHERE r.product_id IS NOT NULL AND r.price IS NOT NULL),
c AS (SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY fetched_at) AS starts
      FROM r WHERE place = 1),
p AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY product_id ORDER BY fetched_at) AS period FROM c),
g AS (SELECT product_id, min(fetched_at) AS valid_from, any_value(price) AS price, count(*) AS times_seen
      FROM p GROUP BY product_id, period)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       price, times_seen FROM g
"""
