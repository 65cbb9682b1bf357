"""Records inside JSON documents, parsed into Spark's variant type.

Variant keeps the difference between an absent key and an explicit JSON null, which a
struct schema (``from_json``) cannot: ``variant_get`` returns SQL NULL for a missing
path and a variant null for a JSON null.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON string counts as a number only when it reads as a plain decimal.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def explode_records(docs: DataFrame, body: str, field: str,
                    keep: list[str] | None = None) -> DataFrame:
    """One row per element of the array under ``field`` of each JSON document:
    the kept columns, ``item_index`` (0-based) and ``record`` (variant)."""
    parsed = docs.select(*(keep or []),
                         F.try_parse_json(F.col(body)).alias("_doc"))
    items = F.try_variant_get(F.col("_doc"), f"$.{field}", "array<variant>")
    return parsed.select(*(keep or []), F.posexplode(items).alias("item_index", "record"))


def unparsed(docs: DataFrame, body: str) -> DataFrame:
    """The documents that are no valid JSON (a repeated key counts as invalid)."""
    return docs.where(F.col(body).isNotNull() & F.try_parse_json(F.col(body)).isNull())


def number(value: Column, dtype: str) -> Column:
    """A variant as a number: JSON numbers, and strings that read as plain decimals."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    return F.when(kind == "STRING", F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast(dtype))).when(
        kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(value, "$", dtype))


def field(record: Column, name: str, dtype: str) -> Column:
    """``record.name`` cast to ``dtype``; null when absent, null or not castable."""
    return F.try_variant_get(record, f"$.{name}", dtype)


def is_absent(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", "variant").isNull()


def project_with_default(records: DataFrame, record: str, columns: list[str],
                         default: str = "N/A") -> DataFrame:
    """Keep ``columns`` chosen at run time, as variants.  An absent key takes ``default``;
    other values, explicit JSON nulls included, stay as they are."""
    absent = F.parse_json(F.lit(json.dumps(default)))
    return records.select(*[
        F.coalesce(F.try_variant_get(F.col(record), f"$.{name}", "variant"), absent).alias(name)
        for name in columns])
