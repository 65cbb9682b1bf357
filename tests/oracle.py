"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["yellow_trips", "green_trips", "taxi_zones", "payment_types", "tripfile_lines",
          "product_feeds"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else v)
    if isinstance(v, bool):
        return ("o", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("o", v)


def _key(row):
    return tuple((x[0], "" if x[1] is None else repr(x[1])) for x in row)


def rows_equal(spark_rows, duck_rows, rel: float = 1e-9):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for (ka, va), (kb, vb) in zip(ra, rb):
            if ka == "n" and kb == "n" and va is not None and vb is not None:
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert (va == vb) or (va is None and vb is None), (ra, rb)
