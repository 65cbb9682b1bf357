"""Whitening of embeddings with a covariance in which repeated vectors weigh as wished.

Equal vectors are grouped first.  The covariance is fitted on the distinct ones, each weighing
one or as often as it occurs, and each is whitened once; the results are then joined back to all
rows.  Work on vectors thus grows with their distinct values only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.skew import join_lookup
from tripyard.llm.tables import read_table, stored
from tripyard.llm.vectors import all_finite, matrix, of_usual_length, whole_numbers

COMPONENTS = 16
SCALE, OFFSET, LARGEST = 64, 1_000_000, 1 << 31


@dataclass(frozen=True)
class Moments:
    """Total weight, weighted sum and covariance (divisor: total weight) of vectors."""

    weight: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(s) for s in self.sums]) / max(self.weight, 1)


def moments(vectors: DataFrame, column: str = "x", weight: str = "weight") -> Moments:
    """Moments of the vectors in ``column``, all of one length, by two passes.

    The first pass adds up the vectors, exactly if they hold whole numbers.  In the second each
    task multiplies its centred vectors and sends one matrix, which Spark adds up by entry.
    """
    kind = vectors.schema[column].dataType.elementType.simpleString()
    total = "decimal(38,0)" if kind == "bigint" else "double"
    sums = {r["pos"]: (r["n"], r["total"]) for r in vectors.select(
        F.posexplode(column).alias("pos", "value"), weight).groupBy("pos").agg(
            F.sum(weight).alias("n"), F.sum(F.col("value").cast(total) * F.col(weight)).alias("total")).collect()}
    if not sums:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    n, size = sums[0][0], len(sums)
    found = Moments(n, np.array([int(sums[i][1]) if kind == "bigint" else sums[i][1] for i in range(size)], object), np.zeros(0))
    mean = found.mean

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = np.zeros((size, size))
        for batch in batches:
            centred = matrix(batch.column(0)) - mean
            added += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(added.reshape(-1))], ["entry", "value"])

    entries = vectors.select(column, weight).mapInArrow(products, "entry long, value double").groupBy("entry").agg(
        F.sum("value").alias("value")).toPandas()
    covariance = np.zeros(size * size)
    covariance[entries["entry"]] = entries["value"]
    return Moments(n, found.sums, covariance.reshape(size, size) / n)


def _exact(values: np.ndarray, largest: int) -> np.ndarray:
    """Whole numbers in a type in which results up to ``largest`` are exact."""
    return values.astype(np.int64 if largest < 1 << 63 else object)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, exact at any size."""
    largest = int(np.abs(x).max(initial=0)) * n + max(abs(s) for s in sums)
    return n * _exact(x, largest) - _exact(sums, largest)


def _square_sums(rows: np.ndarray) -> list[int]:
    largest = rows.shape[1] * int(np.abs(rows).max(initial=0)) ** 2
    return np.square(_exact(rows, largest)).sum(axis=1).tolist()


def whiten(rows: DataFrame, components: int = COMPONENTS, by_count: bool = False) -> DataFrame:
    """``rows`` (x: array of long, ...) with the principal components of their vectors, scaled to unit variance.

    Adds ``n`` (total weight of the fit), ``deviation`` (sum of the squares of n * x less the
    vectors' sum, exact), ``whitened`` and ``explained`` (arrays by component, in the order of
    falling variance) and ``identity_error`` (largest absolute entry of the whitened vectors'
    covariance less the identity).  Each distinct vector weighs one in the fit, or as often as it
    occurs if ``by_count``.  Components without variance are null in ``whitened`` and take no part
    in the error.  Vectors must be of one length.
    """
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("count")).withColumn(
        "weight", F.col("count") if by_count else F.lit(1).cast("long")), "distinct_vectors")
    fit = moments(distinct)
    values, vectors = np.linalg.eigh(fit.covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(components, len(values))
    # Variance below the rounding of the covariance is none.
    spread = int((values[:kept] > len(values) * np.finfo(float).eps * max(values.max(initial=0), 0)).sum())
    axes = vectors[:, :spread] / np.sqrt(values[:spread])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            if not len(x):
                continue
            centred = _centred(x, fit.weight, fit.sums)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("x", "count", "weight")), pa.array(map(str, _square_sums(centred))),
                 pa.array(list((centred / fit.weight).astype(float) @ axes), pa.list_(pa.float64()))],
                ["x", "count", "weight", "deviation", "projected"])

    done = stored(distinct.mapInArrow(
        project, "x array<long>, count long, weight long, deviation string, projected array<double>"), "whitened_vectors")
    error = moments(done, "projected").covariance - np.eye(spread) if spread else np.zeros((1, 1))
    total = float(np.trace(fit.covariance))
    explained = [float(v) / total if spread else None for v in np.maximum(values[:kept], 0)]
    missing = F.array_repeat(F.lit(None).cast("double"), kept - spread)
    lookup = done.select(
        "x", "count", F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        F.concat("projected", missing).alias("whitened"))
    return join_lookup(rows, lookup, "x").withColumns({
        "n": F.lit(fit.weight).cast("long"), "explained": F.array(*map(F.lit, explained)).cast("array<double>"),
        "identity_error": F.lit(float(np.abs(error).max(initial=0)))})


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """vec_id, component (from 1), n, deviation, whitened, explained and identity_error of each row of
    ``embeddings`` (vec_id, embedding, ...) and component; see :func:`whiten`.

    Vectors that are null, hold null or non-finite components or have another length than most
    are left out.  Repeated rows stay as they are; equal vectors count once in the fit.  A deviation
    too large for a long is null.
    """
    usable = of_usual_length(embeddings.select("vec_id", "embedding").where(all_finite(F.col("embedding"))), "embedding")
    rows = whiten(usable.select("vec_id", whole_numbers(F.col("embedding"), SCALE, LARGEST, OFFSET).alias("x")), components)
    by_component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return rows.select("vec_id", by_component, "n", "deviation", "identity_error").select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value.whitened").alias("whitened"), F.col("value.explained").alias("explained"), "identity_error")


def whiten_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen whitened components of every embedding."""
    return whiten_embeddings(read_table(spark, folder, "embeddings"))
