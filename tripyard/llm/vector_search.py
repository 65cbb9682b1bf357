"""Nearest neighbours by vantage-point trees.

Every vector belongs to the cell of the pivot nearest to it, and cells are dealt into shards of
bounded size.  Each shard gets a tree: at every node the vectors are split by their distance to
a vantage point.  A query first searches a shard of its own cell.  With the reach that this
gives, it skips a cell, and in other trees a branch, if the triangle inequality says that
nothing in it can be near enough; a relaxation factor below one skips more and may miss some
neighbours, one restores exact search.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table, stored

SHARD_ROWS = 4096
QUERY_ROWS = 1024
LEAF_ROWS = 64
#: Most cells of an index, however large the table.
CELLS = 1024
FACTOR = 1.0


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty nor zero and all its components are finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    return np.sqrt(np.square(points - query).sum(axis=-1))


class Pivots:
    """Up to ``count`` vectors of ``sample`` that stand far apart, each the middle of a cell.

    Distances to them use as many components as most vectors have; shorter vectors are filled
    with zeros.  That can only bring vectors nearer, so a bound from these distances holds.
    """

    def __init__(self, sample: list, count: int):
        self.width = int(np.median([len(v) for v in sample])) if sample else 0
        points = self.resized(sample)
        chosen: list[int] = []
        away = np.full(len(points), np.inf)
        while len(chosen) < min(count, len(points)) and away.max() > 0:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, distances(points, points[chosen[-1]]))
        self.points = points[chosen]

    def resized(self, vectors) -> np.ndarray:
        points = np.zeros((len(vectors), self.width))
        for point, vector in zip(points, vectors):
            part = vector[:self.width]
            point[:len(part)] = part
        return points

    def cells(self, vectors) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector and its distance to the pivot."""
        if not len(self.points):
            return np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
        points = self.resized(vectors)
        nearest = (np.square(self.points).sum(axis=1) - 2 * points @ self.points.T).argmin(axis=1)
        return nearest.astype(np.int32), distances(points, self.points[nearest])

    def within(self, vectors, reach: np.ndarray, cell: int, low: float, high: float) -> np.ndarray:
        """Whether something ``low`` to ``high`` away from the pivot of ``cell`` can be in reach."""
        away = distances(self.resized(vectors), self.points[cell])
        # A little slack, as distances are rounded.
        return ~(np.maximum(low - away, away - high) > reach + 1e-9 * (1 + away))


class VantageTree:
    """Tree over the distinct vectors of a shard.

    Equal vectors are one point with its smallest ids, so that many copies cost nothing and
    ties still go to the smallest id.
    """

    def __init__(self, points: np.ndarray, ids: list[np.ndarray], root):
        self.points, self.ids, self.root = points, ids, root

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, keep: int) -> VantageTree:
        order = np.argsort(ids, kind="stable")
        points, where = np.unique(vectors[order], axis=0, return_inverse=True)
        by_point = np.argsort(where.reshape(-1), kind="stable")
        starts = np.searchsorted(where.reshape(-1)[by_point], np.arange(len(points) + 1))
        tree = cls(points, [np.unique(ids[order][by_point[a:b]])[:keep] for a, b in zip(starts, starts[1:])], None)
        tree.root = tree._node(np.arange(len(points)))
        return tree

    def _node(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        away = distances(self.points[rows], self.points[rows[0]])
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        parts = [(away[part[0]], away[part[-1]], self._node(rows[part])) for part in (order[:half], order[half:])]
        return int(rows[0]), parts

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float,
                reach: np.ndarray) -> list[list[tuple]]:
        """For each query its ``k`` nearest up to ``reach`` away as (distance, id), without the
        query's own id."""
        found: list[list[tuple]] = [[] for _ in queries]
        reach = reach.copy()
        seen = np.full(len(queries), -1)

        def look(leaf: np.ndarray, active: np.ndarray) -> None:
            for q in active:
                away = distances(self.points[leaf], queries[q])
                near = [(d, i) for d, p in zip(away, leaf) if d <= reach[q]
                        for i in self.ids[p].tolist() if i != query_ids[q]]
                if near:
                    # An id with several vectors counts once, with the nearest.
                    nearest: dict = {}
                    for d, i in sorted(found[q] + near):
                        nearest.setdefault(i, d)
                    found[q] = [(d, i) for i, d in nearest.items()][:k]
                    if len(found[q]) == k:
                        reach[q] = found[q][-1][0]

        def descend(node, active: np.ndarray) -> None:
            """Straight down to the leaf each query belongs to, for a first reach."""
            if not isinstance(node, tuple):
                look(node, active)
                seen[active] = node[0]
                return
            away = distances(queries[active], self.points[node[0]])
            inner = away <= (node[1][0][1] + node[1][1][0]) / 2
            for part, chosen in zip(node[1], (inner, ~inner)):
                if chosen.any():
                    descend(part[2], active[chosen])

        def search(node, active: np.ndarray) -> None:
            if not isinstance(node, tuple):
                look(node, active[seen[active] != node[0]])
                return
            away = distances(queries[active], self.points[node[0]])
            for low, high, part in node[1]:
                gap = np.maximum(low - away, away - high)
                # A little slack, as distances are rounded.
                near = gap <= factor * reach[active] + 1e-9 * (1 + away)
                if near.any():
                    search(part, active[near])

        if len(self.points) and len(queries):
            unbounded = np.flatnonzero(np.isinf(reach))
            if len(unbounded):
                descend(self.root, unbounded)
            search(self.root, np.arange(len(queries)))
        return found


class ShardSearch:
    """Searches packed shards; one that comes several times in a row is unpacked once."""

    def __init__(self, k: int, factor: float):
        self.k, self.factor, self.packed, self.trees = k, factor, None, {}

    def __call__(self, packed: bytes | None, ids: np.ndarray, vectors: list, reach: np.ndarray) -> list[list[tuple]]:
        """What each query finds in a shard; vectors of another length than the query's are no
        neighbours, so each length has its tree."""
        if packed != self.packed:
            trees = pickle.loads(packed) if packed else {}
            self.packed, self.trees = packed, {size: VantageTree(**parts) for size, parts in trees.items()}
        found: list[list[tuple]] = [[] for _ in vectors]
        sizes = np.array([len(v) for v in vectors])
        for size, tree in self.trees.items():
            rows = np.flatnonzero(sizes == size)
            if len(rows):
                near = tree.nearest(ids[rows], np.stack([vectors[r] for r in rows]), self.k, self.factor, reach[rows])
                for row, pairs in zip(rows, near):
                    found[row] = pairs
        return found


def usable_rows(vectors: DataFrame) -> DataFrame:
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")))


def choose_pivots(vectors: DataFrame, count: int) -> Pivots:
    """Pivots from four times ``count`` different vectors, those with the smallest hashes."""
    hashed = vectors.select(F.xxhash64("embedding").alias("hash"), "embedding")
    drawn = hashed.select("hash").distinct().orderBy("hash").limit(4 * count)
    sample = hashed.join(F.broadcast(drawn), "hash").groupBy("hash").agg(F.min("embedding").alias("embedding"))
    return Pivots([np.array(r.embedding) for r in sample.orderBy("hash").collect()], count)


def dealt(vectors: DataFrame, pivots: Pivots, rows: int, name: str) -> tuple[DataFrame, DataFrame]:
    """``vectors`` with their cell, distance to its pivot (away) and part of the cell, and one row
    per cell with the number of its parts.  Parts have about ``rows`` rows at most."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell, away = pivots.cells(batch["embedding"])
            yield batch.assign(cell=cell, away=away)

    placed = stored(vectors.mapInPandas(
        place, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, embedding array<double>, cell int, away double"), name)
    cells = stored(placed.groupBy("cell").agg(
        F.expr(f"count(*) div {rows} + 1").alias("parts"), F.min("away").alias("low"), F.max("away").alias("high")),
        f"{name}_cells")
    # The row number keeps parts even where ids repeat.  There are at most as many cells as pivots.
    part = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.col("parts"))
    numbered = placed.join(F.broadcast(cells.select("cell", "parts")), "cell").withColumn("part", part).drop("parts")
    return numbered, cells


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """One tree per shard (cell, part, tree) over ``vectors`` that are dealt to shards."""
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = rows["embedding"].map(len)
        trees = {
            int(n): vars(VantageTree.build(part["vec_id"].to_numpy(), np.stack(part["embedding"]), k + 1))
            for n, part in rows.groupby(size)}
        return pd.DataFrame({"cell": [key[0]], "part": [key[1]], "tree": [pickle.dumps(trees)]})

    return stored(vectors.select("cell", "part", "vec_id", "embedding").groupBy("cell", "part").applyInPandas(
        build, "cell int, part long, tree binary"), "vector_index")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = FACTOR,
                       shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (distance) of the ``k`` nearest ``vectors`` of
    each of the ``queries`` (both vec_id, embedding); ties go to the smaller vec_id.  A vec_id in
    several rows is one neighbour, as far away as the nearest of them.

    A query's own id is no neighbour.  Vectors that are null, empty or zero or hold null or
    non-finite components take no part.  Queries of one cell meet shards in blocks, so that
    neither grows with the data.
    """
    best = W.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found_neighbours(*shard_visits(vectors, queries, k, factor, shard_rows, query_rows), k, factor)
        .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score"))


def shard_visits(vectors: DataFrame, queries: DataFrame, k: int, factor: float, shard_rows: int,
                 query_rows: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What queries find in a shard of their own cell (query_id, vec_id, score), the blocks of
    queries with the other shards they must visit (ids, vectors, reach, cell, part), and the index.
    """
    vectors = usable_rows(vectors)
    pivots = choose_pivots(vectors, min(CELLS, vectors.count() // shard_rows + 1))
    shards, cells = dealt(vectors, pivots, shard_rows, "indexed_vectors")
    index = build_index(shards, k)
    asked, _ = dealt(usable_rows(queries), pivots, query_rows, "asked_vectors")
    own = F.struct("vec_id", "embedding")
    blocks = (
        asked.groupBy("cell", F.col("part").alias("block")).agg(F.collect_list(own).alias("asked"))
        .join(F.broadcast(cells.select("cell", "parts")), "cell", "left")
        .select("cell", F.pmod("block", "parts").alias("part"), F.col("asked.vec_id").alias("ids"),
                F.col("asked.embedding").alias("vectors")))
    bounds = [(r.cell, r.low, r.high, r.parts) for r in cells.collect()]
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"ids array<{id_type}>, vectors array<array<double>>, cell int, part long, reach array<double>, "
              f"found array<struct<query_id: {id_type}, vec_id: {id_type}, score: double>>, cells array<int>")

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ShardSearch(k, factor)
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                ids, points = np.array(one["ids"][0].as_py()), unpacked(one["vectors"][0])
                home = one["cell"][0].as_py()
                near = search(one["tree"][0].as_py(), ids, points, np.full(len(ids), np.inf))
                reach = np.array([pairs[-1][0] if len(pairs) == k else np.inf for pairs in near])
                found = [{"query_id": q, "vec_id": i, "score": d} for q, pairs in zip(ids.tolist(), near) for d, i in pairs]
                # A cell of one part has been searched whole.
                ahead = [cell for cell, low, high, parts in bounds if (cell != home or parts > 1)
                         and pivots.within(points, factor * reach, cell, low, high).any()]
                score = pa.struct([("query_id", one["ids"].type.value_type), ("vec_id", one["ids"].type.value_type),
                                   ("score", pa.float64())])
                yield pa.RecordBatch.from_arrays(
                    [one["ids"], one["vectors"], one["cell"], one["part"], pa.array([reach.tolist()], pa.list_(pa.float64())),
                     pa.array([found], pa.list_(score)), pa.array([ahead], pa.list_(pa.int32()))],
                    names=["ids", "vectors", "cell", "part", "reach", "found", "cells"])

    started = stored(blocks.join(index, ["cell", "part"], "left").select("ids", "vectors", "cell", "part", "tree")
                     .mapInArrow(start, schema), "own_cells")
    visits = (
        started.select("ids", "vectors", "reach", F.col("cell").alias("home"), F.col("part").alias("home_part"),
                       F.explode("cells").alias("cell"))
        .join(F.broadcast(cells), "cell")
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
        .where(~((F.col("cell") == F.col("home")) & F.col("part").eqNullSafe(F.col("home_part"))))
        .select("ids", "vectors", "reach", "cell", "part"))
    return started.select(F.inline("found")), visits, index


def unpacked(vectors: pa.ListScalar) -> list[np.ndarray]:
    """The vectors of a block as arrays."""
    return [v.values.to_numpy(zero_copy_only=False) for v in vectors.values]


def found_neighbours(started: DataFrame, visits: DataFrame, index: DataFrame, k: int, factor: float) -> DataFrame:
    """``started`` and what the queries find on their ``visits`` to other shards."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ShardSearch(k, factor)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, points = np.array(batch["ids"][row].as_py()), unpacked(batch["vectors"][row])
                near = search(batch["tree"][row].as_py(), ids, points, np.array(batch["reach"][row].as_py()))
                pairs = [(q, i, d) for q, pairs in zip(ids.tolist(), near) for d, i in pairs]
                kind = batch["ids"].type.value_type
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p[n] for p in pairs], t) for n, t in enumerate((kind, kind, pa.float64()))],
                    names=["query_id", "vec_id", "score"])

    return started.unionByName(
        visits.join(index, ["cell", "part"]).select("ids", "vectors", "reach", "tree").mapInArrow(visit, started.schema))


def nearest_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
