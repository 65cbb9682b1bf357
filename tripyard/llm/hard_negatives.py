"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

Candidates lie in shards that keep, for each dimension, the order of their values.  For an anchor
each list is read from the end that its component favours, and every row met is scored in full.
No row still unseen can score more than the threshold, the anchor's product with the next values
of all lists; reading stops once that is below the last place of every window of scores sought.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table, stored
from tripyard.llm.vectors import all_finite, of_usual_length, whole_numbers

SHARD_ROWS = 4096
#: Larger tables have this many shards, each with more rows, as every shard is sent all anchors ...
SHARDS = 64
#: ... until a shard has this many components, a few hundred MB in its task.
SHARD_COMPONENTS = 1 << 23
#: Components are at most so large, so that products of vectors of 4,096 components fit a long.
LARGEST = 1 << 25
#: Rows read from each list at first; the step then doubles.
FIRST_STEP = 16


@dataclass
class Shard:
    """Candidates with their rows in ascending order of each dimension."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, rows: pd.DataFrame) -> Shard:
        return cls.of(**_arrays(rows))

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Shard:
        return cls(ids, labels, vectors.astype(np.int64), np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32))

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window (lowest and highest score) the ``k`` best of the ``allowed`` rows in it, as
        (score, id): higher scores first, then smaller ids."""
        rows, dims = self.vectors.shape
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        new = allowed.copy()  # allowed rows not met yet
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        needed = [low for low, _ in windows]
        at, step = 0, FIRST_STEP
        while at < rows:
            # The next value of each list bounds the rows that no list has shown yet.
            threshold = int(anchor[up] @ self.vectors[self.order[up, rows - 1 - at], up]
                            + anchor[down] @ self.vectors[self.order[down, at], down])
            if threshold < min(needed):
                break
            end = min(rows, at + step)
            met = np.concatenate([self.order[up, rows - end:rows - at].ravel(), self.order[down, at:end].ravel()])
            # A zero anchor favours no list: all rows score zero.
            fresh = np.zeros(rows, bool)
            fresh[met if dims and len(met) else slice(None)] = True
            fresh = np.flatnonzero(fresh & new)
            new[fresh] = False
            scores = self.vectors[fresh] @ anchor
            for w, (low, high) in enumerate(windows):
                held = (scores >= needed[w]) & (scores <= high)
                if held.any():
                    best = found[w] + list(zip(scores[held].tolist(), self.ids[fresh[held]].tolist()))
                    found[w] = sorted(best, key=lambda r: (-r[0], r[1]))[:k]
                    if len(found[w]) == k:
                        needed[w] = max(low, found[w][-1][0])
            at, step = end, step * 2
            if not new.any():
                break
        return found


def _arrays(rows: pd.DataFrame) -> dict:
    """Rows as arrays, with vectors in the smallest type that holds their components."""
    vectors = np.stack(rows["vector"])
    least = np.min_scalar_type(-int(np.abs(vectors).max(initial=0)) - 1)
    return {"ids": rows["vec_id"].to_numpy(), "labels": rows["label"].to_numpy(), "vectors": vectors.astype(least)}


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``rows`` in packs of about ``size`` with neighbouring labels: pack, low and high (labels), data."""
    packs = rows.count() // size + 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            part = pd.concat(parts, ignore_index=True)
            data = _arrays(part)
            if "scores" in part:
                data["scores"] = [scores.tolist() for scores in part["scores"]]
            yield pd.DataFrame({
                "pack": [TaskContext.get().partitionId()], "low": [part["label"].min()], "high": [part["label"].max()],
                "data": [pickle.dumps(data)]})

    dealt = rows.repartitionByRange(packs, "label", F.xxhash64("vec_id"), "vec_id")
    return stored(dealt.mapInPandas(pack, "pack int, low long, high long, data binary"), name)


def _meet(blocks: DataFrame, shards: DataFrame, same_label: bool) -> DataFrame:
    """Each shard, followed in its partition by the blocks of anchors that it can hold candidates for.

    Only the shards' numbers and labels are broadcast; anchors go straight to the shards' tasks.
    """
    last = shards.agg(F.max("pack")).first()[0]
    ends = F.broadcast(shards.select("pack", F.col("low").alias("from"), F.col("high").alias("to")))
    one = (F.col("low") == F.col("high")) & (F.col("from") == F.col("to")) & (F.col("low") == F.col("from"))
    useful = (F.col("from") <= F.col("high")) & (F.col("to") >= F.col("low")) if same_label else ~one
    visits = blocks.drop("pack").join(ends, useful).select("pack", F.lit(True).alias("anchors"), "data")
    return (shards.select("pack", F.lit(False).alias("anchors"), "data").unionByName(visits)
            .repartitionById((last or 0) + 1, "pack").sortWithinPartitions("pack", "anchors"))


def _visits(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[Shard, dict]]:
    """Each block of anchors with the shard that it follows, which is unpacked once."""
    packed, shard = None, None
    for batch in batches:
        for anchors, data in zip(batch["anchors"], batch["data"]):
            if not anchors:
                packed, shard = data, None
                continue
            shard = shard or Shard.of(**pickle.loads(packed))
            yield shard, pickle.loads(data)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``rows`` and ``anchors`` (vec_id, label, vector: whole numbers; long) are scored by their inner
    product; ties go to the smaller vec_id.  An anchor's positives are its ``positives`` best other
    rows of the same label.  For each, the result has the ``negatives`` best rows of other labels
    that score from ``low`` to ``high`` percent of the positive's score.

    Nulls in any column take no part.  Vectors must be of one length, with components up to
    ``LARGEST`` either way.  Of several rows with one vec_id the least by label and vector counts.
    """
    def single(part: DataFrame) -> DataFrame:
        part = part.select("vec_id", "label", "vector").dropna()
        return part.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")

    candidates = stored(single(rows), "candidates")
    width = candidates.select(F.size("vector")).first()
    most = SHARD_COMPONENTS // max(1, width[0] if width else 1)
    shards = _packed(candidates, max(shard_rows, min(candidates.count() // SHARDS, most)), "shards")
    asked = stored(single(anchors), "anchors")

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        any_score = [(-(1 << 63), (1 << 63) - 1)]
        for shard, block in _visits(batches):
            out = []
            for anchor, label, vector in zip(block["ids"], block["labels"], block["vectors"].astype(np.int64)):
                allowed = (shard.labels == label) & (shard.ids != anchor)
                if allowed.any():
                    out += [(anchor, i, s) for s, i in shard.search(vector, allowed, any_score, positives)[0]]
            yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    order = W.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = stored(
        _meet(_packed(asked, shard_rows, "anchor_blocks"), shards, True)
        .mapInPandas(nearest, "anchor_id long, positive_id long, positive_score long")
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place"), "positives")

    def in_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard, block in _visits(batches):
            out = []
            for anchor, label, vector, scores in zip(
                    block["ids"], block["labels"], block["vectors"].astype(np.int64), block["scores"]):
                # A score s is inside if low * positive <= 100 * s <= high * positive.
                windows = {p: (-(-low * p // 100), high * p // 100) for p in scores}
                windows = {p: w for p, w in windows.items() if w[0] <= w[1]}
                if windows:
                    found = shard.search(vector, shard.labels != label, list(windows.values()), negatives)
                    out += [(anchor, p, i, s) for p, best in zip(windows, found) for s, i in best]
            yield pd.DataFrame(out, columns=["anchor_id", "positive_score", "negative_id", "negative_score"])

    scores = pairs.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))
    with_scores = stored(asked.join(scores.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "anchors_with_scores")
    order = W.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    chosen = (
        _meet(_packed(with_scores, shard_rows, "anchor_blocks"), shards, False)
        .mapInPandas(in_windows, "anchor_id long, positive_score long, negative_id long, negative_score long")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives))
    return pairs.join(chosen, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_hard_negatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh carries the label after its own, so
    that some labels are wrong, as in real data."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long")
    rows = of_usual_length(
        read_table(spark, folder, "embeddings").where(F.col("label").isNotNull() & all_finite(F.col("embedding"))),
        "embedding").select("vec_id", label.alias("label"), whole_numbers(F.col("embedding"), 256, LARGEST).alias("vector"))
    return mine_hard_negatives(rows, rows.where(F.col("vec_id") % 50 == 0))
