"""Hard negatives and whitening, against direct computations over all rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard.llm import hard_negatives, whitening

VECTORS = "vec_id long, label long, vector array<long>"


def brute_negatives(rows, anchors):
    """Every row scored for every anchor."""
    rows, out = {i: (label, np.array(v)) for i, label, v in rows}, []
    for a in anchors:
        scored = sorted((-int(v @ rows[a][1]), i) for i, (_, v) in rows.items() if i != a)
        for p, positive in [s for s in scored if rows[s[1]][0] == rows[a][0]][:5]:
            held = [(s, i) for s, i in scored if rows[i][0] != rows[a][0] and -50 * p <= -100 * s <= -95 * p]
            out += [(a, positive, r, i, -p, -s) for r, (s, i) in enumerate(held[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [40, 1000])
def test_hard_negatives_equal_brute_force(spark, shard_rows):
    rng = np.random.default_rng(3)
    centres = rng.integers(-40, 40, (3, 6))
    rows = [(i, i % 3, (centres[i % 3] + rng.integers(-30, 30, 6)).tolist()) for i in range(300)]
    rows += [(i, i % 4, rows[7][2]) for i in range(300, 340)]  # many ties
    rows += [(340, 0, [0] * 6), (341, 9, [1] * 6)]
    anchors = [r[0] for r in rows if r[0] % 20 == 0 or r[0] > 335]
    table = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.mine_hard_negatives(
        table.union(table.limit(5)), table.where(F.col("vec_id").isin(anchors)), shard_rows=shard_rows)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, anchors)


def test_anchors_are_not_broadcast(spark, monkeypatch, capsys):
    """They are sent to every shard, so that a broadcast would hold them as often as there are shards."""
    met = []
    meet = hard_negatives._meet
    monkeypatch.setattr(hard_negatives, "_meet", lambda *args: met.append(meet(*args)) or met[-1])
    rows = spark.createDataFrame([(i, i % 2, [i % 7, i % 5]) for i in range(60)], VECTORS)
    hard_negatives.mine_hard_negatives(rows, rows.where("vec_id < 30"), shard_rows=10)
    assert len(met) == 2
    for frame in met:
        capsys.readouterr()
        frame.explain("formatted")
        for columns in re.findall(r"BroadcastExchange\s+Input \[\d+\]: \[(.*)\]", capsys.readouterr().out):
            assert "data" not in columns and "anchors" not in columns


def test_hard_negatives_of_odd_rows(spark):
    rows = [(1, 1, [3, 4]), (2, 1, [3, 4]), (3, 2, [2, 3]), (4, None, [2, 3]), (None, 2, [2, 3]), (5, 2, None)]
    table = spark.createDataFrame(rows, VECTORS).withColumn("score", F.lit("extra"))
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id = 1"))
    assert list(map(tuple, found.collect())) == [(1, 2, 1, 3, 25, 18)]
    for none in (table.where("false"), table.where("vec_id = 3")):
        assert hard_negatives.mine_hard_negatives(none, none).count() == 0


def test_reading_stops_before_the_end_of_the_lists():
    """With a far best row the threshold falls below it at once, and the rest is never scored."""
    import pandas as pd

    rows = pd.DataFrame({"vec_id": range(1000), "label": 0, "vector": [[9, 9]] + [[1, i % 5 - 2] for i in range(999)]})
    shard = hard_negatives.Shard.build(rows)
    shard.vectors = shard.vectors.view(CountedRows)
    CountedRows.scored = 0
    found = shard.search(np.array([1, 1]), np.ones(1000, bool), [(-100, 100)], 1)
    assert found == [[(18, 0)]] and CountedRows.scored <= 2 * hard_negatives.FIRST_STEP


class CountedRows(np.ndarray):
    """Counts the rows that are multiplied with an anchor."""

    scored = 0

    def __matmul__(self, other):
        if self.ndim == 2:
            CountedRows.scored += len(self)
        return np.asarray(self) @ np.asarray(other)


def whitened(spark, vectors, **options):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, x array<long>")
    return {r.id: r for r in whitening.whiten(rows, **options).collect()}


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_direct_computation(spark, by_count):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.integers(-50, 50, (60, 4)), np.repeat([[90, 3, -7, 12]], 40, axis=0)]) + 10**6
    fit = x if by_count else np.unique(x, axis=0)
    got = whitened(spark, x.tolist(), components=3, by_count=by_count)
    away = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / len(fit))
    want = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    found = np.array([got[i].whitened for i in range(len(x))])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-9)
    assert np.allclose(got[0].explained, values[::-1][:3] / values.sum())
    assert got[0].n == len(fit) and got[0].identity_error < 1e-9
    exact = np.square(len(fit) * x - fit.sum(axis=0)).sum(axis=1)
    assert [int(got[i].deviation) for i in range(len(x))] == exact.tolist()


def test_whitening_is_exact_for_huge_numbers(spark):
    got = whitened(spark, [[1 << 40, 0], [-(1 << 40), 1]])
    assert int(got[0].deviation) == (1 << 82) + 1
    assert got[0].whitened[1] is None and abs(abs(got[0].whitened[0]) - 1) < 1e-9


def test_whitening_of_odd_embeddings(spark):
    nan, schema = float("nan"), "vec_id long, embedding array<float>, n string"
    rows = [(1, [0.5, 1.0], "x"), (1, [0.5, 1.0], "x"), (2, [0.0, 1.0], None), (3, None, None), (4, [nan, 1.0], None),
            (5, [None, 1.0], None), (6, [1.0], None), (7, [], None), (None, [3e38, 1.0], None)]
    found = whitening.whiten_embeddings(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [
        (0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2)]
    assert {r.n for r in found} == {3}
    assert whitening.whiten_embeddings(spark.createDataFrame([], schema)).count() == 0
    one = whitening.whiten_embeddings(spark.createDataFrame(rows[:2], schema)).collect()
    assert len(one) == 4 and {(r.whitened, r.deviation, r.explained) for r in one} == {(None, 0, None)}
