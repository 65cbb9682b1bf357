"""Quality scores from compression.

Two zstandard dictionaries are built from labelled texts, one from good and one from bad
ones.  A text that resembles the good ones compresses better with the good dictionary; the
difference in compressed size per byte of text, calibrated by a logistic curve, is its
score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table, stored

THRESHOLD = 0.3
#: Texts are compressed in blocks of this many bytes, so that the dictionary weighs the
#: same at the end of a long text as at its start.
BLOCK = 1024


@dataclass(frozen=True)
class Sample:
    """Bounds of the labelled sample that the driver fits on, for each of the two labels."""

    texts: int = 4000
    max_chars: int = 20_000
    dictionary_bytes: int = 256 << 10
    #: Part of the sample that calibrates the score instead of going into a dictionary.
    calibration: float = 0.4


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float

    def differences(self, texts: list[str]) -> np.ndarray:
        """Compressed size with the bad dictionary less that with the good one, per byte."""
        good, bad = (zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d))
                     for d in (self.good, self.bad))
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            data = text.encode("utf-8", "replace")
            out[i] = sum(
                len(bad.compress(data[at:at + BLOCK])) - len(good.compress(data[at:at + BLOCK]))
                for at in range(0, len(data), BLOCK)) / max(len(data), 1)
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        return _logistic(self.slope * self.differences(texts) + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _dictionary(texts: list[str], size: int) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train on."""
    data = [t.encode("utf-8", "replace") for t in texts]
    try:
        return zstandard.train_dictionary(size, data).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(data)[-size:]


def _calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of the logistic curve of best likelihood, by Newton's method."""
    scale = x.std() or 1.0
    a = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = _logistic(a @ w)
        step = np.linalg.solve(
            (a * (p * (1 - p))[:, None]).T @ a + ridge * np.eye(2), a.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return float(max(w[0], 0.0) / scale), float(w[1])


def draw_texts(docs: DataFrame, labels: DataFrame, sample: Sample = Sample()) -> tuple[dict, dict]:
    """Texts drawn of each label, and the number of usable documents with it.

    Labels meet the ids and hashes of the texts; only the texts drawn are moved.  Copies of a text
    take one place.
    """
    def top(good: bool) -> DataFrame:
        different = keyed.where(F.col("good") == good).groupBy("_hash", "good").agg(F.min("doc_id").alias("doc_id"))
        return different.select("doc_id", "_hash", "good").orderBy("_hash").limit(sample.texts)

    hashed = docs.where(F.char_length("text").between(1, sample.max_chars)).select(
        "doc_id", F.xxhash64("text").alias("_hash"))
    keyed = stored(hashed.join(labels.where(F.col("good").isNotNull()), "doc_id"), "labelled_ids")
    shares = {r.good: r["count"] for r in keyed.groupBy("good").count().collect()}
    # At most twice ``sample.texts`` ids.
    ids = stored(top(True).union(top(False)).distinct(), "drawn_ids")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("_hash")).join(
        F.broadcast(ids), ["doc_id", "_hash"]).groupBy("_hash", "doc_id", "good").agg(F.max("text").alias("text"))
    drawn = {True: [], False: []}
    for r in sorted(texts.collect(), key=lambda r: (r["_hash"], r.doc_id)):
        drawn[r.good].append(r.text)
    return drawn, shares


def fit(docs: DataFrame, labels: DataFrame, sample: Sample = Sample()) -> CompressionModel:
    """A model from the texts of ``docs`` (doc_id, text) and their ``labels`` (doc_id, good).

    Of each label the driver takes at most ``sample.texts`` texts of at most
    ``sample.max_chars`` characters, chosen by a hash of the text.  Null labels and ids and
    empty texts are left out.  If a label has no text, every score is the share of good ones.
    """
    drawn, shares = draw_texts(docs, labels, sample)
    if not drawn[True] or not drawn[False]:
        rate = (shares.get(True, 0) + 1) / (sum(shares.values()) + 2)
        return CompressionModel(b"", b"", 0.0, float(np.log(rate / (1 - rate))))
    held = {g: max(1, int(len(t) * sample.calibration)) for g, t in drawn.items()}
    raw = CompressionModel(
        *(_dictionary(drawn[g][held[g]:] or drawn[g], sample.dictionary_bytes) for g in (True, False)),
        1.0, 0.0)
    x = np.concatenate([raw.differences(drawn[g][:held[g]]) for g in (True, False)])
    y = np.repeat([1.0, 0.0], [held[True], held[False]])
    slope, offset = _calibrate(x, y)
    # The sample holds both labels about equally; the corpus may not.
    drawn_odds, odds = held[True] / held[False], shares[True] / shares[False]
    return CompressionModel(raw.good, raw.bad, slope, offset + float(np.log(odds / drawn_odds)))


def quality_score(model: CompressionModel, text: Column) -> Column:
    """Score of each whole text, from 0 (bad) to 1 (good); a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.fillna("").tolist()))

    return score(text)


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", held_out.alias("held_out"))
    labels = read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    model = fit(docs.where(~F.col("held_out")), labels)
    scored = docs.withColumn("score", quality_score(model, F.col("text")))
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
