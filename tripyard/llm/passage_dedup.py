"""Removing passages that repeat across documents, by content-defined chunks.

A gear rolling hash over the last bytes decides at every word gap whether a chunk ends there.
The cuts follow the text itself, so a passage falls into the same chunks wherever it stands
and an insertion only changes the chunks around it.  Runs of consecutive chunks that are long
enough to be a copied passage are compared by digest.  The document with the smallest id keeps
them and the others lose them; a text made of short phrases that others use, too, stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table, stored

#: Random numbers of the rolling hash, one per byte value.
GEAR = np.random.RandomState(20240229).randint(0, 1 << 16, 256).astype(np.uint16)
#: An odd factor and its inverse modulo 2 to the power of 64.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


@dataclass(frozen=True)
class Chunking:
    #: One word gap in this many (a power of two) ends a chunk.
    gaps: int = 4
    #: Fewest words of a run of chunks that is compared.
    min_words: int = 20


def chunk_ends(data: bytes, chunking: Chunking = Chunking()) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the chunks of a text in bytes, and the number of words in each.

    The hash at a byte is the sum of the gear numbers of the last 16 bytes, each shifted by
    its distance; sums over 1, 2, 4 and 8 bytes are combined, for all bytes at once.
    """
    raw = np.frombuffer(data, np.uint8)
    rolling = GEAR[raw]
    for reach in (1, 2, 4, 8):
        rolling[reach:] += rolling[:-reach].copy() << np.uint16(reach)
    space = _IS_SPACE[raw]
    gap = np.flatnonzero(space[:-1] & ~space[1:]) + 1  # where a word begins after white space
    # The byte before the white space still belongs to the word, whatever follows it.
    bits = chunking.gaps.bit_length() - 1
    cut = rolling[gap - 1] >> np.uint16(16 - bits) == 0
    ends = np.append(gap[cut], len(raw))
    words_before = np.append(np.flatnonzero(cut) + 1, len(gap) + 1)
    return ends, np.diff(words_before, prepend=0)


def chunk_digests(data: bytes, ends: np.ndarray) -> np.ndarray:
    """64-bit digest of each chunk without the white space at its end."""
    digests, start = [], 0
    for end in ends.tolist():
        digests.append(xxhash.xxh3_64_intdigest(data[start:end].rstrip()))
        start = end
    return np.array(digests, np.uint64)


def run_digests(digests: np.ndarray, words: np.ndarray, chunking: Chunking) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of chunks as digest (signed 64-bit), first chunk and chunk after the last.

    From each chunk on, a run takes as few chunks as hold ``min_words`` words; one more covers the
    end of the text.  The digest is a polynomial in the chunks' digests, so that those of all
    runs follow from one cumulative sum.
    """
    ends = np.cumsum(words)
    last = np.searchsorted(ends, ends - words + chunking.min_words)
    first = np.flatnonzero(last < len(words))
    if not len(first):
        return np.zeros(0, np.int64), first, first
    first, after = np.append(first, first[-1]), np.append(last[first] + 1, len(words))
    steps = np.full(len(words), _FACTOR, np.uint64)
    steps[0] = 1
    up = np.cumprod(steps)
    steps[1:] = _INVERSE
    sums = np.append(np.uint64(0), np.cumsum(digests * up))
    return ((sums[after] - sums[first]) * np.cumprod(steps)[first]).view(np.int64), first, after


def text_runs(data: bytes, chunking: Chunking) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ends of the chunks of a text, and its runs."""
    ends, words = chunk_ends(data, chunking)
    return ends, run_digests(chunk_digests(data, ends), words, chunking)


def without_known(text: str, known: np.ndarray, chunking: Chunking = Chunking()) -> tuple[str, list[dict]]:
    """``text`` without its runs of chunks with ``known`` digests, and the character spans taken out."""
    data = text.encode("utf-8", "replace")
    ends, (digests, first, after) = text_runs(data, chunking)
    found = np.isin(digests, known)
    depth = np.zeros(len(ends) + 2, np.int64)
    np.add.at(depth, first[found] + 1, 1)
    np.add.at(depth, after[found] + 1, -1)
    edges = np.diff((np.cumsum(depth) > 0).astype(np.int8))
    starts = np.append(0, ends)
    spans = list(zip(starts[np.flatnonzero(edges == 1)].tolist(), starts[np.flatnonzero(edges == -1)].tolist()))
    kept = []
    at = chars = 0
    found = []
    for a, b in [*spans, (len(data), len(data))]:
        before = data[at:a].decode()
        kept.append(before)
        size = len(data[a:b].decode())
        chars += len(before)
        if size:
            found.append({"start": chars, "end": chars + size})
        chars, at = chars + size, b
    return "".join(kept), found


def remove_repeated_passages(docs: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """``docs`` with passages that a document with a smaller doc_id has taken out of ``text``,
    and ``removed``, their character spans [start, end) in the original text.

    What repeats within one document stays.  Null and empty texts and rows without a doc_id
    are returned as they are; rows that share a doc_id count as one document.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                data = text.encode("utf-8", "replace")
                found.append(np.unique(text_runs(data, chunking)[1][0]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digests": found})

    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & (F.col("text") != ""))
    chunks = stored(texts.mapInPandas(digests, f"doc_id {id_type}, digests array<long>"), "chunks").select(
        "doc_id", F.explode("digests").alias("digest"))
    owners = chunks.groupBy("digest").agg(F.min("doc_id").alias("_owner"), F.max("doc_id").alias("_last")).where(
        F.col("_owner") < F.col("_last"))
    known = chunks.join(owners, "digest").where(F.col("doc_id") > F.col("_owner")).groupBy(
        F.col("doc_id").alias("_doc_id")).agg(F.collect_set("digest").alias("_known"))

    @F.pandas_udf("text string, removed array<struct<start: long, end: long>>")
    def cleaned(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows = [(t, []) if k is None or not t else without_known(t, k, chunking) for t, k in zip(texts, known)]
        return pd.DataFrame(rows, columns=["text", "removed"])

    # Else a filter on the result would run the function a second time.
    cleaned = cleaned.asNondeterministic()
    rest = [c for c in docs.columns if c not in ("text", "removed")]
    joined = docs.select("doc_id", "text", F.struct(*rest).alias("_rest")).join(known, F.col("doc_id") == F.col("_doc_id"), "left")
    names = {c: F.col(f"_rest.`{c}`") for c in rest} | {"text": F.col("_clean.text")}
    return joined.select("_rest", cleaned("text", "_known").alias("_clean")).select(
        *[names[c].alias(c) for c in docs.columns if c != "removed"], F.col("_clean.removed").alias("removed"))


def remove_repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document without the passages that earlier documents have."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)
