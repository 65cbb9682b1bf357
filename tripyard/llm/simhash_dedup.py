"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found through a table of their Hamming distances to
reference fingerprints.  The references are the empty fingerprint and one per pair of
neighbouring bits, so the distances tell how many bits are set in each pair.  Two
fingerprints ``d`` bits apart differ in at most ``d`` of these counts: with the pairs dealt
into ``d`` + 3 groups, three groups agree entirely, and an equi-join on them finds every
candidate.  Candidates whose distances to some reference differ by more than ``d`` are
discarded (triangle inequality), the rest are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.tables import read_table, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
REFERENCES = [0] + [3 << at for at in range(0, 64, 2)]
#: Buckets with more fingerprints are not compared pair by pair.
DENSE_BUCKET = 64


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as a signed 64-bit number; 0 without words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def reference_distances(prints: Column) -> Column:
    return F.array(*[_apart(prints, F.lit(_signed(r))) for r in REFERENCES])


def _bucket_keys(distances: Column, max_distance: int) -> Column:
    """One key for every choice of groups that ``max_distance`` differing counts may spare."""
    # d(x, 0) - d(x, pair) + 2 is twice the number of bits that x has in the pair.
    counts = [distances[0] - distances[i] for i in range(1, len(REFERENCES))]
    groups = [counts[i::max_distance + 3] for i in range(max_distance + 3)]
    return F.array(*[
        F.xxhash64(F.lit(n), *[c for group in kept for c in group])
        for n, kept in enumerate(combinations(groups, 3))])


def near_prints(prints: DataFrame, max_distance: int = MAX_DISTANCE,
                dense_bucket: int = DENSE_BUCKET) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (distinct) within ``max_distance`` bits.

    In buckets of up to ``dense_bucket`` fingerprints these are all such pairs.  In denser
    ones, fingerprints meet at the points half of ``max_distance`` (an even number) away from
    them: two that share a point are near each other, and near ones share a point.  One link
    to the smallest fingerprint at each point then connects them without listing all pairs.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    table = prints.select("print", reference_distances(F.col("print")).alias("_distances"))
    keyed = table.select("print", F.explode(_bucket_keys(F.col("_distances"), max_distance)).alias("_key"))
    sizes = keyed.groupBy("_key").count().where(F.col("count") > 1)
    shared = stored(keyed.join(sizes, "_key"), "shared_buckets")

    sparse = shared.where(F.col("count") <= dense_bucket).select("_key", F.col("print").alias("a"))
    pairs = sparse.join(sparse.toDF("_key", "b"), "_key").where(F.col("a") < F.col("b"))
    # Distances are quicker to take again than to move with every key.
    differences = F.zip_with(
        reference_distances(F.col("a")), reference_distances(F.col("b")), lambda x, y: F.abs(x - y))
    verified = pairs.where(F.array_max(differences) <= max_distance).where(
        _apart(F.col("a"), F.col("b")) <= max_distance).select("a", "b")

    points = F.array("b")
    for _ in range(max_distance // 2):
        points = F.flatten(F.transform(points, lambda p: F.array(
            p, *[p.bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(64)])))
    dense = shared.where(F.col("count") > dense_bucket).select(F.col("print").alias("b")).distinct()
    met = dense.select("b", F.explode(F.array_distinct(points)).alias("_point")).select(
        F.min("b").over(W.partitionBy("_point")).alias("a"), "b").where(F.col("a") < F.col("b"))
    return verified.union(met).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (hexadecimal) and component_id of every row of ``docs``.

    The component_id is the smallest doc_id that can be reached over fingerprints at most
    ``max_distance`` bits apart.  Texts without words share fingerprint 0.  Rows without a
    doc_id get the component of their text, which is null if nothing in it has an id.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "fingerprints")
    firsts = stored(marked.groupBy("print").agg(F.min("doc_id").alias("_first")), "distinct_fingerprints")
    linked = connected_components(near_prints(firsts.select("print"), max_distance))
    grouped = firsts.join(linked, F.col("print") == F.col("node"), "left").select(
        F.col("print").alias("_print"), "_first", F.coalesce("component", "print").alias("_group"))
    smallest = grouped.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = grouped.join(smallest, "_group").select("_print", "component_id")
    return marked.join(named, F.col("print") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
