"""Quality rules for documents, backed by a verdict on the host they come from.

Rules look at one text at a time.  A host whose documents fail them unusually often is
rejected as a whole: failures are counted per host, the rates are shrunk towards the
corpus by a beta prior fitted to all hosts, and the verdict is joined back to the
documents.  All of it is made of DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table, stored
from tripyard.llm.words import words_of

SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class RuleLimits:
    """Limits of the rules.  The first two reject a document by themselves; the others
    count as failures of its host only."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more in ``words``.

    Windows are compared by a 64-bit hash.  Sorting (hash, position) pairs brings equal
    windows together, so the work is n log n for any text.  Arrays are bound to lambda
    variables by ``transform(array(x), ...)``, which evaluates each of them once.
    """
    def bound(value: Column, use) -> Column:
        return F.transform(F.array(value), use)[0]

    def windows(ws: Column) -> Column:
        return F.transform(
            F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda p, i: F.least(F.coalesce(F.get(starts, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(pairs: Column) -> Column:
        same = lambda x, i: F.get(pairs, i)["h"] == x["h"]
        twice = F.filter(pairs, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return bound(F.sort_array(F.transform(twice, lambda x: x["p"])), covered)

    def of_windows(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bound(F.sort_array(pairs), repeats))

    return bound(words, lambda ws: bound(windows(ws), of_windows)).cast("long")


def measured(docs: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """``docs`` with the measures of each whole text and ``base_failed``.

    Adds n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words and base_failed.  A null text has no
    words.  Columns of the same names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn("_words", words_of(F.col("text"))).withColumn("_lines", lines)
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.size(F.split(text, SYMBOL)) - 1).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_n_lines": F.size("_lines"),
        "n_repeat_words": repeated_words(F.col("_words")),
    }).withColumn(
        "base_failed",
        (F.col("n_words") < limits.min_words)
        | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")),
    ).drop("_words", "_lines")


def host_verdicts(rated: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """One row per host: n_docs, n_failed, failure_rate (shrunk) and rejected.

    The prior is the beta distribution whose mean and variance between hosts are those of
    the corpus (method of moments, less the variance that sampling alone would give), so a
    host with few documents stays near the corpus rate.  Null is no host.
    """
    failed = (
        F.col("base_failed")
        | (100 * F.col("n_symbols") > limits.max_symbol_percent * F.col("word_chars"))
        | (100 * F.col("n_dup_lines") > limits.max_duplicate_line_percent * F.col("_n_lines")))
    hosts = stored(
        rated.where(F.col("source").isNotNull()).groupBy(F.col("source").alias("host")).agg(
            F.count(F.lit(1)).alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed")),
        "host_failures")
    n, k = F.col("n_docs"), F.col("n_failed")
    sums = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("n"), F.sum(k).alias("k"),
        F.sum(k * k / n).alias("k2"), F.sum(n.cast("double") * n).alias("n2")).first()
    alpha = beta = 0.0
    if sums.n:
        mean = sums.k / sums.n
        chance = mean * (1 - mean)
        between = (sums.k2 / sums.n - mean**2) - chance * (sums.hosts - 1) / sums.n
        spread = 1 - sums.n2 / sums.n**2
        # Hosts that differ no more than by chance share one rate: a very strong prior.
        variance = max(between / spread, chance * 1e-6) if spread > 0 else chance * 1e-6
        strength = max(chance / variance - 1, 1.0) if chance else 1.0
        alpha, beta = mean * strength, (1 - mean) * strength
    rate = (k + F.lit(alpha)) / (n + F.lit(alpha + beta))
    return hosts.withColumn("failure_rate", rate).withColumn(
        "rejected", rate > limits.max_host_failure_rate)


def judge_documents(rated: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """The rows of :func:`measured` with host_failure_rate and ``kept``.

    A document is kept unless it fails the base rules or its host is rejected.  Without a
    source only the base rules count.  Repeated rows are judged alike; an empty table gives
    an empty result.  The rows are stored once, as both the hosts and the verdicts need
    them; drop the text before where only the verdict is wanted.
    """
    rated = stored(rated, "rated_documents", compression="zstd")
    hosts = host_verdicts(rated, limits).select(
        F.col("host").alias("_host"), F.col("failure_rate").alias("host_failure_rate"),
        F.col("rejected").alias("_rejected"))
    judged = rated.drop("host_failure_rate", "kept", "_n_lines").join(
        hosts, F.col("source") == F.col("_host"), "left")
    return judged.withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(F.col("_rejected"), F.lit(False))
    ).drop("_host", "_rejected")


def judge_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return judge_documents(measured(docs).drop("text")).drop("source")
