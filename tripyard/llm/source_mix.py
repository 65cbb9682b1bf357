"""Mixing sources to target weights.

Each source gets a budget of words.  Its documents are ordered by a hash of their id; key
ranges are summed first, then only the range in which the budget ends is summed document
by document.  That gives one cut per source, from which every document's share follows
without moving a text.  All of it is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table, stored
from tripyard.llm.words import count_words, words_of

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
KEY_RANGES = 4096
SEED = 20240229


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source with source_size, weight and target.

    ``sizes`` has source and size.  Sources by code point, null last, take the weights in
    turn.  Targets share the sum of all sizes by weight; none exceeds ``max_repeats`` times
    its source, and what is cut off goes to the others by weight.

    With sources in ascending order of limit per weight, the level at which the rest would
    share what the earlier ones leave rises up to the first source that stays below its
    limit and then falls, so the common level is the largest of them.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source reaches these windows, never one per document.
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((rank - 1) % len(weights) + 1).cast("int"))
    limit = max_repeats * F.col("source_size").cast("double")
    by_limit = W.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(W.unboundedPreceding, -1)
    later = by_limit.rowsBetween(W.currentRow, W.unboundedFollowing)
    whole = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    left = (F.sum("source_size").over(whole)
            - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
    return (
        totals.withColumn("weight", weight).withColumn("_limit", limit)
        .withColumn("_level", left / F.sum("weight").over(later))
        .withColumn("_level", F.max("_level").over(whole))
        .withColumn("target", F.least("_limit", F.col("weight") * F.col("_level")))
        .select("source", "source_size", "weight", "target"))


def source_cuts(sizes: DataFrame, targets: DataFrame, key_ranges: int = KEY_RANGES) -> DataFrame:
    """One row per source: how often it is taken whole, and where the last pass ends.

    ``sizes`` has source, key and size.  Documents with a key below ``cut_key`` are taken
    once more; those at it give ``cut_words`` of their ``cut_size`` words.
    """
    budget = F.round("target").cast("long")
    plan = targets.withColumn("_budget", budget).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.expr("_budget div source_size"))
        .otherwise(F.lit(0)).alias("epochs"),
        F.when(F.col("source_size") > 0, F.expr("_budget % source_size"))
        .otherwise(F.lit(0)).alias("_rest"))
    key_range = F.shiftright("key", 64 - (key_ranges - 1).bit_length())
    ranged = sizes.where(F.col("size") > 0).withColumn("_range", key_range)
    range_sums = ranged.groupBy("source", "_range").agg(F.sum("size").alias("_in_range"))
    before = F.sum("_in_range").over(W.partitionBy("source").orderBy("_range")) - F.col("_in_range")
    ends = (
        range_sums.withColumn("_before", before)
        .join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("_before") <= F.col("_rest"))
               & (F.col("_rest") < F.col("_before") + F.col("_in_range")))
        .select("_source", F.col("_range").alias("_end"), F.col("_rest") - F.col("_before")))
    ends = ends.toDF("_source", "_end", "_wanted")
    keyed = (
        ranged.join(ends, F.col("source").eqNullSafe(F.col("_source"))
                    & (F.col("_range") == F.col("_end")))
        .groupBy("_source", "_wanted", "key").agg(F.sum("size").alias("cut_size")))
    upto = F.sum("cut_size").over(W.partitionBy("_source").orderBy("key"))
    cuts = (
        keyed.withColumn("_upto", upto)
        .where((F.col("_upto") - F.col("cut_size") <= F.col("_wanted"))
               & (F.col("_wanted") < F.col("_upto")))
        .select(F.col("_source").alias("_cut_source"), F.col("key").alias("cut_key"), "cut_size",
                (F.col("_wanted") - F.col("_upto") + F.col("cut_size")).alias("cut_words")))
    return plan.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left").select(
        "_source", "source_size", "target", "epochs", "cut_key", "cut_size", "cut_words")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``docs`` with size, source_size, target and taken, all in words.

    ``taken`` counts repeats: a document of a source that is taken two and a half times
    gives two or three times its size.  The words taken from a source add up to its target
    (rounded); rows that share a doc_id split the cut in proportion.  Null texts have size
    0, a null source is a source, and columns of the same names are replaced.  The result
    depends on ids, texts and ``seed`` only.
    """
    given = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    # The given columns travel in one, where no name can clash with those of the mix.
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in given]).alias("given"), "source",
        count_words(F.col("text")).alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    sizes = stored(sized.select("source", "key", "size"), "document_sizes")
    cuts = stored(source_cuts(sizes, source_targets(sizes, weights, max_repeats)), "source_cuts")
    mixed = sized.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
    last_pass = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"),
              F.expr("cast(cast(size as decimal(19,0)) * cut_words div cut_size as long)"))
        .otherwise(F.lit(0)))
    return mixed.select(
        *[F.col(f"given.`{c}`") for c in given], "size", "source_size", "target",
        (F.col("size") * F.col("epochs") + last_pass).alias("taken"))


def taken_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken.

    A document at the end of its source's budget comes last with the words up to that end,
    joined by single spaces.
    """
    whole = F.expr("taken div size").cast("int")
    rest = (F.col("taken") % F.col("size")).cast("int")
    copies = F.concat(
        F.array_repeat(F.col("text"), whole),
        F.when(rest > 0, F.array(F.array_join(F.slice(words_of(F.col("text")), 1, rest), " ")))
        .otherwise(F.array().cast("array<string>")))
    return mixed.where(F.col("taken") > 0).withColumn("text", F.explode(copies))


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
