"""From raw documents to packed training sequences.

Five stages, each on all that the one before it kept: quality rules, near-duplicate removal,
removal of repeated passages, mixing of sources, and packing.  Each is a function of
(spark, docs, folder) that returns documents with the columns it was given, except the last,
which returns the place of every piece of text in a sequence.  Rows without a doc_id pass the
stages that compare documents unchanged; empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import passage_dedup, quality_rules, sequence_packing, simhash_dedup, source_mix
from tripyard.llm.tables import read_table, stored
from tripyard.llm.token_ids import read_tokenizer

_USED = ("doc_id", "text", "source")


def _set_aside(docs: DataFrame) -> DataFrame:
    """The columns that stages use, and all others in one, safe from name clashes."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in _USED]
    return docs.select(*_USED, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _restored(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns again; ``n_chars`` follows the text."""
    def column(name: str):
        if name in _USED:
            return F.col(name)
        if name == "n_chars":
            return F.char_length("text").cast("long").alias(name)
        return F.col(f"_others.`{name}`")

    return changed.select(*map(column, columns))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and come from an accepted host."""
    judged = quality_rules.judge_documents(quality_rules.measured(_set_aside(docs)))
    return _restored(judged.where("kept"), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = simhash_dedup.near_duplicates(docs)
    copies = groups.where(F.col("doc_id") > F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those left empty go."""
    cleaned = passage_dedup.remove_repeated_passages(_set_aside(docs))
    emptied = (F.size("removed") > 0) & (F.trim("text") == "")
    return _restored(cleaned.where(~F.coalesce(emptied, F.lit(False))), docs.columns)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = source_mix.mix_sources(_set_aside(docs))
    return _restored(source_mix.taken_documents(mixed), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of equal length."""
    return sequence_packing.pack(sequence_packing.document_pieces(docs, read_tokenizer()))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mixture", source_mixture),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each is written before the next starts."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
