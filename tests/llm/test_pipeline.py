"""The corpus pipeline over small and odd documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 9))) for _ in range(n))


def test_stages_take_effect_and_keep_columns(spark):
    rng = random.Random(6)
    passage = prose(rng, 80)
    rows = [(i, prose(rng, 100) + "\n" + passage, "s1") for i in range(4)]
    rows += [(10, rows[0][1], "s2"), (11, "too short", "s2"), (12, None, None), (13, prose(rng, 90), None),
             (None, prose(rng, 70), "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"n_chars": F.char_length("text").cast("long"), "kept": F.lit("own"), "size": F.lit(5), "_words": F.lit("w")})
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage").select("*")
        seen[name] = docs.collect()
        assert docs.columns == ["doc_id", "text", "source", "n_chars", "kept", "size", "_words"]
        assert all((r.kept, r["size"], r._words, r.n_chars) == ("own", 5, "w", len(r.text)) for r in seen[name])
    ids = {name: {r.doc_id for r in rows} for name, rows in seen.items()}
    assert ids["quality rules"] == {0, 1, 2, 3, 10, 13, None}
    assert ids["near duplicates"] == ids["repeated passages"] == {0, 1, 2, 3, 13, None}
    words = {r.doc_id: len(r.text.split()) for r in seen["repeated passages"]}
    assert words[0] == 180 and all(100 <= words[i] < 150 for i in (1, 2, 3))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in packed} == ids["source mixture"]


def test_empty_documents_give_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
