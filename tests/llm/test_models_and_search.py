"""Quality scores, licence notices and nearest neighbours."""

import random

import numpy as np
from pyspark.sql import functions as F

from tripyard.llm import license_scan, quality_score, vector_search


def texts(rng, good, n):
    """Made-up prose: sentences in lower case, or shouting."""
    syllables = ["an", "to", "re", "ling", "er", "tion", "sta", "mo"]
    for _ in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 120))]
        yield " ".join(words) + "." if good else "!! ".join(w.upper() for w in words)


def fit_quality(spark, rows):
    """A model from (text, good)."""
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, good boolean")
    return quality_score.fit(docs.select("doc_id", "text"), docs.select("doc_id", "good"))


def test_scores_separate_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(t, good) for good in (True, False) for t in texts(rng, good, 200)] + [(None, True), ("x", None)]
    model = fit_quality(spark, rows)
    unseen = [(t, good) for good in (True, False) for t in texts(rng, good, 100)]
    scored = spark.createDataFrame(unseen, "text string, good boolean").withColumn(
        "score", quality_score.quality_score(model, F.col("text"))).collect()
    right = [(r.score >= 0.3) == r.good for r in scored]
    assert sum(right) >= 0.97 * len(right)
    odd = model.scores(["", " ", "z" * 500_000, "\udc80"])
    assert ((0 <= odd) & (odd <= 1)).all()


def test_copies_take_one_place_in_the_sample(spark):
    """Made-up texts: 300 copies of one and 40 others."""
    rows = [(i, "copy" if i < 300 else f"text {i}", True) for i in range(340)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    drawn, shares = quality_score.draw_texts(docs.select("doc_id", "text"), docs.select("doc_id", "good"))
    assert sorted(drawn[True]) == sorted({t for _, t, _ in rows}) and shares == {True: 340}


def test_scores_without_one_of_the_labels(spark):
    for rows in ([], [("good text", True)] * 3):
        model = fit_quality(spark, rows)
        scores = model.scores(["", "anything"])
        assert scores[0] == scores[1] == (len(rows) + 1) / (len(rows) + 2)


def test_licence_notices(docs_of):
    mit, apache = license_scan.TEMPLATES["MIT"], license_scan.TEMPLATES["Apache-2.0"]
    changed = mit[1].replace("copy, modify, merge", "copy, change, merge")
    rows = [
        (1, f"Some text.\n{mit[0]}\nMore text."), (2, f"{apache[1]}\n\nbody {'word ' * 3000}\n{mit[0]}"),
        (3, changed), (4, "My driving licence was lost."), (5, None), (6, ""), (7, "licence"), (7, mit[0])]
    got = {(r.doc_id, r.license): r for r in license_scan.scan_licenses(docs_of(*rows)).collect()}
    assert set(got) == {(1, "MIT"), (2, "Apache-2.0"), (2, "MIT"), (3, "MIT"), (7, "MIT")}
    assert rows[0][1][got[1, "MIT"].start:got[1, "MIT"].end] == mit[0]
    assert got[1, "MIT"].exact and not got[3, "MIT"].exact
    assert (got[3, "MIT"].missing, got[3, "MIT"].added) == (["modify,"], ["change,"])
    assert license_scan.scan_licenses(docs_of()).count() == 0


def test_licence_notices_anywhere_in_a_line():
    scan, templates = license_scan.LicenseScanner().scan, license_scan.TEMPLATES
    header = templates["MPL-2.0"][0].replace("Public License", "Public\nLicense")
    notices = [("MIT", templates["MIT"][0]), ("MPL-2.0", header), ("MIT", templates["MIT"][0]),
               ("GPL-3.0", templates["GPL-3.0"][0]), ("Apache-2.0", templates["Apache-2.0"][1])]
    text = "The licence of a driver is a card. " + " ".join(
        f"One more sentence stands here, and a second one. {notice}" for _, notice in notices)
    assert [(f[0], text[f[1]:f[2]]) for f in scan(text)] == notices


def test_licence_notices_of_other_licences():
    scan = license_scan.LicenseScanner().scan
    by = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    gpl = "This work is licensed under the GNU {}General Public License, version {}."
    unknown = ["Released under the Zope License.", "Licensed under CC BY-SA 2.5.", "Licensed under CC BY 2.0.",
               "Licensed under the Apache License, Version 1.1.", gpl.format("", 1), gpl.format("Library ", 2),
               "SPDX-License-Identifier: EPL-2.0", "He told us that the MIT License is short.",
               "The MIT License (MIT) was the topic of the day."]
    assert [text for text in unknown if list(scan(text))] == []
    known = {
        "Released under the BSD License.": "BSD", "# BSD 3-Clause License": "BSD-3-Clause",
        "BSD 2-Clause License\n": "BSD-2-Clause", "MIT License": "MIT", " * The MIT License (MIT)": "MIT",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY 3.0.": "CC-BY-3.0", "It is licensed under CC BY 4.0 now.": "CC-BY-4.0",
        by.format(""): "CC-BY-4.0", by.format(" NonCommercial"): "CC-BY-NC-4.0",
        by.format("-ShareAlike"): "CC-BY-SA-4.0", by.format("-NoDerivatives"): "CC-BY-ND-4.0",
        gpl.format("", 2): "GPL-2.0", gpl.format("", "3.0"): "GPL-3.0", gpl.format("Lesser ", 3): "LGPL-3.0",
        gpl.format("Lesser ", "2.1"): "LGPL-2.1", gpl.format("Affero ", 3): "AGPL-3.0",
        "// SPDX-License-Identifier: MIT": "MIT", "x = 1  # SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0"}
    assert {text: [f[0] for f in scan(text)] for text in known} == {text: [name] for text, name in known.items()}


def test_every_notice_is_found_as_itself():
    scan = license_scan.LicenseScanner().scan
    notices = [(name, text) for name, texts in license_scan.TEMPLATES.items() for text in texts]
    text = "\n".join(f"A sentence on something else.\n{notice}\n" for _, notice in notices)
    assert [(f[0], text[f[1]:f[2]], f[5]) for f in scan(text)] == [(*notice, True) for notice in notices]


def nearest(rows, queries, k):
    usable = {(i, tuple(v)) for i, v in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q, a in usable:
        if q in queries:
            away = sorted({(float(np.sqrt(np.square(np.array(b) - np.array(a)).sum())), i)
                           for i, b in usable if i != q and len(b) == len(a)})
            out[q] = away[:k]
    return out


def vector_rows():
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(600)]
    rows += [(1000 + i, [1.0] * 8) for i in range(300)]
    return rows + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] + [1.0] * 7),
                   (2003, [None] + [1.0] * 7), (2004, [float("inf")] * 8), (2005, []), (None, [1.0] * 8), (5, rows[5][1])]


def test_factor_one_is_exact(spark):
    rows, queries = vector_rows(), {0, 5, 77, 1000, 1299, 2001, 2002}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(
        vectors, vectors.where(F.col("vec_id").isin(*queries)), 10, shard_rows=200, query_rows=2).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got == nearest(rows, queries, 10)


def test_repeated_rows_take_one_place(spark):
    # Neighbours 1 to 30 stand ever farther away; 1 is repeated, and 2 also has a far vector.
    rows = [(0, [1.0, 0.0])] + [(i, [1.0, float(i)]) for i in range(1, 31)]
    rows += [(1, [1.0, 1.0])] * 40 + [(2, [1.0, 5.5])] * 3
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for shard_rows in (4096, 20):
        found = vector_search.nearest_neighbours(
            vectors, vectors.where("vec_id = 0"), 10, shard_rows=shard_rows).orderBy("rank").collect()
        assert [(r.rank, r.vec_id, r.score) for r in found] == [(i, i, float(i)) for i in range(1, 11)]


def test_relaxed_search_finds_most(spark):
    rows, queries = vector_rows(), set(range(0, 600, 10))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = vectors.where(F.col("vec_id").isin(*queries))
    found = vector_search.nearest_neighbours(vectors, asked, 10, factor=0.7).collect()
    want = nearest(rows, queries, 10)
    hits = sum((r.score, r.vec_id) in want[r.query_id] for r in found)
    assert hits >= 0.9 * sum(map(len, want.values()))
    assert vector_search.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
    assert vector_search.nearest_neighbours(vectors.limit(3), vectors.limit(1)).count() == 2


def test_far_shards_are_skipped(spark):
    """Made-up vectors: forty dense groups far from each other, one of them with a third of all rows."""
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(40, 8)) * 100
    rows = [(i, (middles[i % 40 if i % 3 else 7] + rng.normal(size=8)).tolist()) for i in range(4000)]
    rows += [(5000, [1.0, 2.0]), (5001, [3.0, 2.0]), (5002, [1.0] * 12), (5003, [2.0] * 12)]
    queries = {*range(0, 4000, 50), 5000, 5003}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").cache()
    asked = vectors.where(F.col("vec_id").isin(*queries))
    started, visits, index = vector_search.shard_visits(vectors, asked, 10, 1.0, 100, 1000)
    blocks = asked.count()
    assert visits.count() < 0.3 * min(blocks, 41) * index.count()
    got = {}
    for r in vector_search.nearest_neighbours(vectors, asked, 10, shard_rows=100).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got == nearest(rows, queries, 10)
