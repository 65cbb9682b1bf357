"""SimHash groups and repeated passages against brute force."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tripyard.llm import passage_dedup, simhash_dedup
from tripyard.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """Smallest member reachable from each of ``prints``."""
    found = {}
    for start in sorted(prints):
        todo = [start] if start not in found else []
        while todo:
            at = todo.pop()
            found[at] = start
            todo += [p for p in prints if p not in found and (p ^ at).bit_count() <= distance]
    return found


def test_fingerprints():
    for text in [None, "", "one", "A b", "a B c d É", "x " * 500, "ä\u00a0ö ü", "a\x0bb\tc"]:
        assert simhash_dedup.text_fingerprint(text) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("dense_bucket", [64, 2])
def test_all_near_fingerprints_are_linked(spark, dense_bucket):
    rng = random.Random(1)
    centres = [rng.getrandbits(63) for _ in range(40)] + [0]
    prints = set(centres)
    for c in centres[:20]:
        for _ in range(15):
            c ^= (1 << rng.randrange(63)) | (1 << rng.randrange(63))
            prints.add(c)
    links = simhash_dedup.near_prints(
        spark.createDataFrame([(p,) for p in prints], "print long"), 2, dense_bucket)
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links.collect())
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = groups(prints, 2)
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(300)] + [(500, 400), (400, 500), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(301), 0), 400: 400, 500: 400}


def test_groups_of_documents(docs_of):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base.upper()), (9, base + " end"), (4, None), (2, ""), (8, "other text here now"),
            (None, base), (8, "other text here now")]
    got = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(
        docs_of(*rows).withColumn("component_id", F.lit("x"))).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    near = (prints[9] ^ prints[5]).bit_count() <= 2
    assert got == {5: 3, 3: 3, 9: 3 if near else 9, 4: 2, 2: 2, 8: 8, None: 3}
    assert simhash_dedup.near_duplicates(docs_of()).count() == 0


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 9))) for _ in range(n))


def test_copied_passages_go_and_the_rest_stays(docs_of):
    rng = random.Random(2)
    passage = prose(rng, 70)
    own = {i: (prose(rng, 80), prose(rng, 80)) for i in range(12)}
    rows = [(i, f"{a} {passage}\n{b}") for i, (a, b) in own.items()]
    alone = prose(rng, 200)
    rows += [(50, alone), (51, None), (52, ""), (None, passage), (53, "short shared line"), (54, "short shared line")]
    got = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(docs_of(*rows)).collect()}
    texts = dict(rows)
    for i in (0, 50, 51, 52, 53, 54, None):
        assert got[i].text == texts[i] and not got[i].removed
    for i in range(1, 12):
        cut = "".join(texts[i][s["start"]:s["end"]] for s in got[i].removed)
        assert len(cut.split()) >= 35 and cut.strip() in f"{passage}\n"
        assert len(got[i].text) + len(cut) == len(texts[i])
        assert got[i].text.startswith(own[i][0]) and got[i].text.endswith(own[i][1])


def test_passages_in_odd_tables(docs_of):
    rng = random.Random(4)
    text = "é" * 5000 + " " + prose(rng, 5000) + "\ud83d".encode("utf-8", "replace").decode()
    docs = docs_of((1, text), (1, text), (2, text)).withColumn("removed", F.lit(1))
    got = passage_dedup.remove_repeated_passages(docs).collect()
    assert [r.text for r in got if r.doc_id == 1] == [text] * 2
    assert all(r.text == "" for r in got if r.doc_id == 2)
    assert passage_dedup.remove_repeated_passages(docs_of()).count() == 0


def test_a_text_of_borrowed_phrases_stays(docs_of):
    """Made-up texts: one is stitched from short pieces of thirty others."""
    rng = random.Random(8)
    others = [prose(rng, 200) for _ in range(30)]
    stitched = " ".join(" ".join(t.split()[50:56]) for t in others)
    got = passage_dedup.remove_repeated_passages(docs_of(*enumerate([*others, stitched]))).collect()
    assert all(not r.removed for r in got)


def test_removed_passages_equal_brute_force(docs_of):
    """Every run of chunks compared as text with those of all earlier documents."""
    rng, chunking = random.Random(9), passage_dedup.Chunking()
    shared = [prose(rng, rng.randint(10, 90)) for _ in range(12)]
    texts = [" ".join(rng.choice(shared) if rng.random() < 0.4 else prose(rng, 30) for _ in range(6)) for _ in range(40)]
    texts += ["same words " * 60, "same words " * 50, texts[3]]
    seen, expected = set(), []
    for text in texts:
        ends, words = passage_dedup.chunk_ends(text.encode(), chunking)
        starts = [0, *ends.tolist()]
        chunks = [text[a:b].rstrip() for a, b in zip(starts, starts[1:])]
        runs, firsts = {}, [i for i in range(len(chunks)) if sum(words[i:]) >= chunking.min_words]
        for i in firsts:
            after = next(j for j in range(i, len(chunks) + 1) if sum(words[i:j]) >= chunking.min_words)
            runs[i, after] = tuple(chunks[i:after])
        if firsts:
            runs[firsts[-1], len(chunks)] = tuple(chunks[firsts[-1]:])
        gone = {k for (a, b), run in runs.items() if run in seen for k in range(a, b)}
        expected.append("".join(text[starts[k]:starts[k + 1]] for k in range(len(chunks)) if k not in gone))
        seen |= set(runs.values())
    got = passage_dedup.remove_repeated_passages(docs_of(*enumerate(texts)).withColumn("_clean", F.lit("extra"))).collect()
    assert [r.text for r in sorted(got)] == expected and expected != texts and {r._clean for r in got} == {"extra"}
