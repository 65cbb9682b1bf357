"""Quality rules, source mixing and URL filtering against plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripyard.llm import quality_rules, source_mix, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def random_texts(n):
    rng = random.Random(5)
    parts = ["a", "b", "the", "é", "日本", "#*", " ", "  ", "\n", "\t", "\u00a0", "\x0b", "a b c", "|"]
    return [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_measures_equal_plain_counts(docs_of):
    texts = [None, "", " \n ", "one", "a b", "a b c", "x " * 20_000, "w" * 100_000, *random_texts(200)]
    rated = quality_rules.measured(docs_of(*enumerate(texts))).collect()
    for r in rated:
        got = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert got == measures(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])


def test_host_of_failures_is_rejected_and_small_hosts_are_not(docs_of):
    clean = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    rows = [(i, clean(i) if i % 10 == 0 else "short", "bad") for i in range(200)]
    rows += [(1000 + i, clean(i), f"good{i % 5}") for i in range(200)]
    rows += [(2000, "short", "tiny"), (2001, clean(1), "tiny"), (2002, clean(2), None), (2002, clean(2), None)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(
        quality_rules.measured(docs_of(*rows))).collect()}
    assert not any(kept[i] for i in range(200))
    assert all(kept[1000 + i] for i in range(200))
    assert not kept[2000] and kept[2001] and kept[2002]


def test_rules_keep_other_columns_and_empty_tables(docs_of):
    docs = docs_of((1, "a"), (None, None)).withColumn("kept", F.lit("old")).withColumn("other", F.lit(7))
    assert {r.other for r in quality_rules.judge_documents(quality_rules.measured(docs)).collect()} == {7}
    assert quality_rules.judge_documents(quality_rules.measured(docs_of())).count() == 0


def expected_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, fixed, total = {}, set(), sum(sizes.values())
    while len(fixed) < len(names):
        rest = total - sum(target[s] for s in fixed)
        share = rest / sum(weight[s] for s in names if s not in fixed)
        over = {s for s in names if s not in fixed and share * weight[s] > 3 * sizes[s]}
        if not over:
            target |= {s: share * weight[s] for s in names if s not in fixed}
            break
        target |= {s: 3.0 * sizes[s] for s in over}
        fixed |= over
    return target


def mix_rows():
    rng = random.Random(3)
    sources = ["a", "B", "é", "z", None, "tiny", "hot"]
    rows = [(i, "w " * rng.randint(0, 200), rng.choice(sources[:5])) for i in range(300)]
    return rows + [(900, "x y", "tiny"), (901, None, "tiny"), (902, "", "void")] + [
        (1000 + i, "v " * 40, "hot") for i in range(200)] + [(7, "same row", "a")] * 3


def test_mix_meets_its_targets(docs_of):
    rows = mix_rows()
    docs = docs_of(*rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    want = expected_targets(sizes)
    mixed = source_mix.mix_sources(docs).collect()
    taken = Counter()
    for r in mixed:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= 3, source
    again = source_mix.mix_sources(docs.repartition(5)).collect()
    key = lambda r: (r.doc_id, r.size, r.taken)
    assert sorted(map(key, mixed)) == sorted(map(key, again))


def test_taken_documents_hold_the_words_taken(docs_of):
    mixed = source_mix.mix_sources(docs_of(*mix_rows()))
    total = mixed.agg(F.sum("taken")).first()[0]
    words = sum(len(WORD.findall(r.text)) for r in source_mix.taken_documents(mixed).collect())
    assert words == total
    assert source_mix.taken_documents(source_mix.mix_sources(docs_of())).count() == 0


def test_mix_keeps_columns_of_any_name(docs_of):
    names = ["epochs", "cut_key", "cut_size", "cut_words", "key", "given", "_source", "weight", "a.b"]
    docs = docs_of(*mix_rows())
    mixed = source_mix.mix_sources(docs.withColumns({n: F.col("doc_id") for n in names} | {"taken": F.lit("old")}))
    assert mixed.columns == [*docs.columns, *names, "size", "source_size", "target", "taken"]
    rows = mixed.collect()
    assert all(r[n] == r.doc_id for r in rows for n in names)
    plain = source_mix.mix_sources(docs).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in plain)


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://A.Example.COM/en/1?q#x", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://x.com", "x.com", "", None, "allow"),
    ("https://a.net/es/?u=http://b.com/", "a.net", "/es/", "net/es/", "block"),
    ("https://a.net/esx", "a.net", "/esx", None, "allow"),
    ("x://h?a/b", "h", "", None, "allow"),
    ("no address", "", "", None, "allow"),
    ("É://ÉA.org/\nb", "Éa.org", "/\nb", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_site_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    row = url_filter.judge_urls(pages, pages.limit(0).selectExpr("url", "true as unwanted")).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_mined_combinations_block_other_pages(spark):
    # Made-up addresses: only casino together with bonus leads to unwanted pages.
    rows = [(f"http://s{i % 7}.org/casino/bonus/{i}", True) for i in range(80)]
    rows += [(f"http://s{i % 7}.org/casino/news/{i}", False) for i in range(300)]
    rows += [(f"http://s{i % 7}.org/shop/bonus/{i}", False) for i in range(300)]
    labelled = spark.createDataFrame(rows, "url string, unwanted boolean")
    pages = spark.createDataFrame(
        [(1, "http://new.org/bonus/casino"), (2, "http://new.org/casino"), (3, "http://new.org/bonus"),
         (1, "http://new.org/bonus/casino")], "page_id long, url string")
    got = {(r.page_id, r.verdict) for r in url_filter.judge_urls(pages, labelled).collect()}
    assert got == {(1, "block"), (2, "allow"), (3, "allow")}


def test_long_query_strings_and_small_families(spark):
    """Made-up addresses: forty fixed words on one site, and a spam family of 60 pages among 20,000."""
    words = "&".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}=x" for i in range(40))
    rows = [(f"http://long.org/?{words}&n={i}", i % 2 == 0) for i in range(400)]
    rows += [(f"http://s{i % 9}.org/pills/{i}", True) for i in range(60)]
    rows += [(f"http://s{i % 9}.org/page/{i}", i % 20 == 0) for i in range(20_000)]
    labelled = spark.createDataFrame(rows, "url string, unwanted boolean")
    pages = spark.createDataFrame([(1, "http://new.org/pills"), (2, f"http://new.org/?{words}"), (3, None)], "_tokens long, url string")
    got = {(r._tokens, r.verdict) for r in url_filter.judge_urls(pages, labelled).collect()}
    assert got == {(1, "block"), (2, "allow"), (3, "allow")}
