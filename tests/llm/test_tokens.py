"""Token ids, packing and token files: exact round trips."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripyard.llm import sequence_packing, token_files
from tripyard.llm.token_ids import TextEncoder, read_tokenizer
from tripyard.session import fresh_dir

PARTS = ["a", "The", "é", "ß", " ", "  ", "\n", "\t", "\r\n", "'s", "'ll", "don't", "3.5", "!!", "***", "…", "日本",
         "🙂", "\u00a0", "\x85", "-", "x|", "<|endoftext|>", "İ", "\u0300", "_", "\x00", "word.", " of", " the,"]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer()


@pytest.fixture(scope="module")
def plain(tokenizer):
    library = Tokenizer.from_str(tokenizer)
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def odd_texts(n):
    rng = random.Random(8)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_encoder_equals_the_library(tokenizer, plain):
    encoder = TextEncoder(tokenizer, room=10_000)
    for text in [None, "", *odd_texts(3000)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text), repr(text)


def test_texts_encoded_together_equal_the_library(tokenizer, plain):
    """New words share calls of the library, whatever stands beside them."""
    texts = [None, "", "One line,\nthen (more)\n\nétés: 3.5 don't\n", "a  b \n c", *odd_texts(2000)]
    encoder = TextEncoder(tokenizer, room=10_000)
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(texts)]
        assert found == [plain(text) for text in texts]


def test_quoted_end_mark_is_one_token(tokenizer):
    ids = np.frombuffer(TextEncoder(tokenizer).encode("a <|endoftext|> b"), "<u4").tolist()
    assert ids == [64, 220, 50256, 275]


@pytest.mark.parametrize("low, high, n", [(1, 40, 500), (20, 60, 300), (51, 100, 50), (30, 36, 200), (100, 100, 7)])
def test_plans_use_every_piece_once(low, high, n):
    rng = random.Random(n)
    counts = Counter(rng.randint(low, high) for _ in range(n))
    plan = sequence_packing.plan_sequences(counts, 100)
    used = Counter()
    for filling, times in plan:
        assert sum(filling) <= 100 and times > 0
        for length in filling:
            used[length] += times
    assert used == counts
    assert sum(t for _, t in plan) <= sum(t for _, t in sequence_packing.best_fit(counts, 100))


def test_search_beats_best_fit():
    counts = Counter([7, 6, 4, 3, 2, 2])
    assert sum(t for _, t in sequence_packing.best_fit(counts, 12)) == 3
    assert sum(t for _, t in sequence_packing.plan_sequences(counts, 12)) == 2


def test_fillings_of_many_pieces():
    counts = {800: 1000, 450: 1000, 400: 1000, 398: 1000}  # one of each fills a sequence
    assert sum(t for _, t in sequence_packing.plan_sequences(counts)) == 1000


def fewest_sequences(lengths, capacity):
    """Every piece tried in every sequence."""
    best = len(lengths)

    def place(at, rooms):
        nonlocal best
        if at == len(lengths):
            best = min(best, len(rooms))
        elif len(rooms) < best:
            for i, room in enumerate(rooms):
                if room >= lengths[at]:
                    place(at + 1, [*rooms[:i], room - lengths[at], *rooms[i + 1:]])
            place(at + 1, [*rooms, capacity - lengths[at]])

    place(0, [])
    return best


def test_whole_search_finds_the_optimum():
    rng = random.Random(6)
    for _ in range(60):
        lengths = [rng.randint(10, 60) for _ in range(rng.randint(1, 8))]
        plan = sequence_packing.plan_sequences(Counter(lengths), 100, 10**6, None)
        assert sum(t for _, t in plan) == fewest_sequences(lengths, 100)


def test_kept_words_stay_within_bounds(tokenizer, plain):
    """A small cache forgets rare words, and results stay those of the library."""
    rng, encoder = random.Random(3), TextEncoder(tokenizer, 50_000)
    for _ in range(40):
        text = "the same " + " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(200))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text)
        assert encoder.words.size < 150_000 and len(encoder.words) + len(encoder.words.older) < 1500


def test_packed_pieces_rebuild_the_documents(docs_of, tokenizer, plain):
    texts = [None, "", "one two " * 400, *odd_texts(200)]
    docs = docs_of(*enumerate(texts), (1, "again"), (None, "no id"))
    packed = sequence_packing.pack(
        sequence_packing.document_pieces(docs, tokenizer, 64, with_ids=True), 64).collect()
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and r.length * 4 == len(r.ids)
        filled[r.sequence_id] = r.offset + r.length
        assert r.ids_crc32 == zlib.crc32(r.ids)
    assert max(filled.values()) <= 64
    for i in (0, 2, 3, 50, None):
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == plain("no id" if i is None else texts[i]) + [0]
        assert all(r.length == 64 for r in pieces[1:])
    assert sequence_packing.pack(sequence_packing.document_pieces(docs_of(), tokenizer)).count() == 0


def test_code_lengths_are_best_and_limited():
    counts = {i: 1 << i for i in range(12)}
    free, short = token_files.code_lengths(counts, 20), token_files.code_lengths(counts, 5)
    assert sorted(free.values()) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 11]
    assert max(short.values()) == 5 and sum(2.0 ** -n for n in short.values()) == 1
    assert token_files.code_lengths({7: 3}) == {7: 1} and token_files.code_lengths({}) == {}
    with pytest.raises(ValueError):
        token_files.code_lengths(dict.fromkeys(range(9), 1), 3)


def test_token_files_look_up_texts_together(docs_of, tokenizer, plain, monkeypatch):
    """Documents are not encoded one by one, and every text has the ids of the library."""
    texts, groups = [None, "", *odd_texts(60)], []

    class Together:
        def encode_all(self, texts):
            return groups.append(len(texts)) or TextEncoder(tokenizer).encode_all(texts)

    monkeypatch.setattr(token_files, "worker_encoder", lambda content: Together())
    docs = docs_of(*enumerate(texts))
    monkeypatch.setattr(type(docs), "mapInPandas", lambda df, f, schema: f(iter([df.toPandas()])))
    blocks = list(token_files._blocks(docs, tokenizer, 2))
    ids = np.frombuffer(b"".join(i for b in blocks for i in b["ids"]), "<u4").tolist()
    assert groups == [len(texts)] and ids == [i for text in texts for i in [*plain(text), 2]]


@pytest.mark.parametrize("n", [1, 2, 255, 256, 257, 5000])
def test_bit_strings_round_trip(n):
    ids = np.random.default_rng(n).geometric(0.02, n).astype("<u4")
    code = token_files.HuffmanCode(token_files.code_lengths(Counter(ids.tolist())))
    data, offsets = token_files.encode_ids(ids, *code.encoder())
    assert (token_files.decode_ids(data, offsets, n, *code.decoder(), code.longest) == ids).all()


def test_files_hold_all_documents_in_order(spark, docs_of, tokenizer, plain):
    texts = [None, "", "long " * 30_000, *odd_texts(300)]
    docs = docs_of(*enumerate(texts), (None, "no id"), (2, "same id")).repartition(7).withColumn("part", F.lit("x"))
    path = fresh_dir(spark, "token_files_test")
    token_files.write_token_files(docs, path, tokenizer)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 0, 1, 2, *range(2, len(texts))]
    start = 0
    for r in got:
        assert (r.start, r.n_tokens * 4, r.ids_crc32) == (start, len(r.ids), zlib.crc32(r.ids))
        start += r.n_tokens
        if r.doc_id not in (None, 2):
            assert np.frombuffer(r.ids, "<u4").tolist() == [*plain(texts[r.doc_id]), 2]


def test_empty_table_gives_empty_files(spark, docs_of, tokenizer):
    path = fresh_dir(spark, "token_files_test")
    token_files.write_token_files(docs_of(), path, tokenizer)
    assert token_files.read_token_files(spark, path).count() == 0
