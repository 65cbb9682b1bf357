"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import sys
import types
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

TOKENIZER_FILE = "byte_bpe_50k.json"
#: A single space between other characters: where a byte-level pre-tokenizer always splits.
_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Signs of white space other than single spaces, line feeds and blank lines.
_OTHER_SPACE = ["  ", " \n", "\n ", "\n\n\n", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]
#: Latin letters, of which a byte-level pre-tokenizer makes one unit.
_LETTERS = re.compile("[A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
#: Marks that follow a word and are a unit of their own.
_TAIL = ".,;:!?*$%&#|()-"
#: Characters of the texts that are looked up together, and new words in one call of the library.
_TOGETHER = 4 << 20
_NEW = 100
#: Bytes that a kept result takes beside its letters and ids.
_ENTRY = 190


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file, by default the one in the folder TOKENIZER_DIR.

    The driver reads it and sends its few MB to the tasks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class _Kept(dict):
    """Ids by word, in memory of bounded size.

    When the newest ones fill ``room`` bytes they become the older ones, and what was older and
    not asked for since is forgotten.  Frequent words thus stay.
    """

    def __init__(self, room: int):
        self.room, self.size, self.older = room, 0, {}

    def keep(self, words: list[str], ids: list[bytes]) -> None:
        self.update(zip(words, ids))
        self.size += _ENTRY * len(words) + sum(map(len, words)) + sum(map(len, ids))

    def missing(self, words: list[str]) -> list[str]:
        """Those of ``words`` that are not kept; older ones become new again."""
        absent = [w for w in words if w not in self]
        again = [w for w in absent if w in self.older]
        self.keep(again, [self.older[w] for w in again])
        return [w for w in absent if w not in self.older] if again else absent

    def turn_over(self) -> None:
        """Make room if it is used up; to be called between texts."""
        if self.size > self.room:
            self.older = dict(self)
            self.clear()
            self.size = 0


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Byte-level tokenizers treat each word apart, so many texts are split into words at once, the
    library encodes each new word, and its ids are kept for its next occurrence.  Texts that quote
    an added token, such as an end mark, and all texts of other tokenizers are encoded whole.
    """

    def __init__(self, content: str, room: int = 64 << 20):
        self.tokenizer = Tokenizer.from_str(content)
        self.words = _Kept(room)
        parts = json.loads(content)
        self.added = [t["content"] for t in parts.get("added_tokens") or []]
        splitter = parts.get("pre_tokenizer") or {}
        self.by_word = (
            splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space") and not parts.get("normalizer")
            and not parts.get("post_processor") and not any(len(t.split()) != 1 for t in self.added)
            and len(self._whole("\n")) == 4)
        if self.by_word:
            as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0x250)}
            self.model = Tokenizer(self.tokenizer.model)
            vocabulary = self.tokenizer.get_vocab()
            self.opening = np.zeros(max(vocabulary.values()) + 1, bool)
            firsts = self.letters[ord(" ")], self.letters[ord("\n")]
            self.opening[[i for token, i in vocabulary.items() if token.startswith(firsts)]] = True

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; none for null."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= _TOGETHER:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> list[bytes]:
        self.words.turn_over()
        out, even, uneven = [b""] * len(texts), {}, {}
        for i, text in enumerate(texts):
            if not text.isascii():
                text = text.encode("utf-8", "replace").decode()
            if not self.by_word or any(map(text.__contains__, self.added)):
                out[i] = self._whole(text)
            elif text and (text[0].isspace() or text[-1].isspace() or any(map(text.__contains__, _OTHER_SPACE))):
                first, *uneven[i] = _SPACE.split(text)
                out[i] = self._whole(first)
            elif text:
                # Words that open a line keep its line feed; the one before the text is dropped.
                even[i] = "\n" + text.replace("\n", " \n")
        if even:
            for i, ids in zip(even, self._look_up(pc.split_pattern(pa.array(even.values()), " "))):
                out[i] = ids[4:]
        if uneven:
            for i, ids in zip(uneven, self._look_up(pa.array(uneven.values(), pa.list_(pa.string())))):
                out[i] += ids
        return out

    def _look_up(self, texts: pa.ListArray) -> Iterator[bytes]:
        """The ids of texts given as lists of words."""
        found = texts.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(self.words.missing(words))
        ids = list(map(self.words.__getitem__, words))
        stops = np.cumsum([0, *map(len, ids)]) // 4
        by_word = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), np.frombuffer(b"".join(ids), "<u4"))
        taken = by_word.take(found.indices)
        stops = 4 * taken.offsets.to_numpy().astype(np.int64)[texts.offsets.to_numpy()]
        data = taken.values.to_numpy().tobytes()
        return (data[a:b] for a, b in zip(stops.tolist(), stops[1:].tolist()))

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words, each with the space or line feed before it."""
        letters, marked, lines, others, apart = [], [], [], [], []
        for word in words:
            if _LETTERS.fullmatch(word):
                letters.append(word)
            elif _LETTERS.fullmatch(stem := word.rstrip(_TAIL)):
                marked.append((word, stem))
            elif len(word.split()) != 1:
                apart.append(word)
            else:
                (lines if word[0] == "\n" else others).append(word)
        self.words.keep(apart, [self._whole(w if w == "\n" else " " + w) for w in apart])
        stems = self.words.missing(list({stem for _, stem in marked}.difference(letters)))
        self._learn_alike(letters + stems, " ", self.model)
        self._learn_alike(others, " ", self.tokenizer)
        self._learn_alike(lines, "", self.tokenizer)
        tails = {word[len(stem):] for word, stem in marked}
        marks = {tail: self._whole(tail) for tail in tails}
        self.words.keep([w for w, _ in marked], [self.words[stem] + marks[w[len(stem):]] for w, stem in marked])

    def _learn_alike(self, words: list[str], space: str, tokenizer: Tokenizer) -> None:
        """Encode many words in one text.  The tokens that open a word show where each begins;
        should one be missing, two words have met in a token, and each is encoded alone."""
        for i in range(0, len(words), _NEW):
            group = words[i:i + _NEW]
            text = space + space.join(group)
            if tokenizer is self.model:
                text = text.translate(self.letters)
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            starts = np.flatnonzero(self.opening[ids])
            if len(starts) == len(group):
                data, stops = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
                self.words.keep(group, [data[a:b] for a, b in zip(stops, stops[1:])])
            else:
                self.words.keep(group, [self._whole(space + word) for word in group])

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)


def worker_encoder(content: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    # Spark keeps the cores busy with tasks; threads of the library would only wait for them.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    state = sys.modules.setdefault("_token_encoder", types.ModuleType("_token_encoder"))
    if getattr(state, "content", None) != content:
        state.content, state.encoder = content, TextEncoder(content)
    return state.encoder
