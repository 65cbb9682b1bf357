"""Finding licence notices by conditional compression.

A passage that repeats a licence text compresses to almost nothing when that text is the
compressor's dictionary.  Around every cue word, each template is laid over the text at the
places where its own cue words would meet it.  The passages that keep most of a template's
words are compressed with it; the template that saves most wins, if the passage names the same
licence and version.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table

#: Conditions of the Creative Commons licences by their short names, and the versions in use.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"4.0": "International", "3.0": "Unported"}

#: The GNU licences, with the names that their notices use.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

#: Other notices in their published wording, by SPDX id.
OTHERS = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions:",
        "MIT License",
        "The MIT License (MIT)",
    ],
    "ISC": [
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Released under the BSD 2-Clause License."],
    "BSD-3-Clause": ["BSD 3-Clause License", "Released under the BSD 3-Clause License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}


def _templates() -> dict[str, list[str]]:
    """All notices by SPDX id, each id with its machine-readable line."""
    found = {name: list(texts) for name, texts in OTHERS.items()}
    for name, (title, version) in GNU.items():
        found[name] = [
            f"This work is licensed under the {title}, version {version}.",
            "This program is free software: you can redistribute it and/or modify it under the terms of "
            f"the {title} as published by the Free Software Foundation, either version {version} of the "
            "License, or (at your option) any later version."]
    for version, region in CC_VERSIONS.items():
        for short, conditions in CC_CONDITIONS.items():
            found[f"CC-{short}-{version}"] = [
                f"Licensed under CC {short} {version}.",
                f"This work is licensed under a Creative Commons {conditions} {version} {region} License."]
    for name, texts in found.items():
        ids = [f"{name}-only", f"{name}-or-later", name] if name in GNU else [name]
        texts += [f"SPDX-License-Identifier: {i}" for i in ids if i != "BSD"]
    return found


TEMPLATES = _templates()
#: Every notice has one of these words, anywhere in it.
CUE = r"(?i)licen[cs]e|hereby\s+granted|redistribut|creative\s+commons"
#: Notices of up to so many words without a colon are titles; they count only if they fill their
#: line, as prose that speaks of a licence grants none.
TITLE_WORDS = 4
#: What tells licences apart: names, versions and conditions.  A notice has those of its template
#: and no others, however small the difference in wording.
MARKS = re.compile(
    r"(?i)(?<![^\W_])(?:"
    r"mit|isc|apache|bsd|gnu|a?gpl|lgpl|lesser|library(?= general)|affero|free documentation|mozilla|eclipse|zope"
    r"|python|artistic|academic|boost|zlib|microsoft|european|common development|open database|creative commons"
    r"|cc0?|by(?=[\s-]+(?:nc|sa|nd|\d))|nc|sa|nd|attribution|non-?\s?commercial|share-?\s?alike|no-?\s?deriv\w*"
    r"|[vr]?\d+(?:\.\d+)*)(?![^\W_])")
MIN_SAVED = 0.4
MIN_WORDING = 0.8
_WORD = re.compile(r"[^\s]+")
_REST_OF_LINE = re.compile(r"(?:(?!\n)[\W_])*+(?:\n|\Z)")
FINDINGS = ("license string, start long, end long, saved double, wording double, exact boolean, "
            "missing array<string>, added array<string>")


def _plain(word: str) -> str:
    """A word without case and marks around it; version 3.0 is version 3."""
    return re.sub(r"(?<=\d)\.0\Z", "", word.strip("\"'“”.,;:()").lower())


def _marks(text: str) -> set[str]:
    """The marks of a text; version 2 and v2.0 are one."""
    found = (re.sub(r"[\s-]", "", m[0].lower()) for m in MARKS.finditer(" ".join(text.split())))
    return {re.sub(r"^[vr](?=\d)|(?<=\d)(\.0)+$", "", mark) for mark in found}


def _with_slack(words: int) -> int:
    """As many words as a notice has, and a fifth more for additions."""
    return int(words * 1.2) + 2


def _aligned(found: list[str], wanted: list[str]) -> list[tuple[int, int]]:
    """Places (in ``found``, in ``wanted``) of equal words in the same order, for the passage of
    ``found`` that has most of them and few others in between."""
    best = none = (0, None)
    row = [none] * (len(wanted) + 1)
    for i, word in enumerate(found):
        above, row = row, [none]
        for k, other in enumerate(wanted):
            score, pairs = above[k + 1]
            here = (score - 1, pairs) if score > 1 else none
            if row[k][0] > here[0]:
                here = row[k]
            if word == other and above[k][0] + 2 > here[0]:
                here = above[k][0] + 2, ((i, k), above[k][1])
            row.append(here)
        if row[-1][0] > best[0]:
            best = row[-1]
    places, pairs = [], best[1]
    while pairs:
        place, pairs = pairs
        places.append(place)
    return places[::-1]


def _fills_line(text: str, start: int, end: int) -> bool:
    """Whether nothing but marks, as of comments or headings, stands on the lines of a passage beside it."""
    while start and text[start - 1] != "\n":
        start -= 1
        if text[start].isalnum():
            return False
    return _REST_OF_LINE.match(text, end) is not None


class Nearby:
    """The words of a text around places that move forward; each word is prepared once.

    ``starts`` has the place of every word.
    """

    def __init__(self, text: str, starts: array):
        self.text, self.starts, self.low, self.found, self.plain = text, starts, 0, [], []

    def words(self, low: int, high: int) -> tuple[list[re.Match], list[str]]:
        """The words number ``low`` to ``high`` as they stand and in plain form; ``low`` never falls."""
        done = low - self.low
        self.low, self.found, self.plain = low, self.found[done:], self.plain[done:]
        more = [_WORD.match(self.text, at) for at in self.starts[low + len(self.found):high]]
        self.found += more
        self.plain += [_plain(m[0]) for m in more]
        return self.found, self.plain


class LicenseScanner:
    """Finds the notices of ``templates`` in one text after the other."""

    def __init__(self, templates: dict[str, list[str]] = TEMPLATES):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.cue = re.compile(CUE)
        self.notices = []
        for name, texts in templates.items():
            for text in texts:
                raw = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                starts = [m.start() for m in _WORD.finditer(text)]
                cues = {bisect_right(starts, m.start()) - 1 for m in self.cue.finditer(text)}
                words = _WORD.findall(text)
                plain = [_plain(w) for w in words]
                title = len(words) <= TITLE_WORDS and ":" not in text
                self.notices.append((name, words, title, plain, frozenset(plain), cues, _marks(text),
                                     zstandard.ZstdCompressor(level=3, dict_data=raw)))
        self.reach = max((_with_slack(len(words)) for _, words, *_ in self.notices), default=0)

    def at(self, text: str, near: Nearby, cue: int, floor: int) -> tuple | None:
        """The best notice around the word number ``cue``, from the word ``floor`` on."""
        low = max(floor, cue - 2 * self.reach)
        found, plain = near.words(low, cue + 2 * self.reach)
        there, best = set(plain), None
        for name, words, title, wanted, different, cues, marks, compressor in self.notices:
            if len(different - there) > (1 - MIN_WORDING) * len(words):
                continue
            slack = _with_slack(len(words)) - len(words)
            for first in {cue - low - c for c in cues}:
                # Once around the cue, and again around the words that agree.
                for _ in range(2):
                    left = max(0, first - slack)
                    same = _aligned(plain[left:max(0, first + len(words) + slack)], wanted)
                    if not same:
                        break
                    first = left + same[0][0] - same[0][1]
                wording = len(same) / len(words)
                if wording < MIN_WORDING:
                    continue
                a, b = left + same[0][0], left + same[-1][0] + 1
                # A notice further on has its own cue; this one may be a changed word at the edge.
                if not a - same[0][1] <= cue - low < b + len(words) - 1 - same[-1][1]:
                    continue
                span = found[a].start(), found[b - 1].end()
                if _marks(text[slice(*span)]) != marks or title and not _fills_line(text, *span):
                    continue
                block = text[slice(*span)].encode("utf-8", "replace")
                saved = len(self.plain.compress(block)) - len(compressor.compress(block))
                if saved < MIN_SAVED * len(block) or best and saved <= best[0]:
                    continue
                kept_a, kept_b = {left + i for i, _ in same}, {k for _, k in same}
                missing = [w for k, w in enumerate(words) if k not in kept_b]
                added = [found[i][0] for i in range(a, b) if i not in kept_a]
                exact = [m[0] for m in found[a:b]] == words
                best = saved, (name, *span, saved / len(block), wording, exact, missing, added)
        return best and best[1]

    def scan(self, text: str) -> Iterator[tuple]:
        """All notices of a text in order; they do not overlap."""
        starts, end, floor = array("q", (m.start() for m in _WORD.finditer(text))), 0, 0
        near = Nearby(text, starts)
        while m := self.cue.search(text, end):
            found = self.at(text, near, bisect_right(starts, m.start()) - 1, floor)
            end = m.end()
            if found:
                yield found
                end = max(end, found[2])
                floor = bisect_right(starts, found[2] - 1)


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """One row per notice found: doc_id, license, its character span [start, end), the part of
    its size that the template saves, the part of the template's words it keeps, whether the
    wording is exact, and the words missing and added.

    Texts without a cue word, null and empty ones give no row and never reach Python.
    Repeated rows give repeated findings.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(templates)
        names = [f.split()[0] for f in FINDINGS.split(", ")]
        for batch in batches:
            rows = [(i, *f) for i, t in zip(batch["doc_id"], batch["text"]) for f in scanner.scan(t)]
            yield pd.DataFrame(rows, columns=["doc_id", *names])

    return docs.select("doc_id", "text").where(F.col("text").rlike(CUE)).mapInPandas(
        scan, f"doc_id {id_type}, {FINDINGS}")


def scan_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
