"""Find license notices in texts: MinHash bands over overlapping windows propose templates, shingles confirm them."""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clinicspark.llm.words import hashed_words, mix

# notices as commonly written into source files and web pages
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                      "and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
# how short notices begin, and the names that follow
_OPENINGS = ("Licensed under the", "Released under the", "Distributed under the", "Available under the",
             "Published under the", "Under the terms of the")
_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License version 3", "GNU AGPL v3", "AGPL 3.0 license"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"),
    "BSD": ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "3-Clause BSD License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License", "CC BY 4.0 license"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0 license"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0 license"),
    "CC0-1.0": ("Creative Commons Zero v1.0 Universal license", "CC0 1.0 Universal license"),
    "GPL-2.0": ("GNU General Public License version 2", "GNU GPL v2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License version 3", "GNU GPL v3", "GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License version 2.1", "GNU LGPL v2.1", "LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License version 3", "GNU LGPL v3", "LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
}
_HEADER = "GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
# file headers, and passages that stand in the license texts themselves
_PASSAGES = {
    "AGPL-3.0": (_HEADER.format("Affero ", "3"), "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    "Apache-2.0": ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",),
    "GPL-2.0": (_HEADER.format("", "2"), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    "GPL-3.0": (_HEADER.format("", "3"), "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies",),
    "LGPL-2.1": (_HEADER.format("Lesser ", "2.1"), "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    "LGPL-3.0": (_HEADER.format("Lesser ", "3"), "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "MPL-2.0": ("Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor",),
}
WORDINGS = {name: (*(f"{o} {n}" for n in _NAMES.get(name, ()) for o in _OPENINGS), *_PASSAGES.get(name, ()))
            for name in sorted({*_NAMES, *_PASSAGES})}
SHINGLE = 5
BANDS = 8
SIMILARITY = 0.8
FOUND = "array<struct<license:string,start:int,end:int,containment:double>>"
_FOUND = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("containment", pa.float64())]))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(words: list[str]) -> list[tuple[str, ...]]:
    return [tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))]


def _lower(text: str) -> list[str]:
    return [w.encode().lower().decode() for w in _WORD.findall(text)]


def _combined(hashes: np.ndarray) -> np.ndarray:
    """Hash of each run of ``SHINGLE`` words."""
    n = len(hashes) - SHINGLE + 1
    out = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        out = out * np.uint64(0x100000001B3) + hashes[k:k + n]
    return mix(out)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each run of ``width`` values, from runs of doubling length."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


@dataclass
class Scanner:
    """Templates with their shingles and MinHash values, grouped by length."""

    templates: list[tuple[str, str]]  # license and wording; a license may have several

    def __post_init__(self) -> None:
        self.shingles = [set(_shingles(_lower(t))) for _, t in self.templates]
        self.marks: dict[int, list[tuple[int, np.ndarray]]] = {}
        for number, (name, text) in enumerate(self.templates):
            _, _, hashes = next(hashed_words(pa.array([text])))
            if len(hashes) < SHINGLE:
                raise ValueError(f"template {name} has fewer than {SHINGLE} words")
            own = _combined(hashes)
            self.marks.setdefault(len(own), []).append((number, np.array([(own * s).min() for s in _SEEDS])))

    def scan(self, texts: pa.Array) -> pa.Array:
        proposed: dict[int, set[tuple[int, int]]] = {}
        for first, row, hashes in hashed_words(texts):
            if len(hashes) < SHINGLE:
                continue
            own, begins = _combined(hashes), np.searchsorted(row, np.arange(row[-1] + 1))
            for band, seed in enumerate(_SEEDS):
                values = own * seed
                for length, marks in self.marks.items():
                    if length > len(own):
                        # a short table is one window
                        least = np.array([values.min()])
                    else:
                        least = _least(values, length)
                    for number, mark in marks:
                        for i in np.flatnonzero(least == mark[band]).tolist():
                            # a window may begin in the text before; look where its words are
                            for r in range(row[i], row[min(len(row) - 1, i + length + SHINGLE - 2)] + 1):
                                proposed.setdefault(first + r, set()).add((number, max(0, i - int(begins[r]))))
        return pa.array([self._confirm(texts[i].as_py(), proposed[i]) if i in proposed else [] for i in range(len(texts))], _FOUND)

    def _confirm(self, text: str, windows: set[tuple[int, int]]) -> list[dict]:
        """Notices that overlap are wordings or windows of one: the fullest stands for it, then the longest."""
        places = [m.span() for m in _WORD.finditer(text)]
        words, likely = _lower(text), []
        for number, start in windows:
            template = self.shingles[number]
            end = min(len(words), start + len(template) + SHINGLE - 1)
            share = len(template.intersection(_shingles(words[start:end]))) / len(template)
            if share >= SIMILARITY:
                likely.append((-share, start - end, start, end, self.templates[number][0]))
        kept: list[tuple[int, int, str, float]] = []
        for share, _, start, end, name in sorted(likely):
            at = bisect_left(kept, (start,))
            if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= end):
                insort(kept, (start, end, name, -share))
        return [{"license": name, "start": places[start][0], "end": places[end - 1][1], "containment": share}
                for start, end, name, share in kept]


def find_licenses(docs: DataFrame, text: str = "text", result: str = "licenses",
                  templates: dict[str, str] | None = None) -> DataFrame:
    """Add ``result``: the license notices of each whole text, with their place and share of the template's shingles.

    Windows as long as each template start at every word. A window and a template that share 0.8 of the template's
    five-word shingles agree in one MinHash value with a chance of at least 2/3, so in one of eight with 99.98%; an
    unchanged notice is always proposed. Proposals are confirmed by exact shingles. Null texts and those of fewer
    than five words have no notices. Repeated rows are judged alike. A column already named ``result`` is replaced.
    """
    known = list((templates or TEMPLATES).items())
    if not templates:
        known += [(name, wording) for name, wordings in WORDINGS.items() for wording in wordings]
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(known))  # as small as the list given

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        return scanner.value.scan(texts)

    return docs.withColumn(result, scan(F.col(text)))
