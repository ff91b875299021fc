"""Licence notices found by patience alignment with known texts.

A notice and a passage are aligned on the words that occur once in both; the
longest increasing run of these anchors is kept, and the gaps between them are
aligned the same way.  The share of the notice's words that find a partner is
its coverage, so line breaks, comment signs and small edits don't matter.

The words that name a licence or its version are no small edits: a passage must
hold the same ones as the notice, in the same order.  Where several notices fit
a passage, the one with the most aligned words is reported.

Only passages that hold enough of a notice's words to reach the coverage, and
the words that name it, are aligned, which leaves out no match.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.words import Words, slices
from martforge.sources.tables import read_table

#: Share of a notice's words that a passage must align with.
COVERAGE = 0.8
#: A passage may be so many times as long as the notice.
STRETCH = 1.5

#: Words that tell licences apart, and numbers that tell versions apart where a notice has one.
NAMES = (
    "apache mit bsd isc cc cc0 nc sa nd attribution noncommercial commercial sharealike alike noderivatives noderivs derivative "
    "general lesser affero gpl lgpl agpl mozilla eclipse boost later endorse advertising").split()
VERSIONS = [f"{v}{n}" for v in ("", "v") for n in range(10)]


def _gnu_notices() -> dict[str, str]:
    """The GNU licences, for one version only and with later ones."""
    out = {}
    for short, name, versions in (
        ("GPL", "General Public License", ("1.0", "2.0", "3.0")), ("AGPL", "Affero General Public License", ("3.0",)),
        ("LGPL", "Lesser General Public License", ("2.1", "3.0")), ("LGPL", "Library General Public License", ("2.0",)),
    ):
        for full in versions:
            v = full.removesuffix(".0")
            terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
            brief = [
                *(f"{start} under the GNU {name}, version {v}" for start in ("This work is licensed", "licensed")),
                f"licensed under the GNU {name} v{full}", f"licensed under the {short} version {v}"]
            out[f"{short}-{full}"] = "\n".join([
                *brief,
                f"{terms} version {v} as published by the Free Software Foundation.",
                f"{terms} as published by the Free Software Foundation, version {v} of the License."])
            out[f"{short}-{full}-or-later"] = "\n".join([
                f"{terms} as published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version.",
                *(f"{b} or later" for b in brief)])
    return out


def _creative_commons_notices() -> dict[str, str]:
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    older = {"BY": "Attribution", "NC": "Non-Commercial", "SA": "Share Alike", "ND": "NoDerivs"}
    return {
        f"CC-{kind}-{version}": "\n".join([f"Licensed under CC {kind} {version}."] + [
            f"licensed under a Creative Commons {'-'.join(w[k] for k in kind.split('-'))} {version} International License" for w in (words, older)])
        for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "2.5", "3.0", "4.0")}


_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = (
    f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.")
_BSD_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization."
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.")

#: Notices by SPDX identifier, one wording a line.  "BSD" is a notice that doesn't tell which of the BSD licences it means.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to "
    "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so.",
    "BSD": f"Released under the BSD License.\n{_BSD}.",
    "BSD-2-Clause": f"Released under the BSD 2-Clause License.\nReleased under the 2-Clause BSD License.\n{_BSD_2}",
    "BSD-3-Clause": f"Released under the BSD 3-Clause License.\nReleased under the 3-Clause BSD License.\n{_BSD_2} {_BSD_NAMES}",
    "BSD-4-Clause": f"{_BSD_2} {_BSD_ADVERTISING} {_BSD_NAMES}",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1.\nLicensed under the Mozilla Public License, Version 1.1.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.\nLicensed under the Mozilla Public License, Version 2.0.",
    "EPL-1.0": "made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0": "Licensed under CC0 1.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **_gnu_notices(),
    **_creative_commons_notices(),
}

_PLAIN = bytes(c if chr(c).isalnum() and c < 128 or c >= 128 or c in b"\n" else 32 for c in range(256)).lower()
_FOUND = "array<struct<license:string,first_word:int,last_word:int,coverage:double>>"


def _plain_words(texts: list[bytes | None]) -> Words:
    """Words in lower case without ASCII punctuation."""
    return Words(pa.array([(t or b"").translate(_PLAIN) for t in texts], pa.binary()))


@lru_cache(maxsize=1024)
def _notice(text: str) -> tuple[tuple[int, ...], np.ndarray, frozenset[int], list[int]]:
    """Words and vocabulary of a notice, the words that name licences in its sense, and those it holds."""
    words = _plain_words([text.encode()]).hashes()
    names, versions = _name_hashes()
    if versions & set(words.tolist()):
        names = names | versions
    return tuple(words.tolist()), np.unique(words), names, [w for w in words.tolist() if w in names]


@lru_cache(maxsize=1)
def _name_hashes() -> tuple[frozenset[int], frozenset[int]]:
    return tuple(frozenset(_plain_words([" ".join(w).encode()]).hashes().tolist()) for w in (NAMES, VERSIONS))


def align(text: list[int], notice: list[int], low: int = 0, start: int = 0) -> list[tuple[int, int]]:
    """Aligned places (in text, in notice), both ascending; ``low`` and ``start`` are added to them."""
    out: list[tuple[int, int]] = []
    a, b = 0, 0
    while a < min(len(text), len(notice)) and text[a] == notice[a]:
        out.append((low + a, start + a))
        a += 1
    while b < min(len(text), len(notice)) - a and text[-1 - b] == notice[-1 - b]:
        b += 1
    tail = [(low + len(text) - k, start + len(notice) - k) for k in range(b, 0, -1)]
    text, notice, low, start = text[a : len(text) - b], notice[a : len(notice) - b], low + a, start + a
    in_text, in_notice = Counter(text), Counter(notice)
    places = {w: i for i, w in enumerate(text) if in_text[w] == 1}
    anchors = _longest_rise([(places[w], j) for j, w in enumerate(notice) if in_notice[w] == 1 and w in places])
    i = j = 0
    for x, y in [*anchors, (len(text), len(notice))] if anchors else []:
        out += align(text[i:x], notice[j:y], low + i, start + j)
        if y < len(notice):
            out.append((low + x, start + y))
        i, j = x + 1, y + 1
    return out + tail


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence with rising first members, by patience sorting."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for k, (x, _) in enumerate(pairs):
        pile = bisect_left(tops, x)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1], ends[pile : pile + 1] = [x], [k]
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def _among(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Places of the words in a sorted ``vocabulary``."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.flatnonzero(vocabulary[at] == hashes)


def _align_named(text: list[int], notice: list[int], need: int, names: frozenset[int], named: list[int]) -> list[tuple[int, int]]:
    """Alignment of at least ``need`` words whose span in ``text`` holds just the names ``named``, or []."""
    while len(pairs := align(text, notice)) >= need:
        places = [i for i in range(pairs[0][0], pairs[-1][0] + 1) if text[i] in names]
        if [text[i] for i in places] == named:
            return pairs
        if not places:
            break
        text = text[: places[-1]]  # the last name may belong to what follows the notice
    return []


def _best(found: list[tuple[int, dict]]) -> list[dict]:
    """Of notices that overlap, the one with the most aligned words, then with the best coverage."""
    out: list[dict] = []
    for _, x in sorted(found, key=lambda f: (-f[0], -f[1]["coverage"], f[1]["license"])):
        if all(x["last_word"] < y["first_word"] or y["last_word"] < x["first_word"] for y in out):
            out.append(x)
    return sorted(out, key=lambda x: x["first_word"])


def _search(words: Words, notices: dict[str, str], coverage: float) -> list[list[dict]]:
    """Licences of each text, by place."""
    hashes, text = words.hashes(), words.text
    found: list[list[tuple[int, dict]]] = [[] for _ in words.counts]
    name_places = _among(hashes, np.array(sorted(frozenset.union(*_name_hashes())), hashes.dtype))
    by_name = {w: name_places[hashes[name_places] == w] for w in np.unique(hashes[name_places]).tolist()}
    for name, notice in ((name, wording) for name, wordings in notices.items() for wording in wordings.split("\n")):
        sought, vocabulary, names, named = _notice(notice)
        need, span = int(np.ceil(coverage * len(sought))), int(STRETCH * len(sought)) + 1
        if named:  # look only around the rarest of its names
            rare = min((by_name.get(w, name_places[:0]) for w in named), key=len)
            near = np.unique(np.clip(rare[:, None] + np.arange(-span, span + 1), 0, max(len(hashes) - 1, 0)))
            hits = near[_among(hashes[near], vocabulary)]
        else:
            hits = _among(hashes, vocabulary)
        full = np.flatnonzero(hits[need - 1 :] - hits[: max(len(hits) - need + 1, 0)] < span)
        full = hits[full[text[hits[full]] == text[hits[full + need - 1]]]]
        done = -1
        for start in full.tolist():
            if start <= done:
                continue
            stop = int(words.first[text[start] + 1])
            pairs = align(hashes[start : min(start + span, stop)].tolist(), list(sought))
            if pairs and pairs[0][0]:  # the passage may run on behind the part seen so far
                start += pairs[0][0]
            pairs = _align_named(hashes[start : min(start + span, stop)].tolist(), list(sought), need, names, named)
            if pairs:
                done, base = start + pairs[-1][0], int(words.first[text[start]])
                found[text[start]].append((len(pairs), {"license": name, "first_word": start + pairs[0][0] - base, "last_word": done - base,
                                                        "coverage": len(pairs) / len(sought)}))
    return [_best(f) for f in found]


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, n_words, licenses) of every document: each notice found, the words it spans and its coverage.

    ``notices`` holds the wordings of each licence, one a line.
    Words are counted without ASCII punctuation.  NULL and empty texts have no
    words and an empty list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("coverage", pa.float64())]))
        for part in slices(batches):
            words = _plain_words(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts), pa.array(_search(words, notices, coverage), kind)],
                ["doc_id", "n_words", "licenses"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id long, n_words long, licenses {_FOUND}")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document of ``folder``."""
    return find_licenses(read_table(spark, folder, "documents"))
