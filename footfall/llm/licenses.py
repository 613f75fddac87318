"""Licence notices in texts, found by patience alignment with templates.

Words that occur once in both the text and the template are sure anchors.  The
longest sequence of anchors in the same order in both splits the two into gaps,
which are aligned the same way.  The share of template words aligned is the
coverage; a notice with changed names or added words still reaches most of it.

Licences often differ in a single word, so a template marks its telling words in
braces: the name, the version, terms such as NC or SA.  Each marked run must stand
unbroken in the text.  Where several templates match one place, the one with the
most aligned words is kept.

A licence named right after a notice, as in "MIT License or Apache License 2.0", is a
notice too; names elsewhere in a text are not.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from importlib.resources import files
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.store import documents
from footfall.llm.toxicity import WORD, split_words

LEAST_COVERAGE = 0.8

# Standard notices by licence identifier.  One without a version is for notices
# that state none, or one that is not listed.
TEMPLATES = {
    "MIT": ["Released under the {MIT License}",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files, to deal in the Software without restriction"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License}, {v. 2.0}"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
# Names after "licensed under the".
NAMES = {
    "MIT": ["{MIT License}"],
    "ISC": ["{ISC License}"],
    "Zlib": ["{zlib License}"],
    "BSD": ["{BSD License}"],
    "BSD-2-Clause": ["{BSD 2-Clause} License", "{2-Clause BSD} License"],
    "BSD-3-Clause": ["{BSD 3-Clause} License", "{3-Clause BSD} License"],
    "BSL-1.0": ["{Boost Software License}, {Version 1.0}"],
    "Artistic-1.0": ["{Artistic License 1.0}"],
    "Artistic-2.0": ["{Artistic License 2.0}"],
}
# Names of licences with versions.
VERSIONED = {
    "Apache": ("Apache License", ["1.1", "2.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GPL": ("GNU General Public License", ["1.0", "2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
LEADS = ("Licensed {under}", "Released {under}", "Distributed {under}", "Available {under}", "Licensed {under} either of",
         "{under} the terms of", "This work is licensed {under}")
# Leads that a name follows at once and without an article.
LABELS = ("License:", "Licence:", "Licensed:", "SPDX-License-Identifier:")
# What may stand between a notice and the name of another licence that it offers; one of the first two must.
JOINING = (b"or", b"and", b"the", b"a")
FOUND_DDL = "doc_id long, notices array<struct<license: string, coverage: double, begin: int, end: int>>"


def _names_and_grants() -> tuple[list[tuple[str, str]], list[tuple[str, str]], list[str]]:
    """Every name of a licence as it follows "under", longer grants, and all identifiers."""
    out = []
    named = [(name, f"the {text}") for name, texts in NAMES.items() for text in texts]
    ids = [name for name in NAMES if name != "BSD"]
    for short, (name, versions) in VERSIONED.items():
        named.append((short, f"the {{{name}}}"))
        grant = ("This program is free software: you can redistribute it and/or modify it under the terms of the"
                 f" {{{name}}} as published by the Free Software Foundation")
        if name.startswith("GNU"):
            out.append((short, grant))
            named.append((short, f"the {{{short}}}"))
        for version in versions:
            full = f"{short}-{version}"
            ids.append(full)
            for number in {version, version.removesuffix(".0")}:
                named += [(full, f"the {{{name}}}, {{version {number}}}"), (full, f"the {{{name} {number}}}"),
                          (full, f"the {{{name} v{number}}}"), (full, f"{{version {number}}} of the {{{name}}}"),
                          (full, f"the {{{short}v{number}}}"), (full, f"the {{{short} {number}}}"),
                          (full, f"the {{{short} version {number}}}")]
                out.append((full, f"{grant}, either {{version {number}}} of the License"))
    named.append(("LGPL-2.0", "the {GNU Library General Public License}, {version 2}"))
    for terms, name in CREATIVE_COMMONS.items():
        for version in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
            full = f"CC-{terms}-{version}".rstrip("-")
            named += [(full, f"{{CC {terms} {version}}}"), (full, f"a {{Creative Commons {name} {version}}}")]
            ids.append(full)
    named += [("CC0-1.0", "{CC0}"), ("CC0-1.0", "{CC0 1.0}")]
    return named, out, [*ids, "CC0-1.0"]


def _bare(text: str) -> str:
    """A name without its article and marks."""
    return re.sub("[{}]", "", text.removeprefix("the ").removeprefix("a "))


def standard_templates() -> list[tuple[str, str]]:
    """Licence identifier and text of every template: notices in all wordings, and full texts."""
    named, grants, ids = _names_and_grants()
    out = [(name, text) for name, texts in TEMPLATES.items() for text in texts] + grants
    out += [(name, f"{lead} {text}") for name, text in named for lead in LEADS]
    out += [(name, f"{lead} {{{name}}}") for name in ids for lead in LEADS]
    out += [(name, f"{{{label} {_bare(text)}}}") for name, text in [*named, *((name, name) for name in ids)] for label in LABELS]
    texts = (files(__package__) / "license_texts").iterdir()
    return out + [(text.name.removesuffix(".txt"), text.read_text("utf-8")) for text in sorted(texts, key=lambda t: t.name)]


def names_after_notices() -> dict[tuple[bytes, ...], str]:
    """Words of every licence name that a notice may be followed by, with the identifier."""
    named, _, ids = _names_and_grants()
    return {tuple(split_words(_bare(text))): name for name, text in [*named, *((name, name) for name in ids)]}


def telling_runs(template: str) -> list[tuple[int, int]]:
    """First and last word of every run in braces."""
    runs, at = [], 0
    for i, part in enumerate(re.split("[{}]", template)):
        size = len(split_words(part))
        if i % 2:
            runs.append((at, at + size - 1))
        at += size
    return runs


def longest_rising(values: Sequence[int]) -> list[int]:
    """Positions of a longest rising subsequence, by patience sorting."""
    tops, ends, before = [], [], []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [value]
        ends[pile:pile + 1] = [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(text: Sequence[bytes], template: Sequence[bytes]) -> list[tuple[int, int]]:
    """Pairs of positions (text, template) of aligned words, rising in both."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        here, there = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {word: i for i, word in enumerate(template[b:b_end], b) if there[word] == 1 and here[word] == 1}
        anchors = [(i, place[word]) for i, word in enumerate(text[a:a_end], a) if word in place]
        for i in longest_rising([at for _, at in anchors]):
            to_a, to_b = anchors[i]
            pairs.append((to_a, to_b))
            gaps.append((a, to_a, b, to_b))
            a, b = to_a + 1, to_b + 1
        if anchors:
            gaps.append((a, a_end, b, b_end))
    return sorted(pairs)


def notices(words: Sequence[bytes], template: Sequence[bytes], runs: Sequence[tuple[int, int]] = (),
            least: float = LEAST_COVERAGE) -> list[tuple[float, int, int]]:
    """Coverage, first and last word of every place where ``template`` stands in ``words``.

    Each of the ``runs`` (first and last word in the template) must stand there unbroken.

    Only stretches with enough of the template's words can reach the coverage;
    the densest is aligned first, and what it took is not looked at again.
    """
    size, need = len(template), least * len(template)
    width, known, words = size + size // 4, set(template), list(words)
    has = np.fromiter((word in known for word in words), bool, len(words))
    tried = np.zeros(len(words), bool)

    def density(begin: int, end: int) -> np.ndarray:
        """How many of the template's words the stretches that start from begin to end hold."""
        total = np.concatenate([[0], np.cumsum(has[begin:end + width])])
        starts = np.arange(end - begin)
        return np.where(tried[begin:end], 0, total[np.minimum(starts + width, len(total) - 1)] - total[starts])

    dense, out = density(0, len(words)), []
    # Stretches only lose words, so one pass over those of each density, from the top down, sees all.
    while len(words) and (top := dense.max()) >= need:
        for start in np.flatnonzero(dense == top).tolist():
            if dense[start] != top:
                continue
            pairs = align(words[start:start + width], template)
            place = {b: a for a, b in pairs}
            unbroken = all(place.get(b) == place.get(begin, -1) + b - begin
                           for begin, end in runs for b in range(begin, end + 1))
            if len(pairs) >= need and unbroken:
                first, last = start + pairs[0][0], start + pairs[-1][0]
                out.append((len(pairs) / size, first, last))
                words[first:last + 1] = [b""] * (last + 1 - first)
                has[first:last + 1] = False
                begin = max(0, first - width)
                dense[begin:last + 1] = density(begin, last + 1)
            else:
                # A start nearby aligns hardly more words.
                near = max(0, int(need - len(pairs)) // 2)
                around = slice(max(0, start - near), start + near + 1)
                tried[around], dense[around] = True, 0
    return sorted(out, key=lambda notice: notice[1])


def named_next(words: Sequence[bytes], last: int, names: dict[tuple[bytes, ...], str], longest: int) -> tuple[str, int, int] | None:
    """The licence named right after a notice that ends at word ``last``: identifier, first and last word."""
    first = last + 1
    while first < len(words) and words[first] in JOINING and first - last <= len(JOINING):
        first += 1
    if not set(JOINING[:2]) & set(words[last + 1:first]):
        return None
    for size in range(min(longest, len(words) - first), 0, -1):
        name = names.get(tuple(words[first:first + size]))
        if name:
            return name, first, first + size - 1
    return None


def find_notices(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Licence notices of every document: one row each, with a list of finds.

    A find has the licence, its coverage and the character range; finds do not
    overlap.  Null and empty texts have none.  Repeated rows are searched alike;
    other columns of ``docs`` are ignored.
    """
    chosen = standard_templates() if templates is None else [(name, text) for name, texts in templates.items() for text in texts]

    names = names_after_notices() if templates is None else {}
    longest = max(map(len, names), default=0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Templates by their longest telling word: a text is compared with those whose word it has.
        known = defaultdict(list)
        for name, text in chosen:
            template, runs = split_words(text), telling_runs(text)
            telling = frozenset(word for begin, end in runs for word in template[begin:end + 1])
            known[max(telling, key=len, default=b"")].append((name, template, runs, telling, Counter(template)))
        for batch in batches:
            found = []
            for text in batch.column(1):
                text = text.as_py() or ""
                words, matches = split_words(text), []
                present = set(words)
                for name, template, runs, telling, counts in chain.from_iterable(known[w] for w in known.keys() & (present | {b""})):
                    need = LEAST_COVERAGE * len(template)
                    # No alignment covers more than the template words that occur at all.
                    if (not telling <= present or len(words) < need
                            or sum(n for word, n in counts.items() if word in present) < need):
                        continue
                    matches += [(coverage * len(template), coverage, name, first, last)
                                for coverage, first, last in notices(words, template, runs)]
                best, taken = [], bytearray(len(words))

                def keep(coverage: float, name: str, first: int, last: int) -> bool:
                    free = taken.find(1, first, last + 1) < 0
                    if free:
                        taken[first:last + 1] = b"\1" * (last + 1 - first)
                        best.append((coverage, name, first, last))
                    return free

                for _, coverage, name, first, last in sorted(matches, key=lambda m: (-round(m[0]), -m[1], m[2], m[3])):
                    keep(coverage, name, first, last)
                # The list grows while it is read: a name found next may be followed by another.
                for *_, last in best:
                    if following := named_next(words, last, names, longest):
                        keep(1.0, *following)
                places = [m.span() for m in WORD.finditer(text)] if best else []
                found.append([{"license": name, "coverage": coverage, "begin": places[first][0], "end": places[last][1]}
                              for coverage, name, first, last in sorted(best, key=lambda m: m[2])])
            kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                                       ("begin", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "notices"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, FOUND_DDL)


def corpus_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of every document of the corpus."""
    return find_notices(documents(spark, sf_dir))
