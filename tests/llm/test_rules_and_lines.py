"""Quality cascade, boilerplate lines and licence notices against plain versions."""

import re
import time
import unicodedata
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import licenses, line_dedup, quality_rules
from footfall.llm.store import documents
from tests.llm.samples import no_documents, odd_documents

WORDS = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words = re.findall(WORDS, text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(WORDS, line):
            dup += line in seen
            seen.add(line)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = {run for run, n in Counter(runs).items() if n > 1}
    repeat = {i + k for i, run in enumerate(runs) if run in many for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeat))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab# \n\té\x1c\x0b")), max_size=60))
def test_counts_equal_plain_ones(text):
    f = quality_rules.Facts(text)
    assert (f.n_words, f.word_chars, f.n_symbols, f.n_dup_lines, f.n_repeat_words) == plain_counts(text)


def test_every_document_gets_a_verdict(spark, tables):
    for docs in (odd_documents(spark), documents(spark, str(tables / "sf0.001"))):
        got = quality_rules.assess(docs)
        counts = Counter(tuple(r)[:7] for r in got.collect())
        expected = Counter()
        for r in docs.select("doc_id", "text").collect():
            found = plain_counts(r.text)
            expected[r.doc_id, *found, found[0] < 50 or 100 * found[4] > 50 * found[0]] += 1
        assert counts == expected
        assert got.where("base_failed and kept").count() == 0
        assert quality_rules.without_junk(docs).count() == got.where("kept").count()
    assert quality_rules.assess(no_documents(spark)).count() == 0


def test_good_text_is_kept_and_junk_is_not(spark, tables):
    folder = str(tables / "sf0.01")
    rows = quality_rules.quality_verdicts(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    good, junk = rows.where("quality = 1 and not base_failed"), rows.where("quality = 0")
    assert good.where("kept").count() > 0.98 * good.count()
    assert junk.where("kept").count() < 0.1 * junk.count()


def test_order_prefers_rejections_per_cost():
    costs = [[1.0, 4.0, 1.0]] * 4
    rejected = [[True, True, False], [True, True, False], [False, True, False], [False, False, True]]
    assert quality_rules.best_order(costs, rejected) == [0, 2, 1]
    assert quality_rules.best_order([], []) == []


def test_lines_of_many_sites_are_cut(spark):
    footer, near, local = "accept all cookies to go on", "this line is on seven sites", "the slogan of one site only"
    rows = []
    for site in range(9):  # made-up pages
        for page in range(3):
            lines = [f"own text of page {page} on site {site}", f"  {footer} ", "Menu", "", "* * *"]
            lines += [near] * (site < 7) + [local] * (site == 0)
            rows.append((10 * site + page, "\n".join(lines), f"site{site}"))
    rows += [(100, None, "site1"), (101, "", None), (102, footer, None), (5000, footer, "x")] + [rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = Counter(tuple(r) for r in line_dedup.remove_boilerplate(docs).collect())
    expected = Counter()
    for doc_id, text, _ in rows:
        kept = text and [line for line in text.split("\n") if line.strip() not in (footer, "Menu")]
        expected[doc_id, text if text is None else "\n".join(kept or []), len((text or "").split("\n")) - len(kept or [""]) if text != footer else 1] += 1
    assert got == expected


def test_lines_equal_exact_counts(spark, tables):
    docs = documents(spark, str(tables / "sf0.01"))
    for sites in (2, 8):
        spread = defaultdict(set)
        for r in docs.where("text is not null and source is not null").collect():
            for line in r.text.split("\n"):
                if any(unicodedata.category(c)[0] in "LN" for c in line):
                    spread[line.strip(" ")].add(r.source)
        assert line_dedup.boilerplate_lines(docs, sites).count() == sum(len(s) >= sites for s in spread.values())
    assert line_dedup.remove_boilerplate(odd_documents(spark)).count() == odd_documents(spark).count()
    assert line_dedup.remove_boilerplate(no_documents(spark)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 20), max_size=12))
def test_longest_rising_equals_search(values):
    best = [1] * len(values)
    for i in range(len(values)):
        best[i] += max([best[k] for k in range(i) if values[k] < values[i]], default=0)
    got = licenses.longest_rising(values)
    assert len(got) == max(best, default=0) and [values[i] for i in got] == sorted({values[i] for i in got})


@settings(max_examples=200, deadline=None)
@given(*[st.lists(st.sampled_from([b"a", b"b", b"c", b"d", b"e"]), max_size=12)] * 2)
def test_alignment_is_ordered_and_true(text, template):
    pairs = licenses.align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def test_notices_are_found_with_changes_and_repeats(spark, tables):
    mit = licenses.TEMPLATES["MIT"][1]
    changed = mit.replace("software", "program").replace("hereby ", "")
    text = f"Größe first. {changed}! Then words. {mit}\n{mit}"  # made-up document
    rows = [(1, text), (2, "the license of a fox to jump under a hedge was released"), (3, None)]
    got = {r.doc_id: r.notices for r in
           licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [text[n.begin:n.end] for n in got[1]] == [changed, mit, mit] and got[2] == got[3] == []
    docs = documents(spark, str(tables / "sf0.01"))
    found = {(r.doc_id, n.license) for r in licenses.find_notices(docs).collect() for n in r.notices}
    marks = {"Apache-2.0": "Apache License", "MIT": "MIT License", "GPL-3.0": "GNU General", "CC-BY-NC-4.0": "CC BY-NC"}
    assert found == {(r.doc_id, name) for r in docs.where("text is not null").collect()
                     for name, mark in marks.items() if mark in r.text}
    assert licenses.find_notices(odd_documents(spark)).count() == odd_documents(spark).count()
    assert licenses.find_notices(no_documents(spark)).count() == 0


def test_licences_are_told_apart_by_name_version_and_terms(spark):
    full = {name: text for name, text in licenses.standard_templates()}  # the last of a name is its full text
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General"
           " Public License as published by the Free Software Foundation; either version {} of the License")
    cases = {
        "Released under the BSD License": "BSD", "Licensed under the Mozilla Public License, Version 2.0": "MPL-2.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Released under the ISC License": "ISC", "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "CC-BY-SA-3.0",
        "Licensed under CC0 1.0": "CC0-1.0", "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        gnu.format("", 2): "GPL-2.0", gnu.format("", 3): "GPL-3.0", gnu.format("Lesser ", 2.1): "LGPL-2.1",
        gnu.format("Affero ", 3): "AGPL-3.0",
        **{full[name]: name for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0",
                                         "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "CC0-1.0")},
    }
    # Made-up documents around the notices.
    docs = spark.createDataFrame([(i, f"A fox jumps. {text}. The end.") for i, text in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: [n.license for n in r.notices] for r in licenses.find_notices(docs).collect()}
    assert got == {i: [name] for i, name in enumerate(cases.values())}


def test_notices_in_other_wordings_and_several_licences(spark):
    cases = {
        "dual licensed: MIT License or Apache License 2.0": ["MIT", "Apache-2.0"],
        "Distributed under the terms of the GPL version 2 or later": ["GPL-2.0"],
        "Licence: MIT": ["MIT"], "License: BSD-3-Clause": ["BSD-3-Clause"],
        "Licensed under either of Apache License, Version 2.0 or the MIT License": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: MIT OR Apache-2.0 OR ISC": ["MIT", "Apache-2.0", "ISC"],
        "Released under the MIT License. Mit Gruß": ["MIT"], "The MIT License or a fox": [], "or Apache License 2.0": [],
    }
    # Made-up documents around the notices.
    docs = spark.createDataFrame([(i, f"A fox jumps. {text}. The end.") for i, text in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: [n.license for n in r.notices] for r in licenses.find_notices(docs).collect()}
    assert got == dict(enumerate(cases.values()))


def plain_notices(words, template, least):
    """The densest stretch first, all of them counted again after each find."""
    words, width, need, out, tried = list(words), len(template) + len(template) // 4, least * len(template), [], set()
    while True:
        dense = {i: sum(w in template for w in words[i:i + width]) for i in range(len(words)) if i not in tried}
        start = max(dense, key=lambda i: (dense[i], -i), default=None)
        if start is None or dense[start] < need:
            return sorted(out, key=lambda n: n[1])
        pairs = licenses.align(words[start:start + width], template)
        if len(pairs) >= need:
            first, last = start + pairs[0][0], start + pairs[-1][0]
            out.append((len(pairs) / len(template), first, last))
            words[first:last + 1] = [b""] * (last + 1 - first)
        else:
            near = max(0, int(need - len(pairs)) // 2)
            tried |= set(range(start - near, start + near + 1))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c", b"d", b"e", b"x"]), max_size=60),
       st.lists(st.sampled_from([b"a", b"b", b"c", b"d", b"e"]), min_size=1, max_size=9))
def test_notices_equal_a_plain_search(words, template):
    assert licenses.notices(words, template) == plain_notices(words, template, licenses.LEAST_COVERAGE)


def test_time_follows_the_number_of_notices(spark):
    text = "Released under the MIT License. Some other words follow here. " * 20_000  # made-up document
    begun = time.monotonic()
    found = licenses.find_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).selectExpr("size(notices) AS n").first().n
    assert found == 20_000 and time.monotonic() - begun < 60
