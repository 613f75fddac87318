"""Phrase counts and collocations against counting by hand."""

import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.collocations import FILTER_BITS, collocations, phrase_counts, window_counts
from footfall.llm.store import documents
from footfall.llm.word_index import WordIndex
from tests.llm.samples import no_documents, odd_documents

LOWER = {c: c + 32 for c in range(65, 91)}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_index_lists_every_phrase(words):
    around = defaultdict(list)
    padded = [0, *words, 0]
    for length in range(1, 6):
        for i in range(1, len(padded) - length):
            if all(phrase := tuple(padded[i:i + length])):
                around[phrase].append((padded[i - 1], padded[i + length]))
    expected = {}
    for phrase, places in around.items():
        before, after = ({p[side] for p in places} for side in (0, 1))
        expected[phrase] = (len(places), *(x.pop() if len(x) == 1 else 0 for x in (before, after)))
    got = {}
    for found in WordIndex(np.array(words, np.int64)).phrases(5):
        for phrase, *rest in zip(*(x.tolist() for x in (found.words, found.counts, found.before, found.after))):
            got[tuple(phrase)] = tuple(rest)
    assert got == expected


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), max_size=40))
def test_index_adds_up_how_often_each_place_counts(places):
    words, times = np.array(places, np.int64).reshape(-1, 2).T
    expected = Counter()
    for length in range(1, 6):
        for i in range(len(words) - length + 1):
            if words[i:i + length].all():
                expected[tuple(words[i:i + length].tolist())] += int(times[i])
    got = {tuple(phrase): n for found in WordIndex(words, times).phrases(5)
           for phrase, n in zip(found.words.tolist(), found.counts.tolist())}
    assert got == dict(expected)


def plain_collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, n in total.items():
        f = counts[lang]
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        found = []
        for p in often.keys() - inside:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p], f[p[:k]], f[p[k:]]))
        out |= {(lang, i + 1, phrase.decode(), a, left, right, n, -score)
                for i, (score, _, phrase, a, left, right) in enumerate(sorted(found)[:top])}
    return out


def check(docs, least, top):
    got = [tuple(r) for r in collocations(docs, least, top).collect()]
    assert set(got) == plain_collocations([(r.lang, r.text) for r in docs.select("lang", "text").collect()], least, top)
    assert len(got) == len(set(got))


def test_collocations_equal_counting_by_hand(spark, tables):
    check(documents(spark, str(tables / "sf0.001")), 10, 50)


def test_collocations_of_odd_rows(spark):
    check(odd_documents(spark), 2, 2000)
    assert collocations(no_documents(spark)).count() == 0


def test_each_phrase_is_listed_once_however_the_texts_are_dealt(spark):
    texts = spark.createDataFrame([("en", "the cat sat on the mat by the door"), ("en", "rare words"), ("de", "the cat")] * 40,
                                  "lang string, text string").repartition(8)
    everything = np.full(1 << (FILTER_BITS - 3), 255, np.uint8)
    got = [(r.lang, r.phrase, r.words, r.n) for r in phrase_counts(window_counts(texts, everything, everything), 40).collect()]
    words = "the cat sat on the mat by the door".split()
    expected = [("en", " ".join(words[i:i + size]), size, 40) for size in range(2, 6) for i in range(len(words) - size + 1)]
    assert sorted(got) == sorted([*expected, ("en", "rare words", 2, 40), ("de", "the cat", 2, 40)])
