"""Exact and near duplicates against brute force over all pairs."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import exact_dedup, near_dedup
from footfall.llm.components import components
from footfall.llm.store import documents
from tests.llm.samples import no_documents, odd_documents

LOWER = {c: c + 32 for c in range(65, 91)}


def test_exact_groups_equal_brute_force(spark, tables):
    for docs in (odd_documents(spark), documents(spark, str(tables / "sf0.001"))):
        groups = defaultdict(list)
        for r in docs.select("doc_id", "text").collect():
            groups[(r.text or "").translate(LOWER)].append(-1 if r.doc_id is None else r.doc_id)
        expected = Counter()
        for text, ids in groups.items():
            digest = hashlib.sha256(text.encode()).hexdigest()
            for place, doc_id in enumerate(sorted(ids, reverse=True)):
                expected[doc_id, max(ids), len(ids), place == 0, digest] += 1
        got = Counter((-1 if r.doc_id is None else r.doc_id, -1 if r.keep_id is None else r.keep_id,
                       r.group_size, r.kept, r.text_sha256) for r in exact_dedup.exact_groups(docs).collect())
        assert got == expected
    assert exact_dedup.exact_groups(no_documents(spark)).count() == 0


def test_copies_go_whatever_the_other_columns_are(spark):
    docs = odd_documents(spark).withColumnsRenamed({"row": "text_sha256", "key": "id_key"})
    kept = exact_dedup.without_copies(docs)
    texts = [(r.text or "").translate(LOWER) for r in kept.collect()]
    assert kept.columns == docs.columns and len(texts) == len(set(texts))
    assert set(texts) == {(r.text or "").translate(LOWER) for r in docs.select("text").collect()}


def test_equal_chunks_get_one_identifier(spark):
    # Made-up digests: two chunks share the short hash only.
    chunk = lambda digest, length=3: (1, length, digest)
    signed = spark.createDataFrame([(0, [chunk(b"a"), chunk(b"b")]), (1, [chunk(b"a"), chunk(b"b")]), (2, [chunk(b"b"), chunk(b"a")]),
                                    (3, [chunk(b"a", 4), chunk(b"b")])],
                                   "row long, chunks array<struct<hash: long, length: int, digest: binary>>")
    got = {r.row: tuple(r.recipe) for r in exact_dedup.recipes(signed).collect()}
    assert got[0] == got[1] == got[2][::-1] and len({*got.values()}) == 3 and got[3][1] == got[0][1]


def test_chunks_follow_the_content():
    data = random.Random(1).randbytes(300_000)
    ends = exact_dedup.chunk_ends(data)
    assert ends[-1] == len(data) and ends == sorted(set(ends)) and len(ends) > 20
    shifted = exact_dedup.chunk_ends(b"some bytes more" + data)
    assert len({e + 15 for e in ends} & set(shifted)) > 0.9 * len(ends)
    assert max(np.diff([0, *exact_dedup.chunk_ends(b"a" * 200_000)])) <= exact_dedup.MOST_CHUNK
    assert exact_dedup.chunk_ends(b"") == [0]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_components(rows, percent=85):
    sets = {doc_id: shingle_set(text) for doc_id, text in rows}
    root = {doc_id: doc_id for doc_id in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(doc_id, len(sets[doc_id]), find(doc_id), find(doc_id) == doc_id) for doc_id in ids}


def test_near_groups_equal_brute_force(spark, tables):
    random.seed(3)
    rows = [(r.doc_id, r.text) for r in documents(spark, str(tables / "sf0.001")).collect()]
    # Made-up chains: every copy changes one word of the copy before it.
    for chain in range(6):
        words = [f"c{chain}w{i}" for i in range(70 + 40 * chain)]
        for step in range(25):
            rows.append((1000 + 100 * chain + random.randrange(4) + 4 * step, " ".join(words)))
            words[random.randrange(len(words))] = f"new{step}"
    rows = list({doc_id: (doc_id, text) for doc_id, text in rows}.values())
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_groups(docs).collect()
    assert {tuple(r) for r in got} == brute_components(rows) and len(got) == len(rows)
    assert {tuple(r) for r in near_dedup.near_groups(docs, 80).collect()} == brute_components(rows, 80)


def test_bands_miss_few_pairs_at_any_threshold():
    for percent in (70, 80, 85, 90):
        bands = near_dedup.sample_count(percent) // near_dedup.BAND_ROWS
        assert (1 - (percent / 100) ** near_dedup.BAND_ROWS) ** bands <= near_dedup.MISSED


def test_near_groups_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = near_dedup.near_groups(docs).collect()
    assert len(got) == docs.count()
    expected = brute_components([(r.doc_id, r.text) for r in docs.where("doc_id is not null").collect()])
    assert {tuple(r) for r in got if r.doc_id is not None} == expected
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_dedup.near_groups(no_documents(spark)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aB \n\té\x1c")), max_size=40))
def test_shingles_count_as_stated(text):
    assert len(near_dedup.shingles(text)) == len(shingle_set(text))


def test_long_texts_count_alike_in_any_pieces(monkeypatch):
    random.seed(8)
    words = ["x" * random.choice([1, 2, 3, 17, 40, 90]) + str(random.randrange(9)) for _ in range(300)]
    for text in ("".join(w + random.choice([" ", "\n", " \t "]) for w in words), "y" * 100, " " + "y" * 100 + " z ", " " * 70):
        monkeypatch.undo()
        whole = near_dedup.shingles(text)
        assert len(whole) == len(shingle_set(text))
        for size in (16, 17, 33, 64):
            monkeypatch.setattr(near_dedup, "BYTES_AT_ONCE", size)
            assert np.array_equal(near_dedup.shingles(text), whole)


def test_components_of_chains_and_stars(spark):
    random.seed(5)
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(205, 201), (203, 205), (7, 7)]
    random.shuffle(links)
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 130)}, 201: 201, 203: 201, 205: 201}
