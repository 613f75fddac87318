"""Token files, packing and byte-pair encoding against the tokenizers library."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import bpe, packing, token_files
from footfall.llm.lexicon import Lexicon, compile_lexicon
from footfall.llm.store import documents
from footfall.llm.words import library_encoder, tokenizer_path
from tests.llm.samples import no_documents, odd_documents


@pytest.fixture(scope="module")
def definition():
    return open(tokenizer_path(), encoding="utf-8").read()


@pytest.fixture(scope="module")
def tokenizer(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def merge_tables(definition):
    return bpe.BytePairs(definition)


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def pairs(spark, folder):
    return [odd_documents(spark), documents(spark, str(folder / "sf0.001"))]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab1.,' \n\t\0 \x1cäß<|>")), max_size=30))
def test_word_cuts_never_change_ids(definition, tokenizer, merge_tables, text):
    assert library_encoder(definition).encode([text]) == [ids_of(tokenizer, text)]
    assert np.array(merge_tables.encode(text), "<u4").tobytes() == ids_of(tokenizer, text)


def test_word_memory_is_bounded(definition, tokenizer):
    encoder = library_encoder(definition)
    encoder._known.clear()
    encoder._keep, kept = 2, encoder._keep
    assert encoder.encode(["a b c d e"]) == [ids_of(tokenizer, "a b c d e")]
    assert len(encoder._known) <= 2
    encoder._keep = kept


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_return_every_id(spark, tables, tokenizer, tmp_path, bits):
    for number, docs in enumerate(pairs(spark, tables)):
        path = str(tmp_path / f"files{number}")
        token_files.write_token_files(docs, path, bits=bits, block_ids=512)
        got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32)
                     for r in token_files.read_token_files(spark, path).collect())
        rows = [(r.doc_id, ids_of(tokenizer, r.text) + b"\0\0\0\0") for r in docs.select("doc_id", "text").collect()]
        assert Counter((d, n, c) for _, d, n, c in got) == Counter((d, len(b) // 4, zlib.crc32(b)) for d, b in rows)
        start = 0
        order = []
        for at, doc_id, n, _ in got:
            assert at == start
            start += n
            order.append(-1 if doc_id is None else doc_id)
        assert order == sorted(order)


def test_token_files_of_nothing(spark, tmp_path):
    token_files.write_token_files(no_documents(spark), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_piece_once(spark, tables, tokenizer):
    for docs in pairs(spark, tables):
        got = packing.pack_documents(docs, capacity=256).collect()
        expected = Counter()
        for r in docs.select("doc_id", "text").collect():
            ids = ids_of(tokenizer, r.text) + b"\0\0\0\0"
            total, start, piece = len(ids) // 4, 0, 0
            end = total % 256 or 256
            while start < total:
                expected[r.doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])] += 1
                start, end, piece = end, end + 256, piece + 1
        assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
        sequences = defaultdict(list)
        for r in got:
            sequences[r.sequence_id].append((r.offset, r.length))
        for places in sequences.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= 256
        assert len(sequences) <= 1.02 * packing.fewest_bins(np.array([r.length for r in got]), 256) + 1
    assert packing.pack_documents(no_documents(spark)).count() == 0


def test_groups_above_their_bound_exchange_documents(spark):
    # Made-up lengths: thirds and halves that a small group cannot match up alone.
    rows = [(i, 0, 0, 30 + 7 * (i % 9), i) for i in range(900)]
    used = {}
    for rounds in (1, 3):
        got = packing.pack_pieces(spark.createDataFrame(rows, packing.PIECES_DDL), 100, 60, rounds).collect()
        assert len(got) == 900 and len({(r.sequence_id, r.offset) for r in got}) == 900
        used[rounds] = len({r.sequence_id for r in got})
    assert used[3] < used[1]


def fewest_by_search(lengths, capacity):
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= lengths[i]:
                place(i + 1, [*rooms[:k], rooms[k] - lengths[i], *rooms[k + 1:]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
def test_bound_never_exceeds_the_best_packing(lengths):
    best = fewest_by_search(lengths, 20)
    assert packing.fewest_bins(np.array(lengths), 20) <= best <= packing.best_fit_decreasing(np.array(lengths), 20)[2]


def test_codes_equal_the_library(spark, tables, tokenizer):
    for docs in pairs(spark, tables):
        got = Counter(tuple(r) for r in bpe.encode_and_decode(docs, lexicon_words=300).collect())
        expected = Counter()
        for r in docs.select("doc_id", "text").collect():
            found = tokenizer.encode(r.text or "", add_special_tokens=False).ids
            text = tokenizer.decode(found, skip_special_tokens=False)
            expected[r.doc_id, len(found), hashlib.sha256(np.array(found, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(text.encode()).hexdigest()] += 1
        assert got == expected
    assert bpe.encode_and_decode(no_documents(spark)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.binary(min_size=1, max_size=6), st.lists(st.integers(0, 99), max_size=3), max_size=30),
       st.lists(st.binary(max_size=6), max_size=10))
def test_lexicon_returns_its_outputs(tmp_path_factory, words, others):
    path = str(tmp_path_factory.mktemp("lexicon") / "words.npy")
    compile_lexicon(words, path)
    asked = [*words, *others]
    expected = [np.array(words[w], "<u4").tobytes() if w in words else None for w in asked]
    assert Lexicon(path).look_up(asked) == expected


def test_lexicon_shares_endings(tmp_path):
    stems = [a + b for a in "abcd" for b in "wxyz"]
    compile_lexicon({(s + "ending").encode(): [1] for s in stems}, str(tmp_path / "w.npy"))
    assert len(Lexicon(str(tmp_path / "w.npy"))._final) < 15
