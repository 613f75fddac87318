"""Byte-pair encoding and decoding from the vocabulary file alone.

Frequent words of the corpus are encoded once and compiled, with their ids,
into a memory-mapped transducer (:mod:`footfall.llm.lexicon`).  Words it does
not list are merged exactly, pair by pair in the order of the merge table.
Results equal those of the tokenizers library for the same file.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.lexicon import Lexicon, compile_lexicon
from footfall.llm.store import documents
from footfall.llm.token_files import TEXTS_AT_ONCE
from footfall.llm.words import ID_BYTES, WordEncoder, share_tokenizer

# How byte-level BPE cuts a text into words before merging.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+", regex.V0)

LEXICON_WORDS = 50_000
LEAST_SHARE = 2e-6
CODED_DDL = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file, as letter to byte.

    Printable Latin-1 bytes stand for themselves, the others for the code
    points from 256 on, in ascending order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class BytePairs:
    """Vocabulary and merge table of a tokenizer file."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        model, byte_of = content["model"], byte_letters()
        self._vocab = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()
                       if all(c in byte_of for c in token)}
        self.added = {x["content"]: x["id"] for x in content["added_tokens"]}
        self._rank: dict[tuple[bytes, bytes], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._rank[bytes(byte_of[c] for c in left), bytes(byte_of[c] for c in right)] = rank
        self._split_added = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        size = max([*self._vocab.values(), *self.added.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in self._vocab.items():
            self.bytes_of[i] = token
        for token, i in self.added.items():
            self.bytes_of[i] = token.encode()

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: its bytes, joined pair by pair, earliest rule first."""
        parts = [word[i:i + 1] for i in range(len(word))]
        rank_of, none = self._rank.get, len(self._rank)
        while len(parts) > 1:
            ranks = [rank_of(pair, none) for pair in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == none:
                break
            at = ranks.index(lowest)
            left, right = parts[at], parts[at + 1]
            joined, i = [], 0
            while i < len(parts):
                if parts[i] == left and i + 1 < len(parts) and parts[i + 1] == right:
                    joined.append(left + right)
                    i += 2
                else:
                    joined.append(parts[i])
                    i += 1
            parts = joined
        return [self._vocab[part] for part in parts]

    def encode(self, text: str) -> list[int]:
        """The ids of any text; added tokens in it become their own ids."""
        ids: list[int] = []
        for part in self._split_added.split(text) if self._split_added else [text]:
            if part in self.added:
                ids.append(self.added[part])
            else:
                for word in WORD.findall(part):
                    ids.extend(self.merge(word.encode()))
        return ids


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS, share: float = LEAST_SHARE) -> list[str]:
    """The commonest space-separated words of all texts, at most ``limit``.

    Every batch of texts reports the words that reach ``share`` of it.  A word
    with that share of the whole corpus reaches it in some batch, so none is
    missed, and what is shuffled stays small.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter = Counter()
            for text in batch.column(0).to_pylist():
                words.update((text or "").split(" ")[1:])
            least = max(2.0, share * words.total())
            often = {w: n for w, n in words.items() if n >= least and w and not any(map(str.isspace, w))}
            yield pa.RecordBatch.from_arrays(
                [pa.array(often, pa.string()), pa.array(often.values(), pa.int64())], names=["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    return [row.word for row in top.collect()]


_CODERS: dict[str, tuple[WordEncoder, BytePairs]] = {}


def _coder(definition: str, lexicon_name: str) -> tuple[WordEncoder, BytePairs]:
    """This worker's encoder on the lexicon that the job sent along."""
    if lexicon_name not in _CODERS:
        pairs, lexicon = BytePairs(definition), Lexicon(SparkFiles.get(lexicon_name))

        def encode_words(words: Sequence[str]) -> list[bytes]:
            listed = lexicon.look_up([word.encode() for word in words])
            return [np.array(pairs.encode(word), "<u4").tobytes() if ids is None else ids
                    for word, ids in zip(words, listed)]

        _CODERS.clear()
        _CODERS[lexicon_name] = WordEncoder(encode_words), pairs
    return _CODERS[lexicon_name]


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None,
                      lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of little-endian 32-bit ids),
    decoded_sha256 (of the decoded text in UTF-8).  A null text counts as
    empty: no tokens, digests of nothing.  Repeated rows give repeated rows;
    other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    definition = share_tokenizer(spark, tokenizer)
    pairs = BytePairs(definition.value)
    words = {(" " + word).encode(): pairs.encode(" " + word) for word in frequent_words(docs, lexicon_words)}
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".npy")
    os.close(handle)
    compile_lexicon(words, path)
    spark.sparkContext.addFile(os.path.realpath(path))
    name = os.path.basename(path)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tables = _coder(definition.value, name)
        token = tables.bytes_of.__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                texts = [b"".join(map(token, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                         for ids in found]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(ids) // ID_BYTES for ids in found], pa.int64()),
                    pa.array([hashlib.sha256(ids).hexdigest() for ids in found]),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in texts])],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(code, CODED_DDL)


def corpus_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    return encode_and_decode(documents(spark, sf_dir))
