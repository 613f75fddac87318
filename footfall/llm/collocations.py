"""Phrases whose words stand together far more often than chance would have it.

First all words are counted, then the pairs of frequent words, then the triples of
frequent pairs.  A phrase is no more frequent than any pair or triple in it, so texts
are cut wherever a pair or triple is rare.  Of what remains, the last words up to each
place are counted as windows.  All windows that end in the same pair go into one index
(:mod:`footfall.llm.word_index`), which lists the phrases at their ends with their counts.

Frequent words, pairs and triples are told by bitmaps of a fixed size.  Where two
hashes fall on one bit, a rare one passes for a frequent one, which costs time and
changes no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.near_dedup import mix
from footfall.llm.store import documents, stored
from footfall.llm.word_index import WordIndex

LEAST_COUNT = 100
LONGEST = 5
TOP = 2000
SCALE = 1000
FILTER_BITS = 27
BUCKET_BITS = 15  # of Spark's bitmap functions
TEXT_AT_ONCE = 1 << 23
# The windows of a language are indexed in so many parts.
INDEX_PARTS = 256
# The first rows of a language are chosen in so many parts before they are ranked.
RANK_PARTS = 64

# A-Z in lower case, tabs as spaces, and whatever ends a piece as a line feed.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_U = np.uint64

WORDS_DDL = "lang string, phrase string, n long"
GROUPS_DDL = "key long, n long"
HASH_SEED = 42  # of Spark's xxhash64
WINDOWS_DDL = "lang string, phrase string"
PHRASES_DDL = "lang string, phrase string, words int, n long"


def texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of a task, joined by line feeds, a language and some megabytes at a time."""
    waiting: defaultdict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist()):
            waiting[lang].append(text)
            size += len(text)
            if size >= TEXT_AT_ONCE:
                yield from ((lang, b"\n".join(texts)) for lang, texts in waiting.items())
                waiting.clear()
                size = 0
    yield from ((lang, b"\n".join(texts)) for lang, texts in waiting.items())


def word_codes(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """A text as codes of its words from 1 on, 0 between pieces; and the words by code less one."""
    parts = pc.split_pattern(pa.array([text.translate(_LETTERS).replace(b"\n", b" \n ")], pa.large_binary()), b" ")
    coded = parts.flatten().dictionary_encode()
    kinds = coded.dictionary
    edge, blank = (pc.equal(kinds, pa.scalar(x, kinds.type)).to_numpy(zero_copy_only=False) for x in (b"\n", b""))
    words = ~(edge | blank)
    code = np.where(edge, 0, np.where(blank, -1, np.cumsum(words))).astype(np.int32)
    codes = code[coded.indices.to_numpy()]
    return codes[codes >= 0], kinds.filter(pa.array(words)).cast(pa.large_string())


def word_keys(words: pa.Array, lang: str) -> np.ndarray:
    """Spark's xxhash64(lang, word) of each word."""
    seed = xxhash.xxh64_intdigest(lang, HASH_SEED)
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words.to_pylist()), _U, len(words))


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of hashes."""
    return mix(left * _U(3) + right)


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, phrase, n``: every word with its count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in texts_by_language(batches):
            codes, words = word_codes(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()), words.cast(pa.string()),
                 pa.array(np.bincount(codes, minlength=len(words) + 1)[1:])], names=["lang", "phrase", "n"])

    return texts.mapInArrow(count, WORDS_DDL).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap with one bit set for each ``key``: 16 MB, however many there are."""
    bit = F.pmod("key", F.lit(1 << FILTER_BITS)) + 1
    parts = (keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    out = np.zeros((1 << (FILTER_BITS - BUCKET_BITS), 1 << (BUCKET_BITS - 3)), np.uint8)
    for part in parts:
        out[part.bucket - 1] = np.frombuffer(part.bits, np.uint8)
    return out.ravel()


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set."""
    bit = keys & _U((1 << FILTER_BITS) - 1)
    return (bitmap[bit >> _U(3)] >> (bit & _U(7)).astype(np.uint8)) & 1 == 1


def coded_texts(batches: Iterator[pa.RecordBatch], frequent_words: np.ndarray,
                frequent_pairs: np.ndarray | None = None) -> Iterator[tuple]:
    """The texts of a task with rare words turned into boundaries.

    Gives language, codes, words, the hash of each code, and which codes are
    linked with the next one: by two frequent words or, with ``frequent_pairs``,
    by a frequent pair.
    """
    for lang, text in texts_by_language(batches):
        codes, words = word_codes(text)
        keys = np.concatenate([np.zeros(1, _U), word_keys(words, lang)])
        codes[~passes(frequent_words, keys)[codes]] = 0
        linked = (codes[:-1] > 0) & (codes[1:] > 0)
        if frequent_pairs is not None:
            linked[linked] = passes(frequent_pairs, pair_keys(keys[codes[:-1][linked]], keys[codes[1:][linked]]))
        yield lang, codes, words, keys, linked


def group_counts(texts: DataFrame, frequent_words: np.ndarray, frequent_pairs: np.ndarray | None = None) -> DataFrame:
    """``key, n``: every pair of frequent words, by hash, with its count.

    With ``frequent_pairs``, every triple made of two of those instead.
    """
    shared = texts.sparkSession.sparkContext.broadcast((frequent_words, frequent_pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, _, keys, linked in coded_texts(batches, *shared.value):
            if shared.value[1] is not None:
                linked = linked[:-1] & linked[1:]
            at = np.flatnonzero(linked)
            found = pair_keys(keys[codes[at]], keys[codes[at + 1]])
            if shared.value[1] is not None:
                found = pair_keys(found, keys[codes[at + 2]])
            found, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["key", "n"])

    return texts.mapInArrow(count, GROUPS_DDL).groupBy("key").agg(F.sum("n").alias("n"))


def window_counts(texts: DataFrame, frequent_words: np.ndarray, frequent_groups: np.ndarray) -> DataFrame:
    """``lang, phrase, n``: the longest phrase that ends at each word, with its count.

    It has two to LONGEST words and no rare pair or triple.  The texts give one row
    for each such place, and Spark adds them up.
    """
    shared = texts.sparkSession.sparkContext.broadcast((frequent_words, frequent_groups))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, words, keys, linked in coded_texts(batches, *shared.value):
            at = np.flatnonzero(linked[:-1] & linked[1:])
            first, second, third = (keys[codes[at + i]] for i in range(3))
            triple = np.zeros(len(codes), bool)
            triple[at[passes(shared.value[1], pair_keys(pair_keys(first, second), third))] + 2] = True
            length = np.zeros(len(codes), np.int8)
            length[1:][linked] = 2
            longer = triple
            for size in range(3, LONGEST + 1):
                length[longer] = size
                longer = triple & np.roll(longer, 1)
            names = words.cast(pa.string())
            for size in range(2, LONGEST + 1):
                ends = np.flatnonzero(length == size)
                phrase = pc.binary_join_element_wise(
                    *(names.take(pa.array(codes[ends - back] - 1)) for back in reversed(range(size))), " ")
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(phrase)), phrase],
                                                 names=["lang", "phrase"])

    return texts.mapInArrow(windows, WINDOWS_DDL).groupBy("lang", "phrase").agg(F.count("*").alias("n"))


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, words, n``: the phrases that end ``windows`` at least ``least`` times.

    Windows with the same last two words are indexed together, so each phrase is
    listed once, with its whole count.
    """
    def index(table: pa.Table) -> pa.Table:
        windows = pc.split_pattern(table["phrase"].combine_chunks(), " ")
        coded, lengths = windows.flatten().dictionary_encode(), pc.list_value_length(windows).to_numpy()
        # Odd ids within a window, even ones at its end, a boundary after it.
        ids = np.zeros(len(coded) + len(lengths), np.int64)
        at = np.arange(len(coded)) + np.repeat(np.arange(len(lengths)), lengths)
        ids[at] = 2 * coded.indices.to_numpy().astype(np.int64) + 1
        ids[np.cumsum(lengths + 1) - 2] += 1
        at_end = lambda phrases: phrases[:, -1] % 2 == 0
        found = []
        for phrases in WordIndex(ids, np.repeat(table["n"].to_numpy(), lengths + 1)).phrases(LONGEST, at_end):
            often, size = phrases.counts >= least, phrases.words.shape[1]
            if size > 1:
                phrase = pc.binary_join_element_wise(
                    *(coded.dictionary.take(pa.array((column - 1) // 2)) for column in phrases.words[often].T), " ")
                found.append(pa.table({"lang": pa.repeat(table["lang"][0], len(phrase)), "phrase": phrase,
                                       "words": pa.array(np.full(len(phrase), size, np.int32)),
                                       "n": pa.array(phrases.counts[often])}))
        return pa.concat_tables(found)

    part = F.pmod(F.xxhash64(F.substring_index("phrase", " ", -2)), F.lit(INDEX_PARTS))
    return windows.groupBy("lang", part).applyInArrow(index, PHRASES_DDL)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words of each language.

    Columns: lang, rank, phrase, a (its count), l and r (the counts of its two parts
    where it is cut), n (all words of the language), score: the whole part of
    1000 a n / (l r), at the cut where that is lowest.  A phrase needs ``least``
    occurrences, and one that only ever occurs within one longer phrase is left
    out.  Words are compared with A-Z in lower case; a phrase never runs over
    punctuation or a line end.  A null language is ``und``; null and empty texts
    hold no words.  Repeated rows count each time; other columns are ignored.
    """
    texts = docs.where("text is not null").select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    words = stored(word_counts(texts), "words")
    frequent = F.col("n") >= least
    word_filter = key_filter(words.where(frequent).select(F.xxhash64("lang", "phrase").alias("key")))
    pair_filter = key_filter(group_counts(texts, word_filter).where(frequent))
    group_filter = pair_filter | key_filter(group_counts(texts, word_filter, pair_filter).where(frequent))

    phrases = stored(phrase_counts(window_counts(texts, word_filter, group_filter), least), "phrases")
    counts = words.where(frequent).select("lang", "phrase", "n").union(phrases.select("lang", "phrase", "n"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))

    # A phrase that only occurs within a longer one is as frequent as itself with one more word.
    longer = phrases.where("words > 2")
    inside = (longer.select("lang", F.expr("substring_index(phrase, ' ', words - 1)").alias("phrase"), "n")
              .union(longer.select("lang", F.expr("substring_index(phrase, ' ', 1 - words)"), "n")))
    cuts = (phrases.join(inside, ["lang", "phrase", "n"], "left_anti")
            .select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring(phrase, length(first) + 2)")))
    scored = (cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"])
              .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang")
              # Whole numbers of up to 38 digits.
              .withColumn("score", F.expr(f"(cast({SCALE} as decimal(4, 0)) * cast(a as decimal(15, 0)) * cast(n as decimal(19, 0)))"
                                          " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
              .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score"))

    order = (F.desc("score"), F.desc("a"), "phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    chosen = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return (chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language of the corpus."""
    return collocations(documents(spark, sf_dir))
