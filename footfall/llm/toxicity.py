"""Toxic spans by a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Words and word parts
that occur in toxic training documents far beyond chance mark the tokens, and
the field learns from those tagged sequences: one weight per word, prefix and
suffix, and one per transition between plain and toxic tokens.  Forward-backward
marginals then give every token its probability; a document's score is that of
its most offensive token, and runs of tokens over one half are its spans.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.near_dedup import band_keys, samples, shingles
from footfall.llm.store import documents

# The fit reads at most this many documents of each class.
TRAIN_DOCUMENTS = 1000
STEPS = 40
KNOWN_WORDS = 250_000
WORDS_AT_ONCE = 1 << 17
LETTERS_AT_ONCE = 4 * WORDS_AT_ONCE

# ASCII other than letters and digits ends a word.
_BREAKS = bytes(32 if i < 48 or 57 < i < 65 or 90 < i < 97 or 122 < i < 128 else i for i in range(256))
WORD = re.compile(r"[^\x00-/:-@\[-`{-\x7f]+")
_BLANK = re.compile(r"[\t\n\r ]")
SCORED_DDL = "doc_id long, score double, spans array<struct<begin: int, end: int>>"


def split_words(text: str) -> list[bytes]:
    """Lower-case words in UTF-8: runs of ASCII letters, digits and all other characters."""
    return text.lower().encode().translate(_BREAKS).split()


def parts(word: bytes) -> list[str]:
    """The features of a word: itself, its prefixes and its suffixes."""
    text = word.decode("utf-8", "replace")
    return [f"={text}", *(f"{text[:n]}-" for n in (3, 4, 5, 6) if len(text) > n),
            *(f"-{text[-n:]}" for n in (3, 4) if len(text) > n)]


def text_pieces(text: str) -> Iterator[tuple[int, str]]:
    """A text in pieces of bounded size that end at blanks, each with its offset."""
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + LETTERS_AT_ONCE)
        end = blank.end() if blank else len(text)
        yield start, text[start:end]
        start = end


def _steps(matrices: np.ndarray, vector: np.ndarray = np.array([0.5, 0.5])) -> np.ndarray:
    """The row ``vector`` after each 2 x 2 matrix of a chain, scaled to sum 1.

    The chain is cut into blocks that advance together: first the product of
    each block, then the vector that enters it, then the vectors inside.
    """
    n = len(matrices)
    width = max(1, math.isqrt(n))
    blocks = -(-n // width)
    padded = np.broadcast_to(np.eye(2), (blocks * width, 2, 2)).copy()
    padded[:n] = matrices
    by_step = padded.reshape(blocks, width, 2, 2).transpose(1, 2, 3, 0).copy()
    product = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, blocks))
    for m in by_step:
        product = product[:, 0, None] * m[0] + product[:, 1, None] * m[1]
        product = product / product.sum(axis=(0, 1))
    enters = np.empty((2, blocks))
    for block in range(blocks):
        enters[:, block] = vector
        vector = vector @ product[:, :, block]
        vector = vector / vector.sum()
    out = np.empty((width, 2, blocks))
    for step, m in enumerate(by_step):
        enters = enters[0] * m[0] + enters[1] * m[1]
        enters = enters / enters.sum(axis=0)
        out[step] = enters
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def marginals(weights: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability of being toxic, and the expected transitions.

    ``weights`` are the tokens' scores for the toxic state, ``first`` marks the
    tokens that begin a document, ``moves`` holds the transition scores.
    """
    emit = np.stack([np.ones(len(weights)), np.exp(np.clip(weights, -40, 40))], axis=1)
    chain = np.exp(moves)[None] * emit[:, None, :]
    chain[first] = emit[first][:, None, :]
    forward = _steps(chain)
    # Backward, the same steps run over the transposed chain from its end.
    backward = np.full((len(weights), 2), 0.5)
    backward[:-1] = _steps(chain[:0:-1].transpose(0, 2, 1))[::-1] if len(weights) > 1 else 0.5
    both = forward * backward
    inner = np.flatnonzero(~first[1:]) + 1
    pair = forward[inner - 1][:, :, None] * chain[inner] * backward[inner][:, None, :]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pair.sum(axis=0)


def marginals_in_parts(weights: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``marginals``, for a bounded number of tokens at a time.

    The parts begin where documents do, so nothing passes between them.
    """
    begins = np.flatnonzero(first)
    cuts = begins[np.unique(begins // WORDS_AT_ONCE, return_index=True)[1]].tolist()
    chance, seen = np.empty(len(weights)), np.zeros((2, 2))
    for begin, end in zip(cuts, [*cuts[1:], len(weights)]):
        chance[begin:end], pairs = marginals(weights[begin:end], first[begin:end], moves)
        seen += pairs
    return chance, seen


def marginals_of_one(weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The probabilities of ``marginals`` for the tokens of one document of any length.

    On the way forward only the vector that enters each part is kept; on the
    way back each part is worked out from both of its ends.
    """
    def chain(begin: int) -> np.ndarray:
        toxic = np.exp(np.clip(weights[begin:begin + WORDS_AT_ONCE], -40, 40))
        emit = np.stack([np.ones(len(toxic)), toxic], axis=1)
        out = np.exp(moves)[None] * emit[:, None, :]
        if begin == 0:
            out[0] = emit[0]
        return out

    begins = range(0, len(weights), WORDS_AT_ONCE)
    enters = [np.array([0.5, 0.5])]
    for begin in begins[:-1]:
        enters.append(_steps(chain(begin), enters[-1])[-1])
    chance, behind = np.empty(len(weights)), np.array([0.5, 0.5])
    for begin, vector in zip(reversed(begins), reversed(enters)):
        links = chain(begin)
        back = _steps(links[::-1].transpose(0, 2, 1), behind)
        both = _steps(links, vector) * np.concatenate([back[:-1][::-1], behind[None]])
        chance[begin:begin + len(links)] = both[:, 1] / both.sum(axis=1)
        behind = back[-1]
    return chance


def telling_parts(texts: list[list[bytes]], toxic: list[int]) -> set[str]:
    """Word parts found in toxic documents more often than chance allows.

    The chance that a part with n documents has that many toxic ones falls with
    exp(-n * divergence); it must be below one in the number of parts tested.
    """
    seen, bad, known = Counter(), Counter(), {}
    for words, label in zip(texts, toxic):
        here = set()
        for word in set(words):
            here.update(known.get(word) or known.setdefault(word, parts(word)))
        seen.update(here)
        if label:
            bad.update(here)
    rate = sum(toxic) / max(1, len(toxic))
    if not 0 < rate < 1:
        return set()
    limit = math.log(len(seen)) + 2
    out = set()
    for part, hits in bad.items():
        n = seen[part]
        share = hits / n
        if share > max(0.9, rate):
            rest = (1 - share) * math.log((1 - share) / (1 - rate)) if share < 1 else 0.0
            if n * (share * math.log(share / rate) + rest) > limit:
                out.add(part)
    return out


def fit(texts: list[str], toxic: list[int]) -> dict:
    """Learn the field from whole documents and their labels."""
    same: dict[bytes, bytes] = {}  # one object for all equal words
    cut = [[same.setdefault(word, word) for word in split_words(text)] for text in texts]
    telling = telling_parts(cut, toxic)
    words = sorted(set().union(*cut))
    number = {word: i for i, word in enumerate(words)}
    of_word = [parts(word) for word in words]
    marked = np.array([any(part in telling for part in found) for found in of_word], bool)
    held = Counter(part for found in of_word for part in found)
    names = {part: i for i, part in enumerate(p for p, n in held.items() if n > 1 or p in telling)}
    rows = [(i, names[part]) for i, found in enumerate(of_word) for part in found if part in names]
    model = {"bias": -12.0, "parts": {}, "moves": np.zeros((2, 2))}
    if not rows or not marked.any():
        return model
    word_of, part_of = np.array(rows).T
    tokens = np.array([number[word] for doc in cut for word in doc])
    first = np.zeros(len(tokens), bool)
    first[np.cumsum([0, *(len(doc) for doc in cut if doc)])[:-1]] = True
    tags = (marked[tokens] & np.repeat(np.array(toxic, bool), [len(doc) for doc in cut])).astype(np.int64)
    inner = np.flatnonzero(~first[1:]) + 1
    seen_moves = np.bincount(2 * tags[inner - 1] + tags[inner], minlength=4).reshape(2, 2)
    state = np.zeros(len(names) + 5)
    state[-5] = -4.0
    speed, push = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        score = np.bincount(word_of, state[part_of], len(words)) + state[-5]
        chance, moves = marginals_in_parts(score[tokens], first, state[-4:].reshape(2, 2))
        missing = np.bincount(tokens, tags - chance, len(words))
        slope = np.concatenate([np.bincount(part_of, missing[word_of], len(names)), [missing.sum()],
                                (seen_moves - moves).ravel()]) - 0.01 * state
        push = 0.9 * push + 0.1 * slope  # steps scaled by recent slopes, so that rare parts learn too
        speed = 0.99 * speed + 0.01 * slope**2
        state += 0.5 * (push / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-6)
    learned = {part: float(state[i]) for part, i in names.items() if abs(state[i]) > 1e-3}
    return {"bias": float(state[-5]), "parts": learned, "moves": state[-4:].reshape(2, 2)}


class _WordScores(dict):
    """The toxic score of each word met so far."""

    def __init__(self, model: dict):
        super().__init__()
        self._bias, self._parts = model["bias"], model["parts"]

    def __missing__(self, word: bytes) -> float:
        get = self._parts.get
        score = self._bias + sum(get(part, 0.0) for part in parts(word))
        if len(self) < KNOWN_WORDS:
            self[word] = score
        return score


def toxic_spans(text: str, chance: np.ndarray) -> list[dict]:
    """The character ranges of runs of words whose ``chance`` is at least one half."""
    spans: list[dict] = []
    done, last = 0, -2
    for start, piece in text_pieces(text):
        found = list(WORD.finditer(piece))
        for at in np.flatnonzero(chance[done:done + len(found)] >= 0.5).tolist():
            if done + at == last + 1:
                spans[-1]["end"] = start + found[at].end()
            else:
                spans.append({"begin": start + found[at].start(), "end": start + found[at].end()})
            last = done + at
        done += len(found)
    return spans


def judged(text: str, chance: np.ndarray) -> tuple[float, list[dict]]:
    """Score and offending character ranges of a text, from the chances of its words."""
    score = min(float(chance.max(initial=0.0)), 1.0)
    return score, toxic_spans(text, chance) if score >= 0.5 else []


def tag(texts: Iterable[str], scores: _WordScores, moves: np.ndarray) -> list[tuple[float, list[dict]]]:
    """Score and offending character ranges of each text."""
    texts = list(texts)
    cut = [split_words(text) for text in texts]
    lengths = np.array([len(words) for words in cut], np.int64)
    weights = np.fromiter((scores[word] for words in cut for word in words), float, lengths.sum())
    begins = np.cumsum(lengths) - lengths
    if not len(weights):
        return [(0.0, []) for _ in texts]
    first = np.zeros(len(weights), bool)
    first[begins[lengths > 0]] = True
    chance, _ = marginals(weights, first, moves)
    return [judged(text, chance[begin:begin + length])
            for text, begin, length in zip(texts, begins.tolist(), lengths.tolist())]


def tag_long(text: str, scores: _WordScores, moves: np.ndarray) -> tuple[float, list[dict]]:
    """What ``tag`` gives for one text, with a bounded number of words at a time."""
    weights = np.concatenate([np.fromiter((scores[word] for word in split_words(piece)), float)
                              for _, piece in text_pieces(text)])
    return judged(text, marginals_of_one(weights, moves)) if len(weights) else (0.0, [])


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id; the fit never sees its label."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCUMENTS) -> dict:
    """Fit on at most ``most`` labelled documents of each class, chosen by hash."""
    usable = labels.select(F.col("doc_id").cast("long"), "toxic").where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    chosen = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)]
    # The chosen ids are at most twice ``most`` rows.
    rows = (docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
            .join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "doc_id").orderBy("doc_id").collect())
    # Copies would make every word of a toxic document look telling: take one of each.
    seen: set[int] = set()
    texts, toxic = [], []
    for row in rows:
        keys = set(band_keys(samples(shingles(row.text))).tolist())
        if not keys & seen:
            texts.append(row.text)
            toxic.append(row.toxic)
        seen |= keys
    return fit(texts, toxic)


def tag_batch(texts: pa.Array, scores: _WordScores, moves: np.ndarray) -> list[tuple[float, list[dict]]]:
    """Score and spans of each text of an Arrow column, a bounded amount of text at a time."""
    found, held, size = [], [], 0
    for value in texts:
        text = value.as_py() or ""
        if size + len(text) > LETTERS_AT_ONCE:
            found += tag(held, scores, moves)
            held, size = [], 0
        if len(text) > LETTERS_AT_ONCE:
            found.append(tag_long(text, scores, moves))
        else:
            held.append(text)
            size += len(text)
    return found + tag(held, scores, moves)


def without_toxic(docs: DataFrame, model: dict) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below one half."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _WordScores(shared.value)
        for batch in batches:
            found = tag_batch(batch.column(at), scores, shared.value["moves"])
            yield batch.filter(pa.array([score < 0.5 for score, _ in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def score_documents(docs: DataFrame, model: dict) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and spans of character offsets.

    Null and empty texts score 0 and have no spans.  Repeated rows are scored
    as often as they occur; other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores = _WordScores(model)
        for batch in batches:
            found = tag_batch(batch.column(1), scores, model["moves"])
            span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.float64()), pa.array([x[1] for x in found], span)],
                names=["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, SCORED_DDL)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and toxic spans of every document, by a model of the labelled ones."""
    docs = documents(spark, sf_dir)
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
