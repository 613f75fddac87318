"""Near duplicates: odd sketches of MinHash samples, banded candidates, exact links.

Documents are sets of five-word shingles.  Texts with equal sets are one node.
Each node draws MinHash samples; bands of them put similar nodes into common
buckets, and the parity of the samples' hashes forms a small bitmap, the odd
sketch, whose exclusive-or with another counts how many samples differ.

Every node is compared with one earlier member of its buckets, the one whose
sketch is nearest.  That joins nearly all of a large group at linear cost.
Where a bucket still holds several components, their members are compared
across components by odd sketches of the whole sets, which bound the difference
of two sets from below.  So no link between candidates is lost.  A link always rests
on the full sets of both documents.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.components import components
from footfall.llm.store import documents, stored

SHINGLE_WORDS = 5
PERCENT = 85
BAND_ROWS = 6
# The chance that a pair at the threshold shares no band.
MISSED = 3e-5
SKETCH_BITS = 512
PARITY_BITS = 1024
AT_ONCE = 1 << 13
BYTES_AT_ONCE = 1 << 18

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BLANK = re.compile(rb"[\x09-\x0D\x20]")

SIGNED_DDL = "doc_id long, n_shingles long, set_id binary, bands array<long>, sketch array<long>"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base & (2**64 - 1), _U)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(_BASE, BYTES_AT_ONCE + 2), powers(pow(_BASE, -1, 2**64), BYTES_AT_ONCE + 2)


def _long_word_hash(word: bytes) -> int:
    """The polynomial of one word in _BASE, modulo 2 ** 64, a piece at a time."""
    total = 0
    for at in range(0, len(word), BYTES_AT_ONCE):
        piece = np.frombuffer(word, np.uint8, min(BYTES_AT_ONCE, len(word) - at), at)
        total += int(((piece + _U(1)) * _UP[:len(piece)]).sum()) * pow(_BASE, at, 2**64)
    return total % 2**64


def word_hashes(text: bytes) -> np.ndarray:
    """The hash of each word in order; a long text is worked through in pieces."""
    found, start = [np.empty(0, _U)], 0
    while start < len(text):
        stop = min(start + BYTES_AT_ONCE, len(text))
        if stop < len(text):
            # Back to the last white space, so that no word is cut.
            blanks = np.flatnonzero(_SPACE[np.frombuffer(text, np.uint8, stop - start, start)])
            if len(blanks):
                stop = start + int(blanks[-1]) + 1
            else:
                end = _BLANK.search(text, stop)
                stop = end.start() if end else len(text)
                found.append(mix(np.array([_long_word_hash(text[start:stop])], _U)))
                start = stop
                continue
        data = np.frombuffer(b" " + text[start:stop] + b" ", np.uint8)
        edge = np.flatnonzero(np.diff(_SPACE[data].view(np.int8)))
        begins, ends = edge[::2] + 1, edge[1::2] + 1
        # A word's hash is its polynomial in _BASE, cut out of the running sum of the piece.
        total = np.cumsum((data + _U(1)) * _UP[:len(data)])
        found.append(mix((total[ends - 1] - total[begins - 1]) * _DOWN[begins]))
        start = stop
    return np.concatenate(found)


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as ascending 64-bit hashes.

    A-Z are lowered and words end at ASCII white space.  A text with fewer
    than five words is one shingle; one without words has none.
    """
    words = word_hashes((text or "").encode().lower())
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    out = np.full(len(words) - width + 1, width, _U)
    for at in range(0, len(out), BYTES_AT_ONCE):
        part = out[at:at + BYTES_AT_ONCE]
        for i in range(width):
            part[:] = mix(part + words[at + i:at + i + len(part)])
    out.sort()
    return out[np.insert(out[1:] != out[:-1], 0, True)]


def sample_count(percent: int = PERCENT) -> int:
    """How many samples put a pair at the threshold into a common band, but for MISSED."""
    alike = min((percent / 100) ** BAND_ROWS, 0.99)
    return BAND_ROWS * math.ceil(math.log(MISSED) / math.log1p(-alike))


@cache
def _orders(count: int) -> np.ndarray:
    """A multiplier and a salt for each of ``count`` samples."""
    return np.random.default_rng(20).integers(0, 2**63, (2, count), dtype=_U) * _U(2) + _U(1)


def samples(found: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The MinHash samples of a set: the least shingle under each of many orders."""
    multipliers = _orders(sample_count(percent))[0][:, None]
    least = np.full(len(multipliers), 2**64 - 1, _U)
    for at in range(0, len(found), AT_ONCE):
        np.minimum(least, (found[None, at:at + AT_ONCE] * multipliers).min(axis=1), out=least)
    return least


def odd_sketch(members: np.ndarray, bits: int) -> np.ndarray:
    """The parity bitmap of a set of numbers, as 64-bit numbers.

    Two such bitmaps never differ in more bits than the sets do in members.
    """
    odd = np.bincount((mix(members) % _U(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One bucket key for each band of samples."""
    return mix((mix(least) * _orders(len(least))[1]).reshape(-1, BAND_ROWS).sum(axis=1)).view(np.int64)


def most_differing_bits(percent: int = PERCENT) -> int:
    """Sketches of a linked pair differ in at most so many bits.

    Each differing sample flips at most two bits; the number of differing
    samples is taken six deviations above its mean at the threshold.
    """
    same, count = percent / 100, sample_count(percent)
    return math.ceil(2 * (count * (1 - same) + 6 * math.sqrt(count * same * (1 - same))))


def signatures(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Set size, set digest, bucket keys and odd sketch of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(text.as_py())
                if len(found):
                    least = samples(found, percent)
                    rows.append((doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                                 band_keys(least), odd_sketch(least + _orders(len(least))[1], SKETCH_BITS)))
                else:
                    rows.append((doc_id, 0, None, None, None))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type=kind) for column, kind in zip(list(zip(*rows)) or [()] * 5, kinds)],
                names=["doc_id", "n_shingles", "set_id", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, SIGNED_DDL)


def differing(x: str, y: str) -> Column:
    """In how many bits the sketches in two columns differ."""
    return F.aggregate(F.zip_with(x, y, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)


def _differing_bits(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches allow a link, with the bits that differ."""
    side = nodes.select("node", "sketch")
    both = (pairs.join(side.toDF("a", "sketch_a"), "a").join(side.toDF("b", "sketch_b"), "b"))
    return both.select("a", "b", differing("sketch_a", "sketch_b").alias("bits")).where(F.col("bits") <= most_differing_bits(percent))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = a.values.to_numpy(), b.values.to_numpy()
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    kept.append(False)
                    continue
                union = np.concatenate([x, y])
                union.sort(kind="stable")
                common = np.count_nonzero(union[1:] == union[:-1])
                kept.append(100 * common >= percent * (len(union) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    side = sets.select("node", "shingles")
    return (pairs.join(side.toDF("a", "set_a"), "a").join(side.toDF("b", "set_b"), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long"))


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full sets of the ``wanted`` nodes, from their texts, and their odd sketches."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # As signed numbers, and sorted as such.
            sets = [np.sort(shingles(text.as_py()).view(np.int64)) for text in batch.column(1)]
            parity = [odd_sketch(found.view(_U), PARITY_BITS) for found in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, pa.list_(pa.int64())) for column in (sets, parity))],
                names=["node", "shingles", "parity"])

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    # The list of nodes grows with the corpus, so it is not for broadcasting.
    return texts.join(wanted.hint("merge"), "node", "left_semi").dropDuplicates(["node"]).mapInArrow(collect, "node long, shingles array<long>, parity array<long>")


def near_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Connect documents whose shingle sets reach a Jaccard similarity of ``percent`` in 100.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id reachable
    through links), kept (doc_id = component_id).  Documents without words are
    linked with nothing.  Different texts under one doc_id may get
    different components.  A row without doc_id is kept and has no component.
    An empty table gives no rows; other columns of ``docs`` are ignored.
    """
    signed = stored(signatures(docs, percent), "signatures")
    # Equal sets first: a text that fills a third of the corpus is one node after this.
    groups = stored(signed.where("set_id is not null and doc_id is not null").groupBy("set_id")
                    .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size"))
                    .where("size > 1").drop("size"), "equal-sets")
    placed = stored(signed.join(groups, "set_id", "left")
                    .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("node"), "bands", "sketch"),
                    "nodes")
    nodes = placed.where("doc_id = node and n_shingles > 0")

    keys = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = stored(keys.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    meeting = stored(keys.join(buckets, "bucket"), "meeting")
    # The text that a group's copies were made from meets more of them than any copy does.
    known = stored(meeting.groupBy("node").agg(F.sum("members").alias("known")), "known")
    leaders = stored(meeting.join(known, "node").groupBy("bucket")
                     .agg(F.max(F.struct("known", (-F.col("node")).alias("low"), "node")).alias("best"))
                     .select("bucket", F.col("best.node").alias("leader")), "leaders")
    shared = stored(meeting.select("node", "bucket").join(leaders, "bucket"), "shared-buckets")
    sets = stored(_shingle_sets(docs, shared.select("node").distinct()), "shingle-sets")

    pairs = shared.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    nearest = (_differing_bits(pairs, nodes, percent).groupBy("a").agg(F.min(F.struct("bits", "b")).alias("best"))
               .select("a", "best.b"))
    links = stored(_linked(nearest, sets, percent), "links")
    found = components(links)

    # Buckets that hold several components: compare all but the largest with the rest.
    member = (shared.join(found, "node", "left")
              .select("bucket", "node", F.coalesce("component", "node").alias("component")))
    open_buckets = stored(member.groupBy("bucket", "component").agg(F.count("*").alias("n"))
                          .groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("largest"),
                                                 F.count("*").alias("parts"))
                          .where("parts > 1").select("bucket", F.col("largest.component").alias("largest")),
                          "open-buckets")
    open_members = member.join(open_buckets, "bucket")
    meets = open_members.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))  # at most one per band
    apart = stored(open_members.join(meets, "node")
                   .join(sets.select("node", F.size("shingles").alias("size"), "parity"), "node"), "open-members")
    side = ("node", "component", "size", "parity", "buckets")
    small = apart.where("component <> largest").select("bucket", *[F.col(c).alias(f"{c}_a") for c in side])
    other = apart.select(F.col("bucket").alias("same"), "largest", *[F.col(c).alias(f"{c}_b") for c in side])
    # Linked sets differ in at most this share of their joint size, and their
    # sketches in no more: the test is part of the join and loses no link.
    near = differing("parity_a", "parity_b") * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)
    apart_yet = F.expr("component_a <> component_b and (component_b = largest or node_a < node_b)")
    # A pair that meets in several buckets is taken in the first of them only.
    once = F.array_min(F.array_intersect("buckets_a", "buckets_b")) == F.col("bucket")
    across = (small.join(other, (F.col("bucket") == F.col("same")) & apart_yet & near & once)
              .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    more = stored(_linked(across, sets, percent), "links-across")
    if not more.isEmpty():
        found = components(links.union(more))

    label = F.coalesce("component", "node")
    return (placed.join(found, "node", "left")
            .select("doc_id", "n_shingles", label.alias("component_id"),
                    F.coalesce(F.col("doc_id") == label, F.lit(True)).alias("kept")))


def without_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each component."""
    kept = near_groups(docs, percent).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept.hint("merge"), docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document of the corpus."""
    return near_groups(documents(spark, sf_dir), 85)
