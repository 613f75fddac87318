"""Nearest neighbours through randomly rotated one-bit codes.

Each vector is taken relative to the nearest of a few centres, turned by a random
rotation into a longer vector, and kept as the signs of its entries plus a few
correction scalars.  From these an inner product with any query is estimated, with
a bound on the error that shrinks with the code's length.  A vector is compared in
full only where the bound leaves room for it among a query's nearest.

Queries go out in blocks of fixed size.  For each block every task reads its share
of the codes once and keeps its best few neighbours of each query, so nothing grows
with the number of pairs but the counting itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.store import stored
from footfall.llm.vectors import embeddings, usable_vectors

NEIGHBOURS = 10
CODE_BITS = 512
# How many deviations of the estimate the error bound covers.
DEVIATIONS = 2.5
# Centres are fitted on about this many vectors; any choice gives right results.
SAMPLE = 20_000
CENTRES = 32
FIT_ROUNDS = 8
# Queries sent out at once, and vectors compared with them at once.
QUERY_BLOCK = 4096
ROWS_AT_ONCE = 1024
PAIRS_AT_ONCE = 1 << 16

CODES_DDL = "vec_id long, vector array<double>, centre int, bits binary, length double, agreement double, offset double"
FOUND_DDL = "query_id long, vec_id long, score double"


def fit_centres(sample: np.ndarray, count: int = CENTRES) -> np.ndarray:
    """Centres of a bounded sample: spread starting points, then some rounds of k-means."""
    rng = np.random.default_rng(12)
    centres = [sample.mean(axis=0)]
    gap = ((sample - centres[0]) ** 2).sum(axis=1)
    while len(centres) < min(count, len(sample)) and gap.sum() > 0:
        centres.append(sample[rng.choice(len(sample), p=gap / gap.sum())])
        gap = np.minimum(gap, ((sample - centres[-1]) ** 2).sum(axis=1))
    out = np.array(centres)
    for _ in range(FIT_ROUNDS):
        of = closest(sample, out)
        for i in range(len(out)):
            if (of == i).any():
                out[i] = sample[of == i].mean(axis=0)
    return out


def closest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each vector."""
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def random_rotation(width: int, bits: int) -> np.ndarray:
    """A bits x width matrix that keeps lengths and angles."""
    return np.linalg.qr(np.random.default_rng(34).normal(size=(bits, width)))[0]


def _stack(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def encode(vectors: DataFrame, centres: np.ndarray, rotation: np.ndarray) -> DataFrame:
    """The code of every vector.

    ``bits`` are the signs of the rotated distance from ``centre``, ``length`` is
    that distance's length, ``agreement`` its cosine with the signs, and
    ``offset`` the inner product of the signs with the rotated centre.
    """
    bits = len(rotation)
    turned = centres @ rotation.T

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                x = _stack(batch.column(1))
                of = closest(x, centres)
                apart = (x - centres[of]) @ rotation.T
                length = np.linalg.norm(apart, axis=1)
                signs = np.where(apart >= 0, 1.0, -1.0) / np.sqrt(bits)
                agreement = np.divide(np.abs(apart).sum(axis=1) / np.sqrt(bits), length,
                                      out=np.ones(len(x)), where=length > 0)
                packed = np.packbits(apart >= 0, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(of, pa.int32()), pa.array([row.tobytes() for row in packed], pa.binary()),
                     pa.array(length), pa.array(agreement), pa.array((signs * turned[of]).sum(axis=1))],
                    names=["vec_id", "vector", "centre", "bits", "length", "agreement", "offset"])

    return vectors.select("vec_id", "vector").mapInArrow(code, CODES_DDL)


class Best:
    """The nearest vectors found so far for each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, count: int):
        self._ids, self._queries, self._count = ids, queries, count
        self._of = np.empty(0, np.int64)
        self._found = np.empty(0, np.int64)
        self._score = np.empty(0)
        self.limit = np.full(len(ids), np.inf)  # a nearer vector than this is still of use

    def compare(self, of: np.ndarray, at: np.ndarray, found: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the pairs (query ``of``, row ``at``) in full."""
        other = self._ids[of] != found[at]
        of, at = of[other], at[other]
        for begin in range(0, len(of), PAIRS_AT_ONCE):
            q, v = of[begin:begin + PAIRS_AT_ONCE], at[begin:begin + PAIRS_AT_ONCE]
            score = np.sqrt(((self._queries[q] - vectors[v]) ** 2).sum(axis=1))
            near = score <= self.limit[q]
            self._keep(q[near], found[v[near]], score[near])

    def _keep(self, of: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        of, found = np.concatenate([self._of, of]), np.concatenate([self._found, found])
        score = np.concatenate([self._score, score])
        order = np.lexsort((found, score, of))
        of = of[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        first = order[place < self._count]
        self.limit[of[place == self._count - 1]] = score[order[place == self._count - 1]]
        self._of, self._found, self._score = of[place < self._count], found[first], score[first]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self._ids[self._of]), pa.array(self._found), pa.array(self._score)],
                                          names=["query_id", "vec_id", "score"])


def search_block(codes: DataFrame, ids: np.ndarray, queries: np.ndarray, centres: np.ndarray,
                 rotation: np.ndarray, count: int) -> DataFrame:
    """Each task's ``count`` nearest vectors to each query of a block."""
    bits = len(rotation)
    shared = codes.sparkSession.sparkContext.broadcast((ids, queries))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        turned = (queries @ rotation.T / np.sqrt(bits)).astype(np.float32)
        gaps = np.stack([np.linalg.norm(queries - c, axis=1) for c in centres], axis=1).astype(np.float32)
        best = Best(ids, queries, count)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                _, _, centre, packed, length, agreement, offset = batch.columns
                signs = np.unpackbits(np.frombuffer(b"".join(packed.to_pylist()), np.uint8)).reshape(batch.num_rows, bits)
                length, agreement, offset = (c.to_numpy().astype(np.float32) for c in (length, agreement, offset))
                gap = gaps[:, centre.to_numpy()]
                inner = (turned @ (signs.astype(np.float32) * 2 - 1).T - offset) / agreement
                wrong = gap * (DEVIATIONS * np.sqrt(np.maximum(1 / agreement**2 - 1, 0) / (bits - 1)))
                with np.errstate(over="ignore", invalid="ignore"):
                    # A lower bound of the squared distance; the estimate has single precision.
                    both = length**2 + gap**2
                    least = both - 2 * length * (inner + wrong) - 1e-5 * both
                    # Where the bound is beyond its range it is no number, and the pair is compared.
                    of, row = np.nonzero(~(least > (best.limit**2)[:, None]))
                best.compare(of, row, batch.column(0).to_numpy(), _stack(batch.column(1)))
        yield best.rows()

    return codes.mapInArrow(scan, FOUND_DDL)


def nearest_neighbours(table: DataFrame, is_query: str, count: int = NEIGHBOURS, bits: int = CODE_BITS) -> DataFrame:
    """The ``count`` nearest vectors of every row that the condition ``is_query`` picks.

    One row per query and neighbour: query_id, rank (from 1), vec_id, score (the
    Euclidean distance).  Equally near vectors rank by vec_id.  A row is never its
    own neighbour, nor are rows that share its vec_id.  Zero vectors and those
    that :func:`usable_vectors` leaves out take no part.  With fewer candidates
    than ``count`` all are returned; an empty table gives no rows.
    """
    vectors = stored(usable_vectors(table).where(F.exists("vector", lambda c: c != 0)), "vectors")
    total = vectors.count()
    sample = vectors.sample(min(1.0, SAMPLE / max(total, 1)), seed=5).limit(2 * SAMPLE).collect() or vectors.limit(1).collect()
    if not sample:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    centres = fit_centres(np.array([row.vector for row in sample]))
    rotation = random_rotation(centres.shape[1], max(bits, -(-centres.shape[1] // 8) * 8))
    codes = stored(encode(vectors, centres, rotation), "codes")

    found = []
    for block in batched(vectors.where(is_query).toLocalIterator(), QUERY_BLOCK):
        ids, queries = np.array([row.vec_id for row in block]), np.array([row.vector for row in block])
        found.append(stored(search_block(codes, ids, queries, centres, rotation, count), "neighbours"))
    if not found:
        found = [vectors.limit(0).select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score"))]
    by_nearness = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(by_nearness))
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def neighbours_of_every_hundredth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of each one whose id is divisible by 100."""
    return nearest_neighbours(embeddings(spark, sf_dir), "vec_id % 100 = 0")
