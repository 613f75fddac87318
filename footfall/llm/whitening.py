"""Whitening of embedding vectors on distributed block matrices.

Vectors are put on a grid of whole numbers, so that counts, sums and deviations
are exact.  The distinct ones are centred and cut into blocks; the transposed
matrix times itself gives the scatter, a small matrix whose eigenvectors are
found on the driver.  One more block product projects every row.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.store import stored
from footfall.llm.vectors import embeddings, usable_vectors

COMPONENTS = 16
GRID = 64
SHIFT = 1_000_000
BLOCK_ROWS = 4096
# Blocks that one task multiplies when all rows are summed into one small matrix.
BLOCKS_A_TASK = 8
# Entries count as this many steps of the grid at most, so that sums fit.
FARTHEST = 2.0**32
# An eigenvalue under this share of the largest is rounding, not variance.
LEAST_SHARE = 1e-12


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once, with a column ``index`` that counts them from 0 without gaps."""
    written = stored(rows.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftrightunsigned("at", 33)  # the number of the task that wrote the row
    sizes = written.groupBy(part.alias("part")).count().collect()  # one row per task
    begins, total = [], 0
    for size in sorted(sizes):
        begins.append((size["part"], total))
        total += size["count"]
    starts = rows.sparkSession.createDataFrame(begins, "part int, start long")
    return (written.withColumn("part", part.cast("int")).join(F.broadcast(starts), "part")
            .withColumn("index", F.col("start") + F.col("at").bitwiseAND(F.lit(2**33 - 1))).drop("part", "start", "at"))


def block_matrix(rows: DataFrame, vector: Column, count: int, width: int) -> BlockMatrix:
    """The ``vector`` of each row at its ``index``; rows that are missing are zero."""
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(indexed, count, width).toBlockMatrix(BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself.

    The result is one block.  The sum over the rows is split among tasks,
    an argument that MLlib's Python method does not pass on.
    """
    tasks = -(-matrix.numRowBlocks // BLOCKS_A_TASK)
    left = matrix.transpose()
    product = left._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, left.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def project(matrix: BlockMatrix, onto: np.ndarray) -> DataFrame:
    """``index`` and ``projected``: each row of ``matrix`` times the small matrix ``onto``."""
    height, width = onto.shape
    sc = SparkSession.active().sparkContext
    small = BlockMatrix(sc.parallelize([((0, 0), Matrices.dense(height, width, onto.ravel(order="F")))], 1), height, width)
    rows = matrix.multiply(small).toIndexedRowMatrix()
    # The table behind ``rows.rows``, without a trip of every row through Python.
    table = callMLlibFunc("getIndexedRows", rows._java_matrix_wrapper._java_model)
    return table.select("index", vector_to_array("vector").alias("projected"))


def whiten(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project the vectors of ``table`` on their strongest components, each with variance 1.

    An entry c counts as floor(64 c) + 1,000,000, c being
    held within 2 ** 26 of zero.  Mean and covariance are those
    of the distinct vectors, so copies have no weight.  One row per vector that
    :func:`usable_vectors` keeps and component: vec_id, component (from 1, the
    strongest first), n (distinct vectors), deviation (the vector's squared
    distance from the mean, times n squared; null beyond the range of a long),
    whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of ``whitened`` is from the identity).
    Along a component without variance, ``whitened`` is null.  Repeated rows are
    projected alike; an empty table gives no rows.
    """
    on_grid = F.transform("vector", lambda c: F.floor(F.greatest(F.least(c * GRID, F.lit(FARTHEST)), F.lit(-FARTHEST))) + SHIFT)
    rows = numbered(usable_vectors(table).select("vec_id", on_grid.alias("x")), "grid-vectors")
    first = stored(rows.groupBy("x").agg(F.min("index").alias("index")), "distinct-vectors")
    sums = sorted(first.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x"), F.count("x")).collect())
    if not sums:
        return _long_form(rows.select("*", F.lit(0).alias("deviation"), F.array().cast("array<double>").alias("projected")), 0, [], 0.0)
    n, width, count = sums[0][2], len(sums), rows.count()
    total = F.lit([s[1] for s in sums])
    apart = F.zip_with("x", total, lambda x, s: x * n - s)
    centred = F.transform(apart, lambda c: c.cast("double") / n)

    covariance = scatter(block_matrix(first, centred, count, width)) / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    shares = values / max(np.trace(covariance), np.finfo(float).tiny)
    strong = values > LEAST_SHARE * max(values[0], np.finfo(float).tiny)
    used = int(strong[:components].sum())
    explained = shares[:components].clip(0).tolist()
    if not used:  # all vectors are equal
        projected = rows.select("index", F.array().cast("array<double>").alias("projected"))
        error = 0.0
    else:
        projected = stored(project(block_matrix(rows, centred, count, width), directions[:, :used] / np.sqrt(values[:used])),
                           "projected-vectors")
        of_distinct = projected.join(first.select("index"), "index", "left_semi")
        error = float(np.abs(scatter(block_matrix(of_distinct, F.col("projected"), count, used)) / n - np.eye(used)).max())
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda s, c: F.try_add(s, F.try_multiply(c, c)))
    return _long_form(rows.select("index", "vec_id", deviation.alias("deviation")).join(projected, "index"), n, explained, error)


def _long_form(rows: DataFrame, n: int, explained: list[float], error: float) -> DataFrame:
    return rows.select("vec_id", "deviation", "projected",
                       F.posexplode(F.lit(explained).cast("array<double>")).alias("at", "explained")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), F.get("projected", "at").alias("whitened"),
        "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings of the corpus on their 16 strongest components."""
    return whiten(embeddings(spark, sf_dir))
