"""Exact duplicates found by comparing recipes of content-defined chunks.

A text is cut where its own bytes say so, which makes equal texts (and equal
passages) fall into equal chunks.  Chunks of all texts are brought together by a
short hash; those that also agree in length and full digest are one chunk and get one
identifier.  The ordered list of identifiers, the recipe, stands for the text from
then on.  Only hashes are shuffled, so long documents are read once and never moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.store import documents, stored

WINDOW = 8
LEAST_CHUNK = 1 << 10
MOST_CHUNK = 1 << 16
CUT_BITS = 12
_MIX = np.uint64(0x9E3779B97F4A7C15)

CHUNKED_DDL = "doc_id long, text_sha256 string, chunks array<struct<hash: long, length: int, digest: binary>>"


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end.

    A cut falls after each window of eight bytes whose hash ends in CUT_BITS
    zeros, if the chunk then has LEAST_CHUNK bytes, and after MOST_CHUNK bytes
    at the latest.
    """
    size = len(data)
    if size <= LEAST_CHUNK:
        return [size]
    ends, last = [], 0
    words = np.ndarray(size - WINDOW + 1, "<u8", data, strides=(1,))
    cuts = np.flatnonzero((words * _MIX) >> np.uint64(64 - CUT_BITS) == 0) + WINDOW
    for cut in [*cuts.tolist(), size]:
        while cut - last > MOST_CHUNK:
            last += MOST_CHUNK
            ends.append(last)
        if cut - last >= LEAST_CHUNK and cut < size:
            ends.append(cut)
            last = cut
    return [*ends, size] if last < size else ends


def chunks(data: bytes) -> list[dict]:
    """The chunks of ``data`` in order: a short hash, the length, and the rest of the digest."""
    start, out = 0, []
    for end in chunk_ends(data):
        digest = hashlib.sha256(data[start:end]).digest()
        out.append({"hash": int.from_bytes(digest[:8], "little", signed=True), "length": end - start, "digest": digest[8:]})
        start = end
    return out


def chunked(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, digest of its normalised text, chunks."""
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("length", pa.int32()), ("digest", pa.binary())]))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, lists = [], []
            for text in batch.column(1):
                data = (text.as_py() or "").encode().lower()  # bytes: lowers A-Z only
                digests.append(hashlib.sha256(data).hexdigest())
                lists.append(chunks(data))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.string()), pa.array(lists, kind)],
                names=["doc_id", "text_sha256", "chunks"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, CHUNKED_DDL)


def recipes(signed: DataFrame) -> DataFrame:
    """``row, recipe``: the chunk identifiers of every row of ``signed``, in order."""
    used = signed.select("row", F.posexplode("chunks").alias("at", "chunk")).select("row", "at", "chunk.*")
    same = ["hash", "length", "digest"]
    # A chunk that fills a third of the corpus is combined before the shuffle.
    known = stored(used.select(*same).distinct().withColumn("chunk_id", F.monotonically_increasing_id()), "chunks")
    ordered = F.sort_array(F.collect_list(F.struct("at", "chunk_id")))
    return (used.join(known.hint("merge"), same).groupBy("row")
            .agg(F.transform(ordered, lambda c: c["chunk_id"]).alias("recipe")))


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Columns: doc_id, keep_id (the largest doc_id of the group), group_size,
    kept, text_sha256.  A null text equals an empty one.  Exactly one row of a
    group is kept, also where a doc_id is repeated or missing.  An empty table
    gives no rows; other columns of ``docs`` are ignored.
    """
    signed = stored(chunked(docs).withColumn("row", F.monotonically_increasing_id()), "chunked")
    signed = stored(signed.drop("chunks").join(recipes(signed), "row"), "recipes")
    # Counts are combined before the shuffle, so a text that fills a third of
    # the corpus is a few rows.  Written first, so that the join can be split.
    groups = stored(
        signed.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
        .where("group_size > 1").select("recipe", "group_size", F.col("last.doc_id").alias("last_id"),
                                        F.col("last.row").alias("last_row")), "equal-texts")
    single = F.col("group_size").isNull()
    return signed.join(groups, "recipe", "left").select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("last_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("last_row"))).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without all but one of equal texts."""
    lowered = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    keys = ["text_sha256", "id_key"]
    id_key = F.coalesce("doc_id", F.lit(-2**63)).alias("id_key")
    kept = exact_groups(docs).where("kept").select("text_sha256", id_key)
    # The row stays in a column of its own, so that none of its names can clash.
    rows = docs.select(F.struct("*").alias("row"), F.sha2(lowered, 256).alias("text_sha256"), id_key)
    # The second step only matters where a row is repeated with its id.
    return rows.join(kept.hint("merge"), keys, "left_semi").dropDuplicates(keys).select("row.*")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact-duplicate group of every document of the corpus."""
    return exact_groups(documents(spark, sf_dir))
