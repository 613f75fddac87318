"""Token ids on disk as bit-plane shuffled, compressed blocks.

The corpus is written in ascending document order as one stream of 32-bit ids,
cut into shards (one per task) and each shard into blocks of a fixed number of
ids.  A block is transposed into byte or bit planes: plane k holds the k-th
byte (or bit) of every id, so the nearly constant high planes shrink to
nothing.  Every plane is compressed with zstandard on its own.  Blocks are rows
of a Parquet table whose other columns are the index: shard, block number,
number of ids, and the documents that begin in the block with their lengths.
Spark commits the files, so they can lie on any storage it writes.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.store import documents
from footfall.llm.words import ID_BYTES, library_encoder, share_tokenizer
from footfall.session import scratch_path

BLOCK_IDS = 1 << 16
END_ID = b"\0\0\0\0"
TEXTS_AT_ONCE = 1024

BLOCKS = pa.schema([
    ("shard", pa.int32()), ("block", pa.int64()), ("n_ids", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
    ("planes", pa.list_(pa.binary()))])
BLOCKS_DDL = ("shard int, block long, n_ids int, doc_ids array<long>, doc_lengths array<long>,"
              " planes array<binary>")
FOUND_DDL = "shard int, doc_id long, local_start long, n_tokens long, ids_crc32 long"


def to_planes(ids: bytes, bits: bool) -> list[bytes]:
    """The compressed planes of a block, lowest byte (or bit) first."""
    planes = np.frombuffer(ids, dtype=np.uint8).reshape(-1, ID_BYTES).T
    if bits:
        spread = np.unpackbits(planes[:, :, None], axis=2, bitorder="little")
        planes = np.packbits(spread.transpose(0, 2, 1).reshape(8 * ID_BYTES, -1), axis=1)
    press = zstandard.ZstdCompressor(level=1)
    return [press.compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def from_planes(planes: list[bytes], n_ids: int) -> bytes:
    """The ids of a block, as little-endian bytes."""
    press = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(press.decompress(plane), dtype=np.uint8) for plane in planes])
    if len(planes) != ID_BYTES:
        spread = np.unpackbits(rows, axis=1, count=n_ids).reshape(ID_BYTES, 8, n_ids)
        rows = np.packbits(spread, axis=1, bitorder="little")[:, 0]
    return np.ascontiguousarray(rows.T).tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None,
                      bits: bool = False, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text of ``docs`` and write the blocks to ``path``.

    A null text counts as empty and holds the end id alone.  Documents are in
    ascending doc_id order, those without one first; repeated ids are written
    as often as they occur.  An empty table gives an empty folder of blocks.
    Other columns of ``docs`` are ignored.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(definition.value)
        shard, number, size = TaskContext.get().partitionId(), 0, block_ids * ID_BYTES
        held = bytearray()  # ids not yet in a block
        begun: list[tuple] = []  # (where in held, doc_id, length) of documents not yet listed

        def emit() -> pa.RecordBatch:
            here = [x for x in begun if x[0] < block_ids]
            ids = bytes(held[:size])
            row = {"shard": shard, "block": number, "n_ids": len(ids) // ID_BYTES,
                   "doc_ids": [x[1] for x in here], "doc_lengths": [x[2] for x in here],
                   "planes": to_planes(ids, bits)}
            begun[:] = [(at - block_ids, *x) for at, *x in begun[len(here):]]
            del held[:size]
            return pa.RecordBatch.from_pylist([row], schema=BLOCKS)

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [text or "" for text in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    begun.append((len(held) // ID_BYTES, doc_id, len(ids) // ID_BYTES + 1))
                    held += ids + END_ID
                    while len(held) >= size:
                        yield emit()
                        number += 1
        if held:
            yield emit()

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCKS_DDL).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``, from the ids they hold.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the
    end id), ids_crc32 (of its ids as little-endian 32-bit numbers).
    """
    blocks = spark.read.schema(BLOCKS_DDL).parquet(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            rows = []
            for block in batch.to_pylist():
                if block["shard"] != shard:
                    shard, start, queue, left, crc = block["shard"], 0, deque(), 0, 0
                queue.extend(zip(block["doc_ids"], block["doc_lengths"]))
                ids, at = memoryview(from_planes(block["planes"], block["n_ids"])), 0
                while at < len(ids):
                    if not left:
                        (doc_id, length), crc = queue.popleft(), 0
                        left = length * ID_BYTES
                    taken = min(left, len(ids) - at)
                    crc = zlib.crc32(ids[at:at + taken], crc)
                    at, left = at + taken, left - taken
                    if not left:
                        rows.append((shard, doc_id, start, length, crc))
                        start += length
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type=kind) for column, kind in
                 zip(columns, (pa.int32(), *[pa.int64()] * 4))],
                names=["shard", "doc_id", "local_start", "n_tokens", "ids_crc32"])

    found = (blocks.repartition("shard").sortWithinPartitions("shard", "block")
             .mapInArrow(read, FOUND_DDL))
    # One row per shard, so the ordered window below is as small as the list of files.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
               .select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")))
    return found.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("before") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole corpus as token files and list its documents as read back."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, sf_dir), path)
    return read_token_files(spark, path)
