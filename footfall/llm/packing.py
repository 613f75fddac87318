"""Packing token sequences into fixed windows, with a proof of how well it went.

Documents (token ids plus an end id) go into sequences of at most ``capacity``
tokens.  Only longer documents are cut: the odd piece comes first, the others
fill a sequence each.  All other pieces are dealt into groups of bounded size
and packed by best-fit decreasing.  Dual-feasible functions give each group a
lower bound on the sequences it needs.  A group that meets its bound is done.
The others keep the sequences they filled to the last token, exchange the rest
of their documents among themselves and pack again, in groups GROWTH times as
large.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.store import documents, stored
from footfall.llm.token_files import END_ID, TEXTS_AT_ONCE
from footfall.llm.words import ID_BYTES, library_encoder, new_encoder, share_tokenizer

CAPACITY = 2048
GROUP_PIECES = 4000
ROUNDS = 3
GROWTH = 4
# Words that a worker remembers within a task where it may not keep them for the next.
WORDS_A_TASK = 400_000

PIECES_DDL = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED_DDL = PIECES_DDL + ", bin long, offset long, filled boolean, bins long, bound long"


def piece_table(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                remember: bool = True) -> DataFrame:
    """One row per piece of every document: its place in the document, length and crc32.

    A null text counts as empty and holds the end id alone.  With ``remember``
    the workers keep the words they have encoded for later tasks; without it
    they encode more and leave the memory to other work.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(definition.value) if remember else new_encoder(definition.value, WORDS_A_TASK)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, rows = batch.slice(at, TEXTS_AT_ONCE), []
                texts = [text or "" for text in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids += END_ID
                    total = len(ids) // ID_BYTES
                    start, end, piece = 0, total % capacity or capacity, 0
                    while start < total:
                        crc = zlib.crc32(ids[start * ID_BYTES:end * ID_BYTES])
                        rows.append((doc_id, piece, start, end - start, crc))
                        start, end, piece = end, end + capacity, piece + 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, type=kind) for column, kind in zip(zip(*rows), kinds)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES_DDL)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``lengths`` need, from dual-feasible functions.

    Such a function maps lengths to shares whose sum is at most 1 in any full
    bin, so the shares of all pieces together never exceed the bins needed.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int((counts * size).sum()) // capacity)
    # Pieces over capacity - t count as a whole bin, pieces under t not at all.
    number, volume = np.cumsum(counts), np.cumsum(counts * size)
    t = np.arange(1, capacity // 2 + 1)
    whole = number[-1] - number[capacity - t]
    between = volume[capacity - t] - volume[t - 1]
    best = max(best, int((whole - (-between // capacity)).max(initial=0)))
    # Shares rounded down to k-ths, unless (k + 1) times the share is a whole number.
    for k in range(1, 12):
        scaled = (k + 1) * size
        units = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -(-int((counts * units).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The bin and the offset of each piece, and the number of bins."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some bin has exactly r tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > need:
            with_room[room - need].append(chosen)
            rooms |= 1 << (room - need)
    return bins, offsets, used


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES,
                rounds: int = ROUNDS) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` has the columns of :func:`piece_table` and should be a stored
    table, as it is read several times.  Groups first hold about
    ``group_pieces`` pieces, whatever the corpus size; ``rounds`` bounds how
    often those above their bound exchange documents.
    """

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, offsets, used = best_fit_decreasing(lengths, capacity)
        load = np.bincount(bins, weights=lengths, minlength=used)
        return group[["doc_id", "piece", "start", "length", "ids_crc32"]].assign(
            bin=group["deal"].iloc[0] * (1 << 20) + bins, offset=offsets, filled=load[bins] == capacity,
            bins=used, bound=fewest_bins(lengths, capacity))

    whole = F.col("length") == capacity
    out = pieces.where(whole).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    open_pieces = pieces.where(~whole)
    for number in range(rounds):
        groups = -(-open_pieces.count() // (group_pieces * GROWTH ** number))
        if not groups:
            break
        deal = F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32", F.lit(number)), F.lit(groups))
        placed = stored(open_pieces.withColumn("deal", deal).groupBy("deal").applyInPandas(pack, PLACED_DDL),
                        f"packed-{number}")
        last = number == rounds - 1 or groups == 1
        done = F.lit(True) if last else F.col("filled") | (F.col("bins") <= F.col("bound"))
        out = out.unionByName(placed.where(done).select(
            *pieces.columns, (F.col("bin") + F.lit(number << 56)).alias("sequence_id"), "offset"))
        if last:
            break
        open_pieces = placed.where(~done).select(*pieces.columns)
    return out


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   remember: bool = True) -> DataFrame:
    """Tokenize and pack ``docs``; one row per piece.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Repeated rows are packed as often as they occur; an empty table gives no
    rows; other columns of ``docs`` are ignored.  For ``remember`` see
    :func:`piece_table`.
    """
    return pack_pieces(stored(piece_table(docs, tokenizer, capacity, remember), "pieces"), capacity)


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packing of the whole corpus into sequences of 2048 tokens."""
    return pack_documents(documents(spark, sf_dir))
