"""Joins against lookups whose size is measured before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import scratch_path

# Budget for a broadcast lookup (bytes as measured below).  Beyond it the join
# shuffles both sides and adaptive execution splits oversized partitions.
DEFAULT_BROADCAST_BUDGET = 256 * 1024 * 1024

# Bytes per row on top of the key text: hash-table slot, row header and the
# fixed-width columns of a narrow lookup.
ROW_OVERHEAD_BYTES = 64


def bytes_for(rows: int, key_chars: int) -> int:
    """Upper estimate of a broadcast hash table of ``rows`` rows and key text."""
    # Four bytes per character covers any UTF-8 text.
    return rows * ROW_OVERHEAD_BYTES + 4 * key_chars


def measured_bytes(lookup: DataFrame, key: str) -> int:
    """Upper estimate of ``lookup`` as a broadcast hash table, from one aggregate."""
    row = lookup.agg(F.count(F.lit(1)).alias("n"),
                     F.coalesce(F.sum(F.length(key)), F.lit(0)).alias("chars")).first()
    return bytes_for(int(row.n), int(row.chars))


def sized_broadcast(lookup: DataFrame, key: str,
                    budget: int | None = DEFAULT_BROADCAST_BUDGET,
                    bound: DataFrame | None = None, known_bytes: int | None = None) -> DataFrame:
    """``lookup`` hinted for broadcast when its measured size fits ``budget``.

    ``bound`` is a cheaper table with at least as many rows and key characters
    as the lookup (for example the registry lines a lookup is aggregated
    from); measuring it needs no shuffle and still proves the size.
    ``known_bytes`` is such a measurement taken already.  ``budget=None``
    skips the measurement and leaves the choice to Spark's own size estimate
    and adaptive execution.

    A lookup beyond the budget is written to the shared scratch folder and read
    back.  Adaptive execution splits a hot key only where both sides of a join
    are shuffled for that join, which an aggregate on the same key is not.
    """
    if budget is None:
        return lookup
    size = known_bytes if known_bytes is not None else measured_bytes(
        bound if bound is not None else lookup, key)
    if size <= budget:
        return F.broadcast(lookup)
    path = scratch_path(lookup.sparkSession, "lookup")
    lookup.write.parquet(path)
    return lookup.sparkSession.read.schema(lookup.schema).parquet(path)
