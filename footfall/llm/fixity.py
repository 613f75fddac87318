"""Fixity audit of web archives by Merkle trees over offset ranges.

A replica is a table of records: the archive file, the offset and length in it,
and the bytes.  Each record is hashed, and records that begin in the same range
of offsets are hashed together, in order; FAN_OUT ranges make one range of the
level above, up to one root per file.  Two replicas are compared at the roots,
and only below ranges that differ does the audit go on, down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.store import stored

RANGE_BYTES = 1 << 16
FAN_OUT = 16


def record_digests(records: DataFrame) -> DataFrame:
    """The leaves: file, offset, length and SHA-256 of each record.

    Null bytes count as none.  Copies of a record at one offset are one leaf;
    different records at one offset are hashed together.
    """
    body = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    leaf = records.select(F.coalesce("file", F.lit("")).alias("file"), F.coalesce("offset", F.lit(-1)).cast("long").alias("offset"),
                          F.length(body).cast("long").alias("length"), F.sha2(body, 256).alias("digest"))
    return leaf.groupBy("file", "offset").agg(
        F.max("length").alias("length"), F.array_join(F.sort_array(F.collect_set("digest")), "").alias("digest"))


def level_above(nodes: DataFrame, width: int) -> DataFrame:
    """Hash the nodes of each ``width`` neighbouring positions into one node.

    A node takes in the place and the hash of each child, in order.
    """
    child = F.struct("position", "digest")
    joined = F.transform(F.sort_array(F.collect_list(child)), lambda c: F.concat_ws(":", c["position"], c["digest"]))
    return (nodes.groupBy("file", F.floor(F.col("position") / width).cast("long").alias("above"))
            .agg(F.sha2(F.array_join(joined, ","), 256).alias("digest")).withColumnRenamed("above", "position"))


def merkle_levels(leaves: DataFrame, top: int) -> list[DataFrame]:
    """The levels above the leaves, ranges of RANGE_BYTES first, roots last."""
    levels = [stored(level_above(leaves.select("file", F.col("offset").alias("position"), "digest"), RANGE_BYTES), "tree")]
    for _ in range(top):
        levels.append(stored(level_above(levels[-1], FAN_OUT), "tree"))
    return levels


def _height(*replicas: DataFrame) -> int:
    """Levels needed until one range covers the longest file."""
    last = max(r.agg(F.coalesce(F.max("offset"), F.lit(0)).alias("last")).first().last for r in replicas)
    ranges, height = last // RANGE_BYTES + 1, 0
    while ranges > 1:
        ranges, height = -(-ranges // FAN_OUT), height + 1
    return height


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Positions that only one side has or whose hashes differ."""
    return (ours.join(theirs.withColumnRenamed("digest", "other"), ["file", "position"], "full_outer")
            .where(~F.col("digest").eqNullSafe(F.col("other"))).select("file", "position"))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate every record in which two replicas differ.

    Both tables have the columns file, offset and record (bytes).  Returns
    file, offset, length, expected and found (SHA-256), and problem: "missing"
    from the replica, "unexpected" in it, or "changed".  Equal replicas, empty
    ones included, give no rows; other columns are ignored.
    """
    leaves = [stored(record_digests(records), "record-digests") for records in (original, replica)]
    height = _height(*leaves)
    ours, theirs = (merkle_levels(x, height) for x in leaves)
    differing = None
    for a, b in zip(reversed(ours), reversed(theirs)):
        if differing is not None:  # only children of ranges that differ
            above = F.floor(F.col("position") / FAN_OUT).cast("long")
            a, b = (side.withColumn("above", above).join(differing.withColumnRenamed("position", "above"), ["file", "above"],
                                                         "left_semi").drop("above") for side in (a, b))
        differing = stored(_differing(a, b), "differing")
    a, b = (side.withColumn("position", F.floor(F.col("offset") / RANGE_BYTES).cast("long"))
            .join(differing, ["file", "position"], "left_semi").drop("position") for side in leaves)
    both = a.withColumnRenamed("digest", "expected").join(
        b.toDF("file", "offset", "found_length", "found"), ["file", "offset"], "full_outer")
    problem = (F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "unexpected").otherwise("changed"))
    return (both.where(~F.col("expected").eqNullSafe(F.col("found")))
            .select("file", "offset", F.coalesce("length", "found_length").alias("length"), "expected", "found",
                    problem.alias("problem")))
