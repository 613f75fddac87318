"""The current place registry, maintained by upserting registry lines.

Lines are merged into a snapshot table keyed by ``place_id``: for every id the
line with the largest ``record_no`` wins, whatever its code.  Taking the
maximum is order-independent and idempotent, so batches may arrive in any
order or be applied twice; a merge that would change nothing writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.streaming import snapshots

REGISTRY_SCHEMA = T.StructType([
    T.StructField("place_id", T.StringType()), T.StructField("industry_code", T.StringType()),
    T.StructField("location_name", T.StringType()), T.StructField("parent_place_id", T.StringType()),
    T.StructField("record_no", T.LongType()),
])
COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]


def latest_lines(lines: DataFrame) -> DataFrame:
    """One row per place id: the values of its line with the largest record_no."""
    values = [c for c in COLUMNS if c != "place_id"]
    best = F.max_by(F.struct(*values), "record_no")
    return lines.groupBy("place_id").agg(best.alias("_v")).select("place_id", "_v.*")


def read_registry(spark: SparkSession, table: str) -> DataFrame:
    return snapshots.read_latest(spark, table, REGISTRY_SCHEMA)


def merge_registry(spark: SparkSession, lines: DataFrame, table: str) -> int | None:
    """Upsert ``lines`` into the registry at ``table``; the new version, or None.

    Only lines that are newer than the stored line of their id (or whose id is
    new) can change the table; when there are none, no version is written.
    """
    incoming = lines.select(*COLUMNS)
    version = snapshots.latest_version(spark, table)
    current = read_registry(spark, table)
    stored = current.select("place_id", F.col("record_no").alias("_stored"))
    newer = (incoming.join(stored, "place_id", "left")
             .where(F.col("_stored").isNull() | (F.col("record_no") > F.col("_stored"))))
    if newer.isEmpty():
        return None
    merged = latest_lines(current.unionByName(incoming))
    next_version = 0 if version is None else version + 1
    snapshots.write_version(merged, table, next_version)
    return next_version
