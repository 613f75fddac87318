"""Spark session defaults and the shared scratch location.

Jobs that need to cut lineage or stage intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``.  A session built here for local use
gets a fresh folder of its own when that setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SCRATCH_CONF = "footfall.scratch.dir"

# Settings every job relies on: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting for the hub place's rows.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "footfall", extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the library's defaults.

    On a cluster, pass ``master=None`` so that spark-submit decides, and size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing a local one only if unset.

    The cluster's ``spark.checkpoint.dir`` wins; then a folder set earlier
    with ``setCheckpointDir``; a fresh local folder is made only when neither
    exists and the session runs in one process.  On a cluster every executor
    would write to its own disk, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    chosen = spark.conf.get(SCRATCH_CONF, None)
    if not chosen and not sc.getCheckpointDir() and not sc.master.split("[")[0] == "local":
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    if not chosen:
        chosen = sc.getCheckpointDir() or tempfile.mkdtemp(prefix="footfall-ckpt-")
        spark.conf.set(SCRATCH_CONF, chosen)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(chosen)
    return chosen


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    What follows starts from the written table, so a lost executor costs a
    re-read, and a step of a loop does not repeat the steps before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
