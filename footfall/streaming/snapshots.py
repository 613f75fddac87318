"""Versioned snapshots for small tables that are replaced key by key.

Plain parquet folders cannot be updated in place, and no table format with
MERGE ships with Spark itself.  A snapshot table is therefore a folder of
versions, ``<table>/v=<number>/``, each a complete parquet copy written with a
normal Spark job.  A version counts only once its ``_SUCCESS`` marker exists,
so a reader never sees a half-written version, and writing the same version
again (a replayed micro-batch) replaces it.  This suits tables that stay small
whatever the input size: the category-day report and the place registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers whose write completed, ascending."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[len(VERSION_PREFIX):]))
    return sorted(versions)


def latest_version(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    versions = [v for v in committed_versions(spark, table) if below is None or v < below]
    return versions[-1] if versions else None


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{VERSION_PREFIX}{version:012d}"


def read_version(spark: SparkSession, table: str, version: int, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(version_path(table, version))


def read_latest(spark: SparkSession, table: str, schema, below: int | None = None) -> DataFrame:
    """The newest committed version (before ``below``), or an empty table."""
    version = latest_version(spark, table, below)
    if version is None:
        return spark.createDataFrame([], schema)
    return read_version(spark, table, version, schema)


def write_version(df: DataFrame, table: str, version: int) -> str:
    """Write ``df`` as ``version``; rewriting a version replaces it."""
    path = version_path(table, version)
    df.write.mode("overwrite").parquet(path)
    return path


def latest_partitions(spark: SparkSession, table: str, key: str, version_key: str,
                      below: int | None = None) -> dict[str, str]:
    """For each ``key=<value>`` folder, the path of its newest ``version_key=<n>``
    sub-folder (below ``below``), by listing the table's folders."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return {}
    newest: dict[str, tuple[int, str]] = {}
    for outer in fs.listStatus(root):
        name = outer.getPath().getName()
        if not (outer.isDirectory() and name.startswith(f"{key}=")):
            continue
        value = name[len(key) + 1:]
        for inner in fs.listStatus(outer.getPath()):
            inner_name = inner.getPath().getName()
            if not (inner.isDirectory() and inner_name.startswith(f"{version_key}=")):
                continue
            version = int(inner_name[len(version_key) + 1:])
            if below is not None and version >= below:
                continue
            if value not in newest or version > newest[value][0]:
                newest[value] = (version, inner.getPath().toString())
    return {value: path for value, (_, path) in newest.items()}
