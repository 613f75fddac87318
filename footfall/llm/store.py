"""Reading the corpus and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.session import scratch_path


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus: one row per document (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    What follows starts from the written table, so a lost executor costs a
    re-read instead of the whole job, and joins against it can be split when
    one key is hot.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
