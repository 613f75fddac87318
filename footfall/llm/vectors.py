"""Reading tables of embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vectors of the corpus: vec_id, embedding."""
    return spark.read.parquet(f"{sf_dir}/embeddings.parquet")


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose vector can be compared.

    Left out are null and empty vectors, those with a null or non-finite entry,
    and those whose length is not the commonest one (of equally common ones, the
    longest).
    """
    vectors = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = vectors.where((F.size("vector") > 0) & finite)
    commonest = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size("vector") == (commonest.length if commonest else 0))
