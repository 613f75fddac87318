"""Sampling and capped subsets.

* :func:`keyed_sample` decides per row from a hash of identifying fields, so
  the same input always gives the same sample, whatever the partitioning and
  in any engine that has MD5.
* :func:`bernoulli_sample` is Spark's seeded row sampler without replacement;
  it is repeatable for a fixed seed and partitioning.
* :func:`limit_per_label` keeps the first ``n`` rows of each chosen label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_SPACE = 1 << 32


def hash_threshold(fraction: float) -> int:
    """Largest 32-bit prefix value (exclusive) kept for ``fraction``."""
    return int(round(fraction * HASH_SPACE))


def keyed_sample_flag(key_text: Column, fraction: float, seed: int = 42) -> Column:
    """True when the first 8 hex digits of ``md5('<seed>:' || key_text)``,
    read as an unsigned number, are below ``fraction · 2^32``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text))
    prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return prefix < F.lit(hash_threshold(fraction))


def pattern_sample_key(df: DataFrame) -> Column:
    """``place_id | range_start | feed_file`` with a NULL range_start as empty text."""
    return F.concat_ws("|", F.coalesce(F.col("place_id"), F.lit("")),
                       F.coalesce(F.col("range_start"), F.lit("")),
                       F.coalesce(F.col("feed_file"), F.lit("")))


def keyed_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42,
                 key: Column | None = None) -> DataFrame:
    """Rows whose hash-prefix of ``key`` falls under the fraction (a filter, no shuffle)."""
    key = key if key is not None else pattern_sample_key(df)
    return df.where(keyed_sample_flag(key, fraction, seed))


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (no replacement)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def limit_per_label(df: DataFrame, label_col: str, labels: list[str], n: int,
                    order: list[str]) -> DataFrame:
    """Rows of the chosen labels (exact text), at most ``n`` per label by ``order``.

    A per-label cap of a handful of rows is the feature here.  The rank filter
    over ``row_number`` is planned as a window group limit: each task keeps
    only its ``n`` best rows per label before the shuffle, so a label holding a
    large share of all rows sends at most ``n`` rows per task to the final
    ranking.
    """
    chosen = df.where(F.col(label_col).isin(labels))
    w = Window.partitionBy(label_col).orderBy(*[F.col(c).asc() for c in order])
    return (chosen.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= n).drop("_rank"))
