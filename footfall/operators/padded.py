"""Exact statistics of daily visits padded with zeros for silent stores.

For a group-day with ``n`` observations and group size ``P`` the padded values
are the observations plus ``max(P − n, 0)`` zeros.  Materializing those zeros
would make a stores × days grid; instead the observations are reduced to a
histogram ``(visits, freq)`` and the zeros enter as one weighted row:

1. ``count`` per ``(group_id, visit_date, visits)``, combined map-side, so the
   hub place's many rows shrink before the shuffle.
2. A window over ``(group_id, visit_date)`` gives ``n``; the group sizes (at
   most one row per group, so safe to broadcast) give the padding.
3. One aggregate on the same partitioning takes the weighted median
   (``percentile`` with a frequency) and exact moments.

Memory per group-day follows the number of distinct visit counts, not the
number of stores.  Sums are exact ``DECIMAL(38,0)``; only the final variance
is formed in floating point, so a deviation that is an exact integer stays
exact and truncation does not turn 3 into 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("group_id", "visit_date")
DEC = "decimal(38,0)"
SPLIT = 10**9


def observed_histogram(daily: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``keys, visits, freq``: how often each value was observed per group-day."""
    return daily.groupBy(*keys, "visits").agg(F.count(F.lit(1)).alias("freq"))


def day_sizes(daily: DataFrame, sizes: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``keys, n, group_size`` for every group-day with observations."""
    n = daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return n.join(F.broadcast(sizes), "group_id").select(*keys, "n", "group_size")


def padded_entries(hist: DataFrame, sizes: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Histogram rows plus one ``(0, max(P − n, 0))`` row per group-day.

    Output ``keys, n, group_size, visits, freq``; the zero row is omitted when
    no padding is needed, and it may repeat an observed value 0, so sum
    ``freq`` per value when a merged histogram is wanted.
    """
    w = Window.partitionBy(*keys)
    h = (hist.withColumn("n", F.sum("freq").over(w))
         .withColumn("lead", F.col("visits") == F.min("visits").over(w))
         .join(F.broadcast(sizes.select("group_id", "group_size")), "group_id"))
    pad = F.greatest(F.col("group_size") - F.col("n"), F.lit(0)).cast("bigint")
    own = F.struct(F.col("visits").cast("bigint").alias("visits"), F.col("freq").cast("bigint").alias("freq"))
    zero = F.struct(F.lit(0).cast("bigint").alias("visits"), pad.alias("freq"))
    entries = F.when(F.col("lead") & (pad > 0), F.array(own, zero)).otherwise(F.array(own))
    return h.select(*keys, "n", "group_size", F.inline(entries))


def padded_histogram(hist: DataFrame, sizes: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``keys, visits, freq`` of the padded values, one row per distinct value."""
    return (padded_entries(hist, sizes, keys)
            .groupBy(*keys, "visits").agg(F.sum("freq").alias("freq")))


def padded_moments(entries: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``keys, n_values, median, s1, s2`` of the padded values.

    ``median`` is the exact middle value or mean of the two middle values.
    """
    return entries.groupBy(*keys).agg(
        F.sum("freq").alias("n_values"),
        F.percentile(F.col("visits"), F.lit(0.5), F.col("freq")).alias("median"),
        *weighted_sums(F.col("visits"), F.col("freq")))


def weighted_sums(value: Column, freq: Column) -> tuple[Column, Column]:
    """Aggregates ``s1`` and ``s2``: exact sums of the values and of their squares.

    Each value is split into billions and rest, and the parts are summed
    apart, so that no sum overflows for any BIGINT.
    """
    f, low = freq.cast(DEC), (value % F.lit(SPLIT)).cast(DEC)
    high = ((value - value % F.lit(SPLIT)) / F.lit(SPLIT)).cast(DEC)
    s1 = F.struct(F.sum(f * high).alias("high"), F.sum(f * low).alias("low"))
    s2 = F.struct(F.sum(f * high * high).alias("high_high"), F.sum(f * high * low).alias("high_low"),
                  F.sum(f * low * low).alias("low_low"))
    return s1.alias("s1"), s2.alias("s2")


def stddev_from_moments(n: Column, s1: Column, s2: Column, sample: bool = False) -> Column:
    """Population (÷N) or sample (÷(N−1), NULL when N = 1) deviation.

    ``N·Σx² − (Σx)²`` is formed exactly in DECIMAL for each pair of parts (see
    :func:`weighted_sums`) and, up to 38 digits, for their sum.
    """
    nd = n.cast(DEC)
    high_high, high_low, low_low = (nd * s2[both] - s1[a] * s1[b] for both, a, b in (
        ("high_high", "high", "high"), ("high_low", "high", "low"), ("low_low", "low", "low")))
    # The parts may nearly cancel, so they are added as whole numbers wherever those have room.
    exact = F.try_add(F.try_add(F.try_multiply(high_high, F.lit(SPLIT**2).cast(DEC)),
                                F.try_multiply(high_low, F.lit(2 * SPLIT).cast(DEC))), low_low)
    rounded = (high_high.cast("double") * F.lit(float(SPLIT) ** 2) + high_low.cast("double") * F.lit(2.0 * SPLIT)
               + low_low.cast("double"))
    numerator = F.coalesce(exact.cast("double"), rounded)
    denominator = (nd * (nd - 1) if sample else nd * nd).cast("double")
    return F.sqrt(F.try_divide(F.greatest(numerator, F.lit(0.0)), denominator))


def median_band(median: Column, sd: Column) -> tuple[Column, Column]:
    """``low = max(median − sd, 0)`` and ``high = median + sd``; NULL with a NULL sd."""
    low = F.when(sd.isNotNull(), F.greatest(median - sd, F.lit(0.0)))
    high = median + sd
    return low, high


def truncate(c: Column) -> Column:
    """Truncate toward zero, as the last step of the integer report."""
    return c.cast("bigint")


def padded_statistics(daily: DataFrame, sizes: DataFrame, sample: bool = False,
                      keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``keys, n_values, median, sd`` of every group-day with observations."""
    moments = padded_moments(padded_entries(observed_histogram(daily, keys), sizes, keys), keys)
    sd = stddev_from_moments(F.col("n_values"), F.col("s1"), F.col("s2"), sample)
    return moments.select(*keys, "n_values", "median", sd.alias("sd"))
