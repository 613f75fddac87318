"""A category-day report with an approximate median and exact deviation.

One aggregation per group-day over the raw daily observations replaces the
histogram and its second shuffle: exact count and moments, plus a KLL quantile
sketch of the observed values (mergeable, so it is combined map-side and the
hub place's rows never meet in one buffer).  The silent stores are added
analytically: with ``z`` zeros in front of the ``n`` sorted observations, the
padded median at rank ``ceil(N / 2)`` is 0 when that rank falls among the
zeros, and otherwise the sketch's quantile at observation rank
``(rank − z) / n``, rounded down to a grid of step 0.0025 (quantile ranks must be
constants, so the sketch is read once at every grid point).  With ``k = 1000``
the sketch's rank error plus the grid step stay inside the 1% of ``N`` ranks
allowed, and groups smaller than ``k`` are kept exactly.  The deviation is exact
because zeros add nothing to the sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import DISPLAY_YEAR, EPOCH
from footfall.operators.categories import (
    POPULATION_INT, classify_places, group_names, place_group_lookup, registry_summary,
)
from footfall.operators.expand import attach_group, daily_observations
from footfall.operators.joins import DEFAULT_BROADCAST_BUDGET
from footfall.operators.padded import stddev_from_moments, weighted_sums
from footfall.plans.report import REPORT_COLUMNS, report_from_statistics

SKETCH_K = 1000
GRID_STEPS = 400


def approximate_statistics(daily: DataFrame, sizes: DataFrame) -> DataFrame:
    """``group_id, visit_date, median, sd`` with a sketch-based median."""
    agg = daily.groupBy("group_id", "visit_date").agg(
        F.count(F.lit(1)).alias("n"),
        *weighted_sums(F.col("visits"), F.lit(1)),
        F.kll_sketch_agg_bigint("visits", SKETCH_K).alias("sketch"))
    agg = agg.join(F.broadcast(sizes), "group_id")
    z = F.greatest(F.col("group_size") - F.col("n"), F.lit(0))
    n_values = F.col("n") + z
    rank = F.greatest(F.ceil(n_values / F.lit(2.0)), F.lit(1))
    fraction = (rank - z) / F.col("n")
    index = F.floor(fraction * F.lit(GRID_STEPS)).cast("int")
    grid = F.array(*[F.lit(i / GRID_STEPS) for i in range(GRID_STEPS + 1)])
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", grid)
    median = F.when(rank <= z, F.lit(0.0)).otherwise(F.get(quantiles, index).cast("double"))
    return agg.select(
        "group_id", "visit_date", median.alias("median"),
        stddev_from_moments(n_values, F.col("s1"), F.col("s2")).alias("sd"))


def visit_report_approx(places: DataFrame, patterns: DataFrame, epoch: dt.date = EPOCH,
                        display_year: int = DISPLAY_YEAR) -> DataFrame:
    """The integer report with an approximate median (same rows and keys)."""
    classified = classify_places(places)
    lookup = place_group_lookup(classified)
    sizes, lookup_bytes = registry_summary(classified)
    daily = daily_observations(attach_group(patterns.select(
        "place_id", "range_start", "range_end", "visits_by_day"), lookup, DEFAULT_BROADCAST_BUDGET,
        known_bytes=lookup_bytes), POPULATION_INT, epoch)
    stats = approximate_statistics(daily, sizes)
    return report_from_statistics(stats, group_names(places.sparkSession), POPULATION_INT,
                                  display_year).select(*REPORT_COLUMNS)
