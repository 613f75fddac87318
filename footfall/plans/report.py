"""The category-day visit report and the views derived from it.

For each store category and each day from 2019-01-01: the median number of
visits per store, counting stores that reported nothing as zeros, with a band
of one standard deviation either side, and with every year laid over the 2020
calendar so that years can be compared.

Two profiles give different answers on the same input:

* ``population_int`` (default): 7 days per weekly row from the local start
  date, population deviation, all three numbers truncated toward zero last.
* ``sample_float``: days from each row's start-to-end range, sample deviation
  (NULL band for a single value), unrounded doubles, group 6 named
  ``snack_and_retail_bakeries``.

Plan shape: one scan of each table, the registry lookup joined to the weekly
rows (broadcast when small, skew-split otherwise), a generator to daily rows,
a map-side-combined histogram shuffle and one shuffle of histogram rows per
group-day.  No Python runs in the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import DISPLAY_YEAR, EPOCH, aligned_date, true_year
from footfall.operators.categories import (
    POPULATION_INT, SAMPLE_FLOAT, category_names, classify_places, group_names,
    place_group_lookup, registry_summary,
)
from footfall.operators.expand import attach_group, daily_observations, explode_daily, with_both_spans
from footfall.operators.joins import DEFAULT_BROADCAST_BUDGET
from footfall.operators.padded import (
    median_band, padded_entries, padded_moments, padded_statistics, stddev_from_moments, truncate,
)

REPORT_COLUMNS = ("category", "year", "date", "median", "low", "high")
REPORT_HEADER = "year,date,median,low,high"


def report_from_statistics(stats: DataFrame, names: DataFrame, profile: str,
                           display_year: int = DISPLAY_YEAR) -> DataFrame:
    """Band, truncation and calendar overlay on ``group_id, visit_date, median, sd``."""
    low, high = median_band(F.col("median"), F.col("sd"))
    out = stats.join(F.broadcast(names), "group_id").select(
        "category", "group_id",
        true_year("visit_date").alias("year"),
        aligned_date("visit_date", display_year).alias("date"),
        F.col("median"), low.alias("low"), high.alias("high"))
    if profile == POPULATION_INT:
        out = out.select("category", "group_id", "year", "date",
                         truncate(F.col("median")).alias("median"),
                         truncate(F.col("low")).alias("low"),
                         truncate(F.col("high")).alias("high"))
    return out


def visit_report_with_groups(places: DataFrame, patterns: DataFrame,
                             profile: str = POPULATION_INT, epoch: dt.date = EPOCH,
                             display_year: int = DISPLAY_YEAR,
                             groups: list[int] | None = None,
                             broadcast_budget: int | None = DEFAULT_BROADCAST_BUDGET) -> DataFrame:
    """The report with its ``group_id`` column kept.

    The place lookup is broadcast to the weekly rows when its measured size
    fits ``broadcast_budget``; beyond it the weekly rows are shuffled on
    ``place_id`` with skew splitting.

    ``groups`` restricts the work to some store groups.  The restriction is
    applied to the place lookup, after each place has taken the group of its
    latest matching line, so only those groups' weekly rows are joined,
    expanded and shuffled, and their results equal those of the full report.
    """
    spark = places.sparkSession
    classified = classify_places(places)
    lookup = place_group_lookup(classified)
    sizes, lookup_bytes = registry_summary(classified)
    if groups is not None:
        lookup = lookup.where(F.col("group_id").isin(groups))
        sizes = sizes.where(F.col("group_id").isin(groups))
    daily = daily_observations(attach_group(patterns.select(
        "place_id", "range_start", "range_end", "visits_by_day"), lookup, broadcast_budget,
        known_bytes=lookup_bytes), profile, epoch)
    stats = padded_statistics(daily, sizes, sample=(profile == SAMPLE_FLOAT))
    return report_from_statistics(stats, group_names(spark, profile), profile, display_year)


def visit_report(places: DataFrame, patterns: DataFrame, profile: str = POPULATION_INT,
                 epoch: dt.date = EPOCH, display_year: int = DISPLAY_YEAR) -> DataFrame:
    """``category, year, date, median, low, high``, one row per category and day."""
    return visit_report_with_groups(places, patterns, profile, epoch, display_year) \
        .select(*REPORT_COLUMNS)


def category_group_ids(category: str, profile: str = POPULATION_INT) -> list[int]:
    """Group ids named ``category`` (none for an unknown name)."""
    return [gid for gid, name in category_names(profile) if name == category]


def select_category(report: DataFrame, category: str) -> DataFrame:
    """Rows of one category, without the category column; unknown names give none."""
    return report.where(F.col("category") == F.lit(category)).drop("category", "group_id")


def sorted_positions(report_with_groups: DataFrame) -> DataFrame:
    """``category, year, date, position``: 1, 2, … by year, date, then group.

    The report has at most one row per category and calendar day, so the
    single global ordering window sees a bounded number of rows whatever the
    size of the weekly data.
    """
    w = Window.orderBy("year", "date", "group_id")
    return report_with_groups.select(
        "category", "year", "date", F.row_number().over(w).cast("bigint").alias("position"))


def year_overlay(report: DataFrame, years: tuple[int, ...] = (2019, 2020, 2021)) -> DataFrame:
    """``category, date, median_<year>…``: the medians of each year side by side."""
    return (report.groupBy("category", "date")
            .pivot("year", list(years))
            .agg(F.first("median"))
            .select("category", "date",
                    *[F.col(str(y)).alias(f"median_{y}") for y in years]))


def profile_comparison(places: DataFrame, patterns: DataFrame, epoch: dt.date = EPOCH,
                       display_year: int = DISPLAY_YEAR) -> DataFrame:
    """Both profiles side by side per ``group_id, year, date``.

    Weekly rows are joined, parsed and expanded once.  The histogram counts
    each value for either profile, and the statistics treat the profile as one
    more key.  A day that only one profile covers has NULLs for the other.
    """
    classified = classify_places(places)
    sizes, lookup_bytes = registry_summary(classified)
    grouped = attach_group(patterns.select("place_id", "range_start", "range_end", "visits_by_day"),
                           place_group_lookup(classified), DEFAULT_BROADCAST_BUDGET, known_bytes=lookup_bytes)
    daily = explode_daily(with_both_spans(grouped), epoch, keep=("group_id", "population_end", "sample_end"))
    counts = daily.groupBy("group_id", "visit_date", "visits").agg(
        F.count_if(F.col("visit_date") < F.col("population_end")).alias(POPULATION_INT),
        F.count_if(F.col("visit_date") < F.col("sample_end")).alias(SAMPLE_FLOAT))
    by_profile = F.create_map(F.lit(POPULATION_INT), POPULATION_INT, F.lit(SAMPLE_FLOAT), SAMPLE_FLOAT)
    hist = counts.select("group_id", "visit_date", "visits",
                         F.explode(by_profile).alias("profile", "freq")).where("freq > 0")
    keys = ("profile", "group_id", "visit_date")
    moments = padded_moments(padded_entries(hist, sizes, keys), keys)
    deviation = [stddev_from_moments(F.col("n_values"), F.col("s1"), F.col("s2"), sample) for sample in (False, True)]
    stats = moments.select(*keys, "median", F.when(F.col("profile") == POPULATION_INT, deviation[0])
                           .otherwise(deviation[1]).alias("sd"))
    low, high = median_band(F.col("median"), F.col("sd"))
    stats = stats.select(*keys, "median", low.alias("low"), high.alias("high"))

    def of(profile: str, name: str) -> Column:
        return F.max(F.when(F.col("profile") == profile, F.col(name)))

    names = ("median", "low", "high")
    both = stats.groupBy("group_id", "visit_date").agg(
        *[truncate(of(POPULATION_INT, name)).alias(f"pop_{name}") for name in names],
        *[of(SAMPLE_FLOAT, name).alias(f"samp_{name}") for name in names])
    return both.select("group_id", true_year("visit_date").alias("year"),
                       aligned_date("visit_date", display_year).alias("date"),
                       *[f"{side}_{name}" for side in ("pop", "samp") for name in names])


def report_csv_lines(spark: SparkSession, report_with_groups: DataFrame,
                     profile: str = POPULATION_INT) -> DataFrame:
    """``category, position, line``: each category's output text, header at 0.

    Every category gets its header even without rows.  Positions follow year
    and date within the category; each category holds at most one row per day.
    """
    from footfall.functions.text import format_csv_line

    w = Window.partitionBy("category").orderBy("year", "date")
    body = report_with_groups.select(
        "category",
        F.row_number().over(w).cast("int").alias("position"),
        format_csv_line("year", F.date_format("date", "yyyy-MM-dd"), "median", "low", "high")
        .alias("line"))
    headers = spark.createDataFrame(
        [(name, 0, REPORT_HEADER) for _, name in category_names(profile)],
        "category string, position int, line string")
    return headers.unionByName(body)
