"""Named jobs over a folder of parquet tables.

Each job takes a session and a folder holding ``places.parquet``,
``weekly_patterns.parquet`` and the other tables, and returns a lazy
DataFrame.  The jobs are the library's public catalogue: the visit report in
both profiles, its building blocks as inspectable tables, the views derived
from it, data-quality audits and samples.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.functions import dates as D
from footfall.functions.parse import add_visit_array, epoch_seconds, local_start_date, parse_instant
from footfall.operators import audit, sampling
from footfall.operators.categories import (
    POPULATION_INT, SAMPLE_FLOAT, classify_places, filter_places_by_code, group_members,
    group_names, group_sizes, place_group_lookup,
)
from footfall.operators.expand import attach_group, daily_observations, known_place_patterns
from footfall.operators.joins import DEFAULT_BROADCAST_BUDGET
from footfall.operators.padded import (
    day_sizes, median_band, observed_histogram, padded_entries, padded_histogram, padded_moments,
    stddev_from_moments, truncate,
)
from footfall.plans import approx, history, opening_hours, report, stores, surroundings, trends
from footfall.sources.tables import (
    read_image_boxes, read_places, read_weekly_patterns, table_path,
)

LOG = logging.getLogger(__name__)

# Labels of the image subset chosen for a labelled download, and the cap.
IMAGE_LABELS = ["Storefront", "Bench", "Bicycle", "Mailbox", "Food truck"]
IMAGE_LABEL_CAP = 30

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
FORECAST_FROM = dt.date(2020, 12, 7)
ONE_CATEGORY = "full_service_restaurants"


def _places(spark: SparkSession, folder: str) -> DataFrame:
    return read_places(spark, table_path(folder, "places"))


def _patterns(spark: SparkSession, folder: str) -> DataFrame:
    return read_weekly_patterns(spark, table_path(folder, "weekly_patterns"))


def _lookup(spark: SparkSession, folder: str) -> DataFrame:
    return place_group_lookup(classify_places(_places(spark, folder)))


def _lookup_bound(spark: SparkSession, folder: str) -> DataFrame:
    """The matching registry lines: at least as large as the lookup, measured without a shuffle."""
    return classify_places(_places(spark, folder))


def _sizes(spark: SparkSession, folder: str) -> DataFrame:
    return group_sizes(classify_places(_places(spark, folder)))


def _daily(spark: SparkSession, folder: str, profile: str = POPULATION_INT,
           epoch=D.EPOCH) -> DataFrame:
    grouped = attach_group(_patterns(spark, folder).select(
        "place_id", "range_start", "range_end", "visits_by_day"), _lookup(spark, folder),
        DEFAULT_BROADCAST_BUDGET, _lookup_bound(spark, folder))
    return daily_observations(grouped, profile, epoch)


# Registry ------------------------------------------------------------------

def places_code_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Registry lines with one of the 17 food and grocery codes (exact text)."""
    return filter_places_by_code(_places(spark, folder)).select("place_id", "industry_code", "record_no")


def places_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Each matching registry line with its store group."""
    return classify_places(_places(spark, folder))


def place_group_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """One store group per place id, the latest matching line winning."""
    return _lookup(spark, folder)


def group_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores per group (the padding population), with the category name, by group."""
    return (_sizes(spark, folder).join(F.broadcast(group_names(spark)), "group_id")
            .select("group_id", "category", "group_size").orderBy("group_id"))


def group_members_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted place ids of each group, repeats kept, with their count."""
    return group_members(classify_places(_places(spark, folder)))


def place_registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Place ids on several registry lines and whether their code changed."""
    return audit.registry_conflicts(_places(spark, folder))


# Weekly rows -----------------------------------------------------------------

def patterns_known_places(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rows of places that have a store group."""
    return known_place_patterns(_patterns(spark, folder), _lookup(spark, folder), DEFAULT_BROADCAST_BUDGET,
                                _lookup_bound(spark, folder)) \
        .select("place_id", "range_start", "visits_by_day", "feed_file", "delivered_at")


def patterns_with_group(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rows of grouped places with their one group."""
    return attach_group(_patterns(spark, folder), _lookup(spark, folder), DEFAULT_BROADCAST_BUDGET,
                        _lookup_bound(spark, folder)) \
        .select("place_id", "range_start", "feed_file", "delivered_at", "group_id")


def unmatched_pattern_places(spark: SparkSession, folder: str) -> DataFrame:
    """Place ids of weekly rows that no registry line lists."""
    return audit.unmatched_places(_patterns(spark, folder), _places(spark, folder))


def pattern_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rows failing validation, with the first failing check."""
    return audit.quarantine(_patterns(spark, folder))


def duplicate_pattern_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rows delivered more than once verbatim."""
    return audit.duplicate_rows(_patterns(spark, folder))


def pattern_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Place-panel-weeks delivered again in later files, and whether counts changed."""
    return audit.restatements(_patterns(spark, folder))


def feed_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file: invalid rows, rows of unknown places, usable rows."""
    places = _places(spark, folder)
    return audit.feed_file_quality(_patterns(spark, folder), places,
                                   place_group_lookup(classify_places(places)))


# Parsing and dates --------------------------------------------------------------

def visit_array_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct daily visit list text, parsed or rejected."""
    texts = _patterns(spark, folder).select("visits_by_day").where(F.col("visits_by_day").isNotNull()).distinct()
    return add_visit_array(texts).select("visits_by_day", "visits", F.size("visits").alias("n")) \
        .withColumn("n", F.when(F.col("visits").isNotNull(), F.col("n")))


def range_start_local_date(spark: SparkSession, folder: str) -> DataFrame:
    """Local calendar date of each distinct week start text."""
    starts = _patterns(spark, folder).select("range_start").where(F.col("range_start").isNotNull()).distinct()
    return starts.select("range_start", local_start_date("range_start").alias("local_date"))


def range_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct start or end text as epoch seconds, NULL when invalid."""
    p = _patterns(spark, folder)
    texts = (p.select(F.col("range_start").alias("text"))
             .union(p.select(F.col("range_end").alias("text")))
             .where(F.col("text").isNotNull()).distinct())
    return texts.select("text", epoch_seconds(parse_instant("text")).cast("bigint").alias("epoch_seconds"))


def week_fixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Seven days from each distinct valid local start date."""
    starts = (_patterns(spark, folder).select("range_start").distinct()
              .withColumn("d", local_start_date("range_start")).where(F.col("d").isNotNull()))
    return starts.select("range_start", D.fixed_week_dates("d").alias("dates"))


def week_inclusive_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Days each distinct valid start-end range covers, both ends included."""
    pairs = (_patterns(spark, folder).select("range_start", "range_end").distinct()
             .withColumn("d", local_start_date("range_start"))
             .withColumn("s", parse_instant("range_start"))
             .withColumn("e", parse_instant("range_end"))
             .where(F.col("d").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull()))
    out = pairs.select("range_start", "range_end", D.inclusive_week_dates("d", "s", "e").alias("dates"))
    return out.withColumn("n_dates", F.size("dates"))


def day_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Signed day offsets from 2019-01-01 of every observation day, and back."""
    days = _daily(spark, folder, epoch=None).select("visit_date").distinct()
    return days.select("visit_date", D.day_offset("visit_date").alias("day_offset")) \
        .withColumn("restored", D.offset_to_date_text("day_offset"))


def calendar_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation day's true year and its image on the 2020 calendar."""
    days = _daily(spark, folder).select("visit_date").distinct()
    return days.select("visit_date", D.true_year("visit_date").alias("year"),
                       D.aligned_date("visit_date").alias("aligned"))


# Daily observations and statistics ---------------------------------------------------

def daily_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Daily observations of grouped places from 2019-01-01 (7-day rule)."""
    return _daily(spark, folder)


def daily_visits_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily observations before the 2019-01-01 cut."""
    return _daily(spark, folder, epoch=None)


def daily_visits_range_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Daily observations whose days come from each row's range."""
    return _daily(spark, folder, SAMPLE_FLOAT)


def group_day_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Observations per group-day with the group's store count."""
    return day_sizes(_daily(spark, folder), _sizes(spark, folder))


def group_day_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted observed values of each group-day.

    The list is rebuilt from the sorted histogram, so the aggregation buffer
    holds one entry per distinct value however many stores report.
    """
    hist = observed_histogram(_daily(spark, folder))
    grouped = hist.groupBy("group_id", "visit_date").agg(
        F.sort_array(F.collect_list(F.struct("visits", "freq"))).alias("h"),
        F.sum("freq").alias("n"))
    values = F.flatten(F.transform("h", lambda e: F.array_repeat(e["visits"], e["freq"].cast("int"))))
    return grouped.select("group_id", "visit_date", values.alias("visits"), "n")


def group_day_padded_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Visit values and their counts per group-day, silent stores as zeros."""
    return padded_histogram(observed_histogram(_daily(spark, folder)), _sizes(spark, folder))


def _moments(spark: SparkSession, folder: str) -> DataFrame:
    return padded_moments(padded_entries(observed_histogram(_daily(spark, folder)), _sizes(spark, folder)))


def padded_daily_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of the zero-padded values of each group-day."""
    return _moments(spark, folder).select("group_id", "visit_date", "n_values", "median")


def padded_daily_stddev_pop(spark: SparkSession, folder: str) -> DataFrame:
    """Population deviation of the zero-padded values of each group-day."""
    m = _moments(spark, folder)
    return m.select("group_id", "visit_date", "n_values",
                    stddev_from_moments(F.col("n_values"), F.col("s1"), F.col("s2")).alias("stddev"))


def padded_daily_stddev_samp(spark: SparkSession, folder: str) -> DataFrame:
    """Sample deviation of the zero-padded values; NULL for a single value."""
    m = _moments(spark, folder)
    return m.select("group_id", "visit_date", "n_values",
                    stddev_from_moments(F.col("n_values"), F.col("s1"), F.col("s2"), True).alias("stddev"))


def median_band_job(spark: SparkSession, folder: str) -> DataFrame:
    """The band around each group-day median, as doubles and truncated."""
    m = _moments(spark, folder)
    sd = stddev_from_moments(F.col("n_values"), F.col("s1"), F.col("s2"))
    m = m.select("group_id", "visit_date", "median", sd.alias("sd"))
    low, high = median_band(F.col("median"), F.col("sd"))
    m = m.select("group_id", "visit_date", "median", low.alias("low"), high.alias("high"))
    return m.select("group_id", "visit_date", "low", "high",
                    truncate(F.col("median")).alias("median_int"),
                    truncate(F.col("low")).alias("low_int"),
                    truncate(F.col("high")).alias("high_int"))


def reporting_places_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct places reporting per category and day.

    A mergeable HyperLogLog sketch per group-day (``lgConfigK`` 12, about 1.6%
    relative standard error) is combined map-side, so the hub place's many
    rows count once without a shuffle of distinct ids.
    """
    daily = _daily(spark, folder)
    return (daily.groupBy("group_id", "visit_date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("place_id", 12)).alias("places"))
            .join(F.broadcast(group_names(spark)), "group_id")
            .select("category", "visit_date", "places"))


# Reports --------------------------------------------------------------------------

def visit_report_population_int(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship category-day report: integer median and population band."""
    return report.visit_report(_places(spark, folder), _patterns(spark, folder), POPULATION_INT)


def visit_report_sample_float(spark: SparkSession, folder: str) -> DataFrame:
    """Category-day report with range-driven days, sample band, doubles."""
    return report.visit_report(_places(spark, folder), _patterns(spark, folder), SAMPLE_FLOAT)


def visit_report_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Integer report whose median comes from a quantile sketch."""
    return approx.visit_report_approx(_places(spark, folder), _patterns(spark, folder))


def _report_with_groups(spark: SparkSession, folder: str, profile: str = POPULATION_INT) -> DataFrame:
    return report.visit_report_with_groups(_places(spark, folder), _patterns(spark, folder), profile)


def report_one_category(spark: SparkSession, folder: str, category: str = ONE_CATEGORY) -> DataFrame:
    """Report rows of one category without the category column.

    Only the category's own weekly rows are expanded: the lookup is cut to
    its group before the join.
    """
    groups = report.category_group_ids(category)
    rows = report.visit_report_with_groups(_places(spark, folder), _patterns(spark, folder),
                                           POPULATION_INT, groups=groups)
    return report.select_category(rows, category)


def report_sorted_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Global positions of report rows by year, date and group."""
    return report.sorted_positions(_report_with_groups(spark, folder))


def report_year_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Medians of 2019, 2020 and 2021 side by side per category and 2020 date."""
    return report.year_overlay(_report_with_groups(spark, folder))


def report_profile_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Integer and float reports side by side per group, year and date."""
    return report.profile_comparison(_places(spark, folder), _patterns(spark, folder))


def report_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV text lines of each category's output, header first."""
    return report.report_csv_lines(spark, _report_with_groups(spark, folder))


# Samples and subsets --------------------------------------------------------------------

def pattern_keyed_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 1% sample decided by a hash of each row's identity."""
    return sampling.keyed_sample(_patterns(spark, folder), SAMPLE_FRACTION, SAMPLE_SEED) \
        .select("place_id", "range_start", "feed_file", "visits_by_day")


def pattern_random_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded Bernoulli 1% sample without replacement."""
    return sampling.bernoulli_sample(_patterns(spark, folder), SAMPLE_FRACTION, SAMPLE_SEED) \
        .select("place_id", "range_start", "feed_file", "delivered_at", "visits_by_day")


def label_capped_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes of a few labels, the 30 with the smallest box id per label."""
    boxes = read_image_boxes(spark, table_path(folder, "image_boxes"))
    return sampling.limit_per_label(boxes, "label", IMAGE_LABELS, IMAGE_LABEL_CAP, ["box_id"]) \
        .select("label", "box_id", "image_id")


# Exports ---------------------------------------------------------------------------

def report_folder_export(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Write the integer report as nine category folders and read them back.

    Without ``prefix`` the folders go to a new path under the shared
    checkpoint folder.
    """
    from footfall.plans.extract import export_report_folders
    from footfall.session import scratch_path

    out = prefix or scratch_path(spark, "report-folders")
    return export_report_folders(visit_report_population_int(spark, folder), out)


def visit_report_sample_float_folders(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Write the float report as nine category folders, in plain decimals, and read them back.

    Without ``prefix`` the folders go to a new path under the shared
    checkpoint folder.
    """
    from footfall.plans.extract import export_report_folders
    from footfall.session import scratch_path

    out = prefix or scratch_path(spark, "report-folders")
    return export_report_folders(visit_report_sample_float(spark, folder), out, SAMPLE_FLOAT)


# Archives and catalogs ------------------------------------------------------------------

def _archives(spark: SparkSession, folder: str) -> DataFrame:
    from footfall.sources.tables import read_pattern_archives
    return read_pattern_archives(spark, table_path(folder, "pattern_archives"))


def archive_member_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every file member of the zipped deliveries with its size and MD5."""
    from footfall.sources.archives import member_scan
    return member_scan(_archives(spark, folder))


def archive_pattern_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly pattern fields of the CSV members of the zipped deliveries."""
    from footfall.sources.archives import archive_pattern_rows as rows
    return rows(_archives(spark, folder))


def visit_report_from_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The integer report computed from the zipped deliveries instead of the table."""
    from footfall.sources.archives import archive_pattern_rows as rows
    return report.visit_report(_places(spark, folder), rows(_archives(spark, folder)), POPULATION_INT)


def link_catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Title and locator rows of the link catalogs, in file order."""
    from footfall.sources.catalogs import load_catalogs
    from footfall.sources.tables import read_link_catalogs
    return load_catalogs(read_link_catalogs(spark, table_path(folder, "link_catalogs")))


def delivery_intake_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every archive, CSV delivery and link catalog.

    The number of deliveries per source and outcome is logged.
    """
    from footfall.session import written_once
    from footfall.sources.intake import audit_deliveries
    from footfall.sources.tables import read_csv_deliveries, read_link_catalogs

    counts = Observation("deliveries by outcome")
    audit = written_once(audit_deliveries(
        _archives(spark, folder), read_csv_deliveries(spark, table_path(folder, "csv_deliveries")),
        read_link_catalogs(spark, table_path(folder, "link_catalogs")), counts), "intake-audit")
    for name, number in counts.get.items():
        LOG.info("%s: %s", name, number)
    return audit


def places_current_merge(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert the registry lines into the current registry table and read it back.

    The lines are merged twice; the second merge finds nothing newer and
    writes nothing.  Without ``table`` the registry goes to a new path under
    the shared checkpoint folder.
    """
    from footfall.session import scratch_path
    from footfall.streaming.registry import merge_registry, read_registry

    target = table or scratch_path(spark, "registry")
    places = _places(spark, folder)
    merge_registry(spark, places, target)
    merge_registry(spark, places, target)
    return read_registry(spark, target)


def report_silent_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and report day: stores, observations, and the share padded as zeros.

    A median over a group-day where most stores were silent is mostly zeros;
    this view lets a reader see how much of each report row rests on padding.
    Keys and dates follow the integer report (true year, 2020 calendar date).
    """
    sizes = day_sizes(_daily(spark, folder), _sizes(spark, folder))
    silent = F.greatest(F.col("group_size") - F.col("n"), F.lit(0))
    padded = F.greatest(F.col("group_size"), F.col("n"))
    return (sizes.join(F.broadcast(group_names(spark)), "group_id")
            .select("category", D.true_year("visit_date").alias("year"),
                    D.aligned_date("visit_date").alias("date"),
                    F.col("group_size").alias("stores"), F.col("n").alias("observations"),
                    silent.alias("silent"), (silent / padded).alias("silent_share")))


# Changes over time ------------------------------------------------------------------------

def current_place_weeks(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the weekly rows into the table of current place weeks and read it back.

    Merging the same rows into an existing ``table`` again changes nothing.
    Without ``table`` it goes to a new path under the shared checkpoint folder.
    """
    from footfall.session import scratch_path
    from footfall.streaming.place_weeks import merge_place_weeks, read_place_weeks

    target = table or scratch_path(spark, "place-weeks")
    merge_place_weeks(spark, _patterns(spark, folder), target)
    return read_place_weeks(spark, target)


def _current_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The newest counts of every place, panel and week, without keeping a table."""
    from footfall.streaming.place_weeks import newest, usable_weeks, with_counts

    return with_counts(newest(usable_weeks(_patterns(spark, folder))))


def same_store_change(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per category and week against the same stores a year earlier."""
    return trends.same_store_change(_places(spark, folder), _current_weeks(spark, folder))


def hourly_visit_profile(spark: SparkSession, folder: str) -> DataFrame:
    """At which hours of the week each category is visited, year by year."""
    return trends.hourly_visit_profile(_places(spark, folder), _patterns(spark, folder))


# Places among places ------------------------------------------------------------------------

def enclosing_place_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every mall, hall or other outermost place, with all that lies in it."""
    return surroundings.enclosing_place_visits(_places(spark, folder), _current_weeks(spark, folder))


def nearby_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """Competitors of every store within walking distance, and the distance to the nearest."""
    return surroundings.nearby_competitors(_places(spark, folder))


# Stores over time and by area -----------------------------------------------------------------

def store_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a store stopped reporting and came back."""
    return stores.store_reporting_gaps(_current_weeks(spark, folder))


def visits_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and reporting stores by region, city, category and year, with all subtotals."""
    return stores.visits_by_area(_places(spark, folder), _daily(spark, folder))


def unusual_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a store had far more or far fewer visits than on earlier ones of the weekday."""
    return stores.unusual_store_days(_current_weeks(spark, folder))


def store_visit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected daily visits of every store in the four weeks from ``FORECAST_FROM`` on."""
    return stores.store_visit_forecast(_places(spark, folder), _current_weeks(spark, folder), FORECAST_FROM)


def store_trade_areas(spark: SparkSession, folder: str) -> DataFrame:
    """From how many home blocks each store draws its visitors."""
    return stores.store_trade_areas(_places(spark, folder), _patterns(spark, folder))


def visits_outside_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every store that fall outside its listed opening hours."""
    return opening_hours.visits_outside_hours(_places(spark, folder), _patterns(spark, folder))


def monthly_visits_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly visits per category as they were known at each month end."""
    return history.monthly_visits_as_known(_places(spark, folder), _patterns(spark, folder))
