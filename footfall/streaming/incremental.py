"""Keeping daily observations and the category-day report current as files arrive.

Both jobs read the delivery stream of :mod:`footfall.streaming.ingest`.

``daily store``: each micro-batch's valid rows of grouped places become
daily observations, appended to a table partitioned by ``visit_date`` (and by
the batch, so a replayed batch replaces only its own output).

``incremental report``: each micro-batch turns its rows into a histogram of
``(group_id, visit_date, visits) → freq``.  For every month the batch touches,
the month's newest consolidated histogram is read, the batch's counts are
added, and the result is written as that month's histogram for this batch; the
touched group-days are recomputed from it and upserted into a snapshot of the
report, replacing their rows.  Reads per batch are bounded by the touched
months' histograms, not by the number of earlier batches.
A restatement delivered weeks later simply adds observations to old days,
which are then recomputed, so nothing is dropped for arriving late.  Rows of
grouped places that the report cannot use (visit list or start date do not
parse) go to a quarantine table with the reason instead of stopping the stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import DISPLAY_YEAR, EPOCH
from footfall.operators.categories import (
    POPULATION_INT, classify_places, group_names, group_sizes, place_group_lookup,
)
from footfall.operators.expand import attach_group, daily_observations, rejected_rows, with_spans
from footfall.operators.joins import DEFAULT_BROADCAST_BUDGET, sized_broadcast
from footfall.operators.padded import (
    median_band, observed_histogram, padded_entries, padded_moments, stddev_from_moments, truncate,
)
from footfall.streaming import snapshots
from footfall.streaming.ingest import (
    BATCH_COL, QUARANTINE_COLUMNS, QUARANTINE_SCHEMA, read_batches, read_pattern_stream, run_stream,
    write_batch_partition,
)

REPORT_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("group_id", T.IntegerType()),
    T.StructField("visit_date", T.DateType()), T.StructField("year", T.IntegerType()),
    T.StructField("date", T.DateType()), T.StructField("median", T.LongType()),
    T.StructField("low", T.LongType()), T.StructField("high", T.LongType()),
])


# The histogram store is partitioned by month and batch; the newest batch folder
# of a month holds that month's complete histogram.
HIST_SCHEMA = T.StructType([
    T.StructField("group_id", T.IntegerType()), T.StructField("visit_date", T.DateType()),
    T.StructField("visits", T.LongType()), T.StructField("freq", T.LongType()),
    T.StructField("visit_month", T.DateType()), T.StructField(BATCH_COL, T.LongType()),
])


# What daily observations are made of.  The optimizer does not see through a
# micro-batch to its files, so a stream must name the columns it reads.
OBSERVED_COLUMNS = ("place_id", "range_start", "visits_by_day")


def _registry(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The place lookup (measured once, broadcast to every batch if it fits) and group sizes.

    The lookup is measured as cached, so measuring it is also what reads the registry.
    """
    classified = classify_places(places)
    lookup = sized_broadcast(place_group_lookup(classified).persist(), "place_id", DEFAULT_BROADCAST_BUDGET)
    return lookup, group_sizes(classified).persist()


def daily_store(spark: SparkSession, places: DataFrame, landing: str, store: str,
                checkpoint: str, fmt: str = "parquet", max_files_per_batch: int | None = 1000,
                available_now: bool = True) -> StreamingQuery:
    """Append each batch's daily observations to a ``visit_date``-partitioned table."""
    lookup = _registry(places)[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        daily = daily_observations(attach_group(batch, lookup), POPULATION_INT, EPOCH)
        write_batch_partition(daily, store, batch_id, partition_by=("visit_date",), spread_by="place_id")

    stream = read_pattern_stream(spark, landing, fmt, max_files_per_batch).select(*OBSERVED_COLUMNS)
    return run_stream(stream, handle, checkpoint, available_now=available_now)


DAILY_SCHEMA = T.StructType([
    T.StructField("place_id", T.StringType()), T.StructField("group_id", T.IntegerType()),
    T.StructField("visits", T.LongType()), T.StructField("visit_date", T.DateType()),
    T.StructField(BATCH_COL, T.LongType()),
])


def read_daily_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored observations with declared types (partition values included)."""
    return (spark.read.schema(DAILY_SCHEMA).parquet(store)
            .select("place_id", "group_id", "visit_date", "visits"))


def report_rows(hist: DataFrame, sizes: DataFrame, names: DataFrame,
                display_year: int = DISPLAY_YEAR) -> DataFrame:
    """Integer report rows (with ``group_id`` and ``visit_date``) from a histogram."""
    moments = padded_moments(padded_entries(hist, sizes))
    sd = stddev_from_moments(F.col("n_values"), F.col("s1"), F.col("s2"))
    stats = moments.select("group_id", "visit_date", "median", sd.alias("sd"))
    low, high = median_band(F.col("median"), F.col("sd"))
    return stats.join(F.broadcast(names), "group_id").select(
        "category", "group_id", "visit_date",
        F.year("visit_date").cast("int").alias("year"),
        F.make_date(F.lit(display_year), F.month("visit_date"), F.dayofmonth("visit_date")).alias("date"),
        truncate(F.col("median")).alias("median"), truncate(low).alias("low"),
        truncate(high).alias("high"))


def incremental_report(spark: SparkSession, places: DataFrame, landing: str, state: str,
                       checkpoint: str, fmt: str = "parquet",
                       max_files_per_batch: int | None = 1000, epoch: dt.date = EPOCH,
                       available_now: bool = True) -> StreamingQuery:
    """Keep ``<state>/report`` current; the histogram and quarantine live beside it.

    Per batch: histogram delta added to the newest histogram of each touched
    month and written under ``batch_id`` (a replay reads the same earlier
    months and writes the same result), affected group-days recomputed from
    those months, report snapshot upserted as version ``batch_id``.  Group
    sizes come from the fixed registry, so a group-day changes only when its
    own observations change.
    """
    lookup, sizes = _registry(places)
    names = group_names(spark)
    hist_table = f"{state.rstrip('/')}/histogram"
    quarantine_table = f"{state.rstrip('/')}/quarantine"
    report_table = f"{state.rstrip('/')}/report"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Parsed here, once for both the quarantine and the histogram.
        grouped = with_spans(attach_group(batch, lookup), POPULATION_INT).persist()
        bad = rejected_rows(grouped, POPULATION_INT).select(*QUARANTINE_COLUMNS)
        write_batch_partition(bad, quarantine_table, batch_id)
        delta = (observed_histogram(daily_observations(grouped, POPULATION_INT, epoch))
                 .withColumn("visit_month", F.trunc("visit_date", "month").cast("date"))
                 .persist())
        # The months this batch touched: bounded by the calendar, not the data.
        months = sorted(r.visit_month for r in delta.select("visit_month").distinct().collect())
        base = snapshots.read_latest(spark, report_table, REPORT_SCHEMA, below=batch_id)
        if not months:
            snapshots.write_version(base, report_table, batch_id)
            delta.unpersist()
            grouped.unpersist()
            return
        newest = snapshots.latest_partitions(spark, hist_table, "visit_month", BATCH_COL, below=batch_id)
        prior_paths = [newest[m.isoformat()] for m in months if m.isoformat() in newest]
        merged = delta
        if prior_paths:
            prior = (spark.read.schema(HIST_SCHEMA).option("basePath", hist_table)
                     .parquet(*prior_paths).drop(BATCH_COL))
            merged = delta.unionByName(prior)
        merged = merged.groupBy("group_id", "visit_date", "visits", "visit_month") \
            .agg(F.sum("freq").alias("freq"))
        write_batch_partition(merged, hist_table, batch_id, partition_by=("visit_month",))
        touched = delta.select("group_id", "visit_date").distinct()
        written = [f"{hist_table.rstrip('/')}/visit_month={m.isoformat()}/{BATCH_COL}={batch_id}"
                   for m in months]
        hist = (spark.read.schema(HIST_SCHEMA).option("basePath", hist_table).parquet(*written)
                .join(touched, ["group_id", "visit_date"], "left_semi")
                .select("group_id", "visit_date", "visits", "freq"))
        fresh = report_rows(hist, sizes, names)
        kept = base.join(touched, ["group_id", "visit_date"], "left_anti")
        snapshots.write_version(kept.unionByName(fresh).repartition(1), report_table, batch_id)
        delta.unpersist()
        grouped.unpersist()

    stream = read_pattern_stream(spark, landing, fmt, max_files_per_batch)
    stream = stream.select(*OBSERVED_COLUMNS, "feed_file", "delivered_at")
    return run_stream(stream, handle, checkpoint, available_now=available_now)


def read_incremental_report(spark: SparkSession, state: str) -> DataFrame:
    """The newest report snapshot: ``category, year, date, median, low, high``."""
    report = snapshots.read_latest(spark, f"{state.rstrip('/')}/report", REPORT_SCHEMA)
    return report.select("category", "year", "date", "median", "low", "high")


def read_quarantine(spark: SparkSession, state: str) -> DataFrame:
    return read_batches(spark, f"{state.rstrip('/')}/quarantine", QUARANTINE_SCHEMA)
