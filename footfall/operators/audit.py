"""Data-quality audits of the registry and of the weekly deliveries.

Each audit aggregates before it joins wherever it can, so the hub place's
many rows shrink map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.parse import add_visit_array, local_start_date, parse_instant
from footfall.operators.joins import DEFAULT_BROADCAST_BUDGET, sized_broadcast
from footfall.session import scratch_path

PATTERN_KEY = ("place_id", "panel")


def registry_conflicts(places: DataFrame) -> DataFrame:
    """Place ids on two or more registry lines, and whether their code changed.

    ``codes`` counts distinct non-NULL codes; ``first_code``/``last_code`` are
    the codes of the lines with the smallest and largest ``record_no``;
    ``changed`` compares them treating NULL as a value.
    """
    return (places.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("industry_code").alias("codes"),
        F.min_by("industry_code", "record_no").alias("first_code"),
        F.max_by("industry_code", "record_no").alias("last_code"))
        .where(F.col("lines") >= 2)
        .withColumn("changed", ~F.col("first_code").eqNullSafe(F.col("last_code"))))


def unmatched_places(patterns: DataFrame, places: DataFrame) -> DataFrame:
    """Weekly place ids that no registry line lists, with row counts and delivery span.

    Rows are first reduced to one per place id (partial aggregation), and only
    those summaries meet the registry in the anti join.
    """
    per_place = patterns.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"))
    return per_place.join(places.select("place_id"), "place_id", "left_anti")


def duplicate_rows(patterns: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) with 2+ copies.

    Only row hashes are counted over the whole table.  Rows whose hash repeats
    are then compared in full, so the result is exact.  Grouping keys treat
    NULLs as equal, which is the wanted equality.
    """
    spark, cols = patterns.sparkSession, patterns.columns
    hashed = patterns.select("*", F.xxhash64(*cols).alias("row_hash"))
    path = scratch_path(spark, "repeated-rows")
    hashed.groupBy("row_hash").count().where("count > 1").select("row_hash").write.parquet(path)
    repeated = sized_broadcast(spark.read.schema("row_hash long").parquet(path), "row_hash")
    return (hashed.join(repeated, "row_hash", "left_semi")
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("place_id", "panel", "range_start", "feed_file", "delivered_at", "copies"))


def restatements(patterns: DataFrame) -> DataFrame:
    """Place-panel-weeks delivered in two or more feed files.

    ``counts_differ`` is true when the ``visits_by_day`` texts of the group are
    not all equal, NULL counting as a value.  "Not all equal" is taken as
    ``min <> max`` of the texts, so only the file count needs a distinct
    aggregate and the rows are not duplicated for a second one.
    """
    rows = patterns.select(
        "place_id", "panel", local_start_date("range_start").alias("week_start"),
        "feed_file", "delivered_at", "visits_by_day").where(F.col("week_start").isNotNull())
    text_key = F.coalesce(F.concat(F.lit("v:"), F.col("visits_by_day")), F.lit("null"))
    return (rows.groupBy("place_id", "panel", "week_start").agg(
        F.count_distinct("feed_file").alias("deliveries"),
        F.count(F.lit(1)).alias("rows"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
        (F.min(text_key) != F.max(text_key)).alias("counts_differ"))
        .where(F.col("deliveries") >= 2))


def with_rejection(patterns: DataFrame, parsed: str | None = None) -> DataFrame:
    """``patterns`` plus ``reason`` and ``raw_value`` of the first failing check.

    Checks in order: ``visits`` (a JSON integer list without nulls),
    ``range_start`` and ``range_end`` (ISO-8601 date-times with an offset or
    ``Z`` naming a real time).  Both columns are NULL for a valid row.
    ``parsed`` names the column of the visit list where it is parsed already.
    """
    df = patterns if parsed else add_visit_array(patterns, "visits_by_day", "_visits")
    bad_visits = F.col(parsed or "_visits").isNull()
    bad_start = parse_instant("range_start").isNull()
    bad_end = parse_instant("range_end").isNull()
    reason = (F.when(bad_visits, F.lit("visits"))
              .when(bad_start, F.lit("range_start"))
              .when(bad_end, F.lit("range_end")))
    raw = (F.when(bad_visits, F.col("visits_by_day"))
           .when(bad_start, F.col("range_start"))
           .when(bad_end, F.col("range_end")))
    return df.withColumn("reason", reason).withColumn("raw_value", raw).drop("_visits")


def quarantine(patterns: DataFrame) -> DataFrame:
    """Weekly rows that fail validation, with the first reason and offending text."""
    return (with_rejection(patterns).where(F.col("reason").isNotNull())
            .select("place_id", "feed_file", "delivered_at", "reason", "raw_value"))


def feed_file_quality(patterns: DataFrame, places: DataFrame, lookup: DataFrame,
                      broadcast_budget: int | None = DEFAULT_BROADCAST_BUDGET) -> DataFrame:
    """Per feed file: rows, invalid rows, rows of unknown places, grouped rows.

    The registry is reduced to one row per place id with a ``grouped`` flag,
    measured, broadcast when it fits the budget and joined once; the per-file
    counts are then combined map-side.
    """
    ids = (places.select("place_id").distinct()
           .join(lookup.select("place_id", F.lit(True).alias("grouped")), "place_id", "left")
           .select("place_id", F.lit(True).alias("known"),
                   F.coalesce("grouped", F.lit(False)).alias("grouped")))
    rows = with_rejection(patterns.select(
        "place_id", "feed_file", "delivered_at", "visits_by_day", "range_start", "range_end"))
    side = sized_broadcast(ids, "place_id", broadcast_budget, bound=places.select("place_id"))
    joined = rows.join(side, "place_id", "left")
    as_int = lambda c: F.sum(F.when(c, 1).otherwise(0)).cast("bigint")
    return joined.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("rows"),
        as_int(F.col("reason").isNotNull()).alias("invalid"),
        as_int(F.col("known").isNull()).alias("unknown_place"),
        as_int(F.coalesce(F.col("grouped"), F.lit(False))).alias("grouped"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"))
