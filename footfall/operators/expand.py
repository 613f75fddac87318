"""From weekly pattern rows to daily observations.

A weekly row packs a short time series: element ``i`` of ``visits_by_day``
falls on the week's local start date plus ``i`` days.  Two rules decide how
many elements are used:

* ``population_int``: the first ``min(7, length)`` values; ``range_end`` is
  ignored.
* ``sample_float``: the first ``min(k, length)`` values with
  ``k = floor((end − start seconds) / 86400) + 1`` (8 for a plain week, none
  when the range runs backwards); both bounds must be valid instants.

A row whose list or dates do not parse gives no observation and is counted as
invalid by :func:`invalid_rows`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import EPOCH, inclusive_day_count
from footfall.functions.parse import add_visit_array, local_start_date, parse_instant
from footfall.operators.categories import (
    POPULATION_INT, SAMPLE_FLOAT, classify_places, place_group_lookup, registry_summary,
)

DAYS_PER_WEEK = 7


def known_place_patterns(patterns: DataFrame, lookup: DataFrame,
                         broadcast_budget: int | None = None,
                         bound: DataFrame | None = None) -> DataFrame:
    """Weekly rows whose place id has a store group (left semi join).

    The lookup has one row per place id, so each weekly row is kept once; it is
    broadcast when its measured size fits ``broadcast_budget``.
    """
    from footfall.operators.joins import sized_broadcast

    ids = sized_broadcast(lookup.select("place_id"), "place_id", broadcast_budget, bound)
    return patterns.join(ids, "place_id", "left_semi")


def attach_group(patterns: DataFrame, lookup: DataFrame,
                 broadcast_budget: int | None = None, bound: DataFrame | None = None,
                 known_bytes: int | None = None) -> DataFrame:
    """Weekly rows of grouped places with their ``group_id`` (inner equi-join).

    The lookup is unique on ``place_id``, so the join never multiplies rows.
    With ``broadcast_budget`` the lookup (or ``bound``, a cheaper table at
    least as large) is measured first and the lookup broadcast only if it
    fits; otherwise (or without a budget) Spark decides from its own size
    estimate, and a shuffle join has the hub place's oversized partition split
    by adaptive execution.
    """
    from footfall.operators.joins import sized_broadcast

    side = sized_broadcast(lookup, "place_id", broadcast_budget, bound, known_bytes)
    return patterns.join(side, "place_id", "inner")


def in_groups(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Rows of grouped places with ``group_id``; the size of the lookup is measured first."""
    from footfall.operators.joins import DEFAULT_BROADCAST_BUDGET

    classified = classify_places(places)
    _, lookup_bytes = registry_summary(classified)
    return attach_group(rows, place_group_lookup(classified), DEFAULT_BROADCAST_BUDGET, known_bytes=lookup_bytes)


def grouped_patterns(places: DataFrame, patterns: DataFrame) -> DataFrame:
    """Weekly rows of grouped places with ``group_id`` attached."""
    return attach_group(patterns, place_group_lookup(classify_places(places)))


def with_spans(rows: DataFrame, profile: str = POPULATION_INT) -> DataFrame:
    """Add ``start_date``, ``visits`` (parsed array), ``n_days`` and ``valid``.

    Rows that have all four are returned as they are, in the profile they were
    made for, so a job that needs them more than once can add and cache them first.
    """
    if {"start_date", "visits", "n_days", "valid"} <= set(rows.columns):
        return rows
    out = add_visit_array(rows.withColumn("start_date", local_start_date("range_start")))
    if profile == POPULATION_INT:
        n_days = F.least(F.size("visits"), F.lit(DAYS_PER_WEEK))
        valid = F.col("visits").isNotNull() & F.col("start_date").isNotNull()
    elif profile == SAMPLE_FLOAT:
        start_ts, end_ts = parse_instant("range_start"), parse_instant("range_end")
        out = out.withColumn("_k", inclusive_day_count(start_ts, end_ts))
        n_days = F.greatest(F.least(F.size("visits"), F.col("_k")), F.lit(0))
        valid = (F.col("visits").isNotNull() & F.col("start_date").isNotNull()
                 & start_ts.isNotNull() & end_ts.isNotNull())
    else:
        raise ValueError(f"unknown profile {profile!r}")
    out = out.withColumn("valid", F.coalesce(valid, F.lit(False)))
    out = out.withColumn("n_days", F.when(F.col("valid"), n_days.cast("int")).otherwise(F.lit(0)))
    return out.drop("_k")


def with_both_spans(rows: DataFrame) -> DataFrame:
    """Spans that cover the days of both profiles, the fields parsed once.

    A day counts for a profile when it lies before ``population_end`` or
    ``sample_end``.
    """
    covered = F.coalesce(inclusive_day_count(parse_instant("range_start"), parse_instant("range_end")), F.lit(0))
    sample_days = F.when(F.col("valid"), F.greatest(F.least(F.size("visits"), covered), F.lit(0))).otherwise(F.lit(0))
    spans = with_spans(rows, POPULATION_INT).withColumn("sample_days", sample_days)
    return (spans.withColumn("population_end", F.date_add("start_date", F.col("n_days")))
            .withColumn("sample_end", F.date_add("start_date", F.col("sample_days")))
            .withColumn("n_days", F.greatest("n_days", "sample_days")).drop("sample_days"))


def invalid_rows(rows: DataFrame, profile: str = POPULATION_INT) -> DataFrame:
    """Rows that give no observation because a field does not parse."""
    return with_spans(rows, profile).where(~F.col("valid"))


def rejected_rows(rows: DataFrame, profile: str = POPULATION_INT) -> DataFrame:
    """Rows the report of ``profile`` cannot use, with ``reason`` and ``raw_value``.

    The first failing field wins: ``visits``, then ``range_start`` (then
    ``range_end`` for the float profile, which needs both instants).
    """
    spans = with_spans(rows, profile)
    bad_visits = F.col("visits").isNull()
    bad_start = F.col("start_date").isNull()
    reason = F.when(bad_visits, F.lit("visits")).when(bad_start, F.lit("range_start"))
    raw = F.when(bad_visits, F.col("visits_by_day")).when(bad_start, F.col("range_start"))
    if profile == SAMPLE_FLOAT:
        bad_start_instant = parse_instant("range_start").isNull()
        reason = reason.when(bad_start_instant, F.lit("range_start")).otherwise(F.lit("range_end"))
        raw = raw.when(bad_start_instant, F.col("range_start")).otherwise(F.col("range_end"))
    return (spans.where(~F.col("valid"))
            .withColumn("reason", reason).withColumn("raw_value", raw))


def explode_daily(spans: DataFrame, epoch: dt.date | None = EPOCH,
                  keep: tuple[str, ...] = ("place_id", "group_id")) -> DataFrame:
    """One row per used element: ``keep`` columns, ``visit_date``, ``visits``.

    Days before ``epoch`` are dropped (pass ``None`` to keep them).  Invalid
    rows and weeks that end before the epoch get a zero-length slice, so they
    generate nothing; no filter sits between the parse and the generator,
    which keeps the optimizer from re-evaluating the parse inside a pushed-down
    predicate.
    """
    n_days = F.col("n_days")
    if epoch is not None:
        ends_in_range = F.date_add("start_date", F.col("n_days") - 1) >= F.lit(epoch)
        n_days = F.when(F.col("valid") & ends_in_range, F.col("n_days")).otherwise(F.lit(0))
    daily = spans.select(
        *keep, "start_date",
        F.posexplode(F.slice("visits", 1, F.greatest(n_days, F.lit(0)))).alias("pos", "visits"))
    daily = daily.select(*keep, F.date_add("start_date", F.col("pos")).alias("visit_date"), "visits")
    if epoch is not None:
        daily = daily.where(F.col("visit_date") >= F.lit(epoch))
    return daily


def daily_observations(grouped: DataFrame, profile: str = POPULATION_INT,
                       epoch: dt.date | None = EPOCH) -> DataFrame:
    """``place_id, group_id, visit_date, visits`` of grouped weekly rows."""
    return explode_daily(with_spans(grouped, profile), epoch)
