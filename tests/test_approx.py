"""The approximate report stays within its rank bound and keeps the exact rows."""

import math

from pyspark.sql import functions as F

from footfall import jobs
from tests.conftest import data_dir


def test_approx_median_within_rank_bound(spark):
    folder = str(data_dir() / "sf0.01")
    exact = {(r.category, r.year, r.date): r for r in jobs.visit_report_population_int(spark, folder).collect()}
    approx = {(r.category, r.year, r.date): r for r in jobs.visit_report_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    hist = jobs.group_day_padded_histogram(spark, folder)
    from footfall.operators.categories import category_names
    names = dict(category_names())
    values = {}
    for r in hist.collect():
        key = (names[r.group_id], r.visit_date.year, r.visit_date.replace(year=2020))
        values.setdefault(key, []).extend([r.visits] * r.freq)
    for key, row in approx.items():
        v = sorted(values[key])
        n = len(v)
        lo = v[min(max(math.floor(0.49 * n), 1), n) - 1]
        hi = v[min(max(math.ceil(0.51 * n), 1), n) - 1]
        assert math.trunc(lo) <= row.median <= math.trunc(hi), key


def test_reporting_places_within_ten_percent(spark):
    folder = str(data_dir() / "sf0.01")
    daily = jobs.daily_visits(spark, folder)
    from footfall.operators.categories import group_names
    exact = {(r.category, r.visit_date): r.n for r in daily.groupBy("group_id", "visit_date")
             .agg(F.count_distinct("place_id").alias("n")).join(group_names(spark), "group_id").collect()}
    got = {(r.category, r.visit_date): r.places for r in jobs.reporting_places_approx(spark, folder).collect()}
    assert exact.keys() == got.keys()
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)
