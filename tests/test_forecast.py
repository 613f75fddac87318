"""The visit forecast against the counts that came, and its independence of them."""

import datetime as dt

from pyspark.sql import functions as F

from footfall import jobs
from footfall.plans import stores

FIRST = jobs.FORECAST_FROM


def test_forecast_beats_repeating_the_latest_weekday(spark, tables):
    folder = str(tables / "sf0.01")
    forecast = jobs.store_visit_forecast(spark, folder).toPandas()
    counts = stores.store_day_counts(jobs._current_weeks(spark, folder)).toPandas()
    assert (forecast.groupby("place_id").size() == 28).all() and (forecast.forecast >= 0).all()
    counts["weekday"] = [day.weekday() for day in counts.visit_date]
    latest = counts[counts.visit_date < FIRST].sort_values("visit_date").groupby(["place_id", "weekday"]).visits.last().rename("latest")
    seen = forecast.merge(counts, on=["place_id", "visit_date"]).merge(latest.reset_index(), on=["place_id", "weekday"])
    error, simple = (abs(seen[name] - seen.visits).sum() for name in ("forecast", "latest"))
    assert len(seen) > 500 and error <= 0.9 * simple


def test_forecast_of_few_and_later_counts(spark):
    places = spark.createDataFrame([("a", "445110", 1), ("b", "445110", 2), ("old", "445110", 3)],
                                   "place_id string, industry_code string, record_no long")
    week = FIRST - dt.timedelta(days=7)
    rows = [("a", week, [4, 6]), ("a", week - dt.timedelta(days=7), [2]), ("b", week, [-5]), ("old", FIRST - dt.timedelta(days=70), [9] * 7)]
    later = [("a", FIRST, [1000] * 7), ("new", FIRST, [1] * 7)]
    schema = "place_id string, week_start date, visits array<bigint>"
    before = stores.store_visit_forecast(places, spark.createDataFrame(rows, schema), FIRST)
    got = {(r.place_id, r.n): r.forecast for r in before.select("place_id", F.date_diff("visit_date", F.lit(FIRST)).alias("n"), "forecast").collect()}
    assert len(got) == 56 and [got["a", n] for n in (0, 1, 2, 7)] == [3.0, 6.0, 4.0, 3.0] and got["b", 0] == 0
    known = spark.createDataFrame(rows + later, schema)
    assert sorted(stores.store_visit_forecast(places, known, FIRST).collect()) == sorted(before.collect())
