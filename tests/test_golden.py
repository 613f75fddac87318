"""A report small enough to check by hand, in both profiles."""

import datetime as dt

import pytest

from footfall.plans.report import visit_report
from footfall.sources.tables import PLACES_SCHEMA, WEEKLY_PATTERNS_SCHEMA


def make_places(spark, rows):
    """Registry lines from ``(place_id, industry_code)`` with increasing record_no."""
    data = []
    for i, (pid, code) in enumerate(rows):
        rec = {f.name: None for f in PLACES_SCHEMA.fields}
        rec.update(place_id=pid, industry_code=code, record_no=i)
        data.append(tuple(rec[f.name] for f in PLACES_SCHEMA.fields))
    return spark.createDataFrame(data, PLACES_SCHEMA)


def make_patterns(spark, rows):
    """Weekly rows from ``(place_id, range_start, range_end, visits_by_day)``."""
    data = []
    for pid, start, end, visits in rows:
        rec = {f.name: None for f in WEEKLY_PATTERNS_SCHEMA.fields}
        rec.update(place_id=pid, range_start=start, range_end=end, visits_by_day=visits,
                   feed_file="weekly/test.csv", delivered_at=dt.datetime(2021, 1, 1))
        data.append(tuple(rec[f.name] for f in WEEKLY_PATTERNS_SCHEMA.fields))
    return spark.createDataFrame(data, WEEKLY_PATTERNS_SCHEMA)


def week(start):
    d = dt.date.fromisoformat(start)
    e = d + dt.timedelta(days=7)
    return f"{d}T00:00:00-05:00", f"{e}T00:00:00-05:00"


# Made-up registry and weekly rows small enough to check by hand.
PLACES = [("p1", "452210"), ("p2", "452311"), ("p3", "452210"), ("p4", "452311"),
          ("p5", "445120"), ("p6", "445120"), ("p7", "445120"), ("x1", "999999")]
PATTERNS = [
    ("p1", *week("2018-12-31"), "[9,10,4,1,0,7,2]"),
    ("p2", *week("2018-12-31"), "[9,20,4,2,0,0,2]"),
    ("p3", *week("2018-12-31"), "[9,30,4,7,0,0,8]"),
    ("p5", *week("2020-12-28"), "[5,1,3,0,6,2,100]"),
    ("p6", *week("2020-12-28"), "[5,2,3,0,8,0,100]"),
    ("x1", *week("2020-12-28"), "[1,1,1,1,1,1,1]"),
]

# (category, year, date, population_int triple, sample_float triple)
EXPECTED = [
    ("big_box_grocers", 2019, "2020-01-01", (15, 3, 26), (15.0, 2.090056, 27.909944)),
    ("big_box_grocers", 2019, "2020-01-02", (4, 2, 5), (4.0, 2.0, 6.0)),
    ("big_box_grocers", 2019, "2020-01-03", (1, 0, 4), (1.5, 0.0, 4.609126)),
    ("big_box_grocers", 2019, "2020-01-04", (0, 0, 0), (0.0, 0.0, 0.0)),
    ("big_box_grocers", 2019, "2020-01-05", (0, 0, 3), (0.0, 0.0, 3.5)),
    ("big_box_grocers", 2019, "2020-01-06", (2, 0, 5), (2.0, 0.0, 5.464102)),
    ("convenience_stores", 2020, "2020-12-28", (5, 2, 7), (5.0, 2.113249, 7.886751)),
    ("convenience_stores", 2020, "2020-12-29", (1, 0, 1), (1.0, 0.0, 2.0)),
    ("convenience_stores", 2020, "2020-12-30", (3, 1, 4), (3.0, 1.267949, 4.732051)),
    ("convenience_stores", 2020, "2020-12-31", (0, 0, 0), (0.0, 0.0, 0.0)),
    ("convenience_stores", 2021, "2020-01-01", (6, 2, 9), (6.0, 1.836668, 10.163332)),
    ("convenience_stores", 2021, "2020-01-02", (0, 0, 0), (0.0, 0.0, 1.154701)),
    ("convenience_stores", 2021, "2020-01-03", (100, 52, 147), (100.0, 42.264973, 157.735027)),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return make_places(spark, PLACES), make_patterns(spark, PATTERNS)


def test_population_int(inputs):
    rows = visit_report(*inputs, "population_int").collect()
    got = sorted((r.category, r.year, r.date.isoformat(), (r.median, r.low, r.high)) for r in rows)
    want = sorted((c, y, d, pop) for c, y, d, pop, _ in EXPECTED)
    assert got == want


def test_sample_float(inputs):
    # A plain 7-day range admits 8 values under the range rule; these lists hold 7.
    rows = visit_report(*inputs, "sample_float").collect()
    got = sorted((r.category, r.year, r.date.isoformat(),
                  tuple(round(v, 6) for v in (r.median, r.low, r.high))) for r in rows)
    want = sorted((c, y, d, samp) for c, y, d, _, samp in EXPECTED)
    assert got == want


def test_single_store_gives_null_band(spark):
    places = make_places(spark, [("a", "722410")])
    patterns = make_patterns(spark, [("a", *week("2019-03-04"), "[5,5,5,5,5,5,5]")])
    pop = visit_report(places, patterns, "population_int").collect()
    samp = visit_report(places, patterns, "sample_float").collect()
    assert {(r.median, r.low, r.high) for r in pop} == {(5, 5, 5)}
    assert {(r.median, r.low, r.high) for r in samp} == {(5.0, None, None)}


def test_more_observations_than_stores_pads_nothing(spark):
    # Size 2 with observations 4, 4, 10 on one day: median 4.
    places = make_places(spark, [("a", "722410"), ("b", "722410")])
    patterns = make_patterns(spark, [
        ("a", *week("2019-03-04"), "[4]"), ("a", *week("2019-03-04"), "[4]"),
        ("b", *week("2019-03-04"), "[10]")])
    rows = visit_report(places, patterns, "population_int").collect()
    assert [(r.median, r.date.isoformat()) for r in rows] == [(4, "2020-03-04")]


def test_latest_registry_line_wins_but_both_count(spark):
    # One id under 452210, then under 445120: counted in both sizes, visits go to group 1.
    places = make_places(spark, [("a", "452210"), ("b", "452210"), ("a", "445120")])
    patterns = make_patterns(spark, [("a", *week("2019-03-04"), "[6]")])
    rows = visit_report(places, patterns, "population_int").collect()
    assert [(r.category, r.median, r.low, r.high) for r in rows] == [("convenience_stores", 6, 6, 6)]


def test_short_and_long_lists(spark):
    places = make_places(spark, [("a", "722410")])
    patterns = make_patterns(spark, [
        ("a", *week("2019-03-04"), "[1,2,3]"),
        ("a", *week("2019-04-01"), "[1,2,3,4,5,6,7,8]")])
    pop = visit_report(places, patterns, "population_int").collect()
    samp = visit_report(places, patterns, "sample_float").collect()
    assert len(pop) == 3 + 7
    assert len(samp) == 3 + 8


def test_malformed_rows_give_no_observation(spark):
    places = make_places(spark, [("a", "722410")])
    patterns = make_patterns(spark, [
        ("a", *week("2019-03-04"), "[1,2,]"),
        ("a", *week("2019-03-11"), "[1,null]"),
        ("a", "03/04/2019", "2019-03-25T00:00:00-04:00", "[1,2]"),
        ("a", *week("2019-04-01"), "[ 7 , 8 ]")])
    rows = visit_report(places, patterns, "population_int").collect()
    assert sorted((r.date.isoformat(), r.median) for r in rows) == [("2020-04-01", 7), ("2020-04-02", 8)]


def test_days_in_2021_keep_their_year(spark):
    places = make_places(spark, [("a", "722410")])
    patterns = make_patterns(spark, [("a", *week("2020-12-28"), "[1,1,1,1,1,1,1]")])
    rows = visit_report(places, patterns, "population_int").collect()
    assert sum(1 for r in rows if r.year == 2021) == 3


def test_rejected_rows_name_the_first_failing_field(spark):
    from footfall.operators.expand import rejected_rows
    # Made-up weekly rows, one failure each.
    patterns = make_patterns(spark, [
        ("a", *week("2019-03-04"), "[1,2,]"),
        ("b", "03/04/2019", "2019-03-11T00:00:00-04:00", "[1]"),
        ("c", "2019-03-04T00:00:00-05:00", "2019-03-11", "[1]"),
        ("d", *week("2019-03-04"), "[1]")])
    pop = {r.place_id: (r.reason, r.raw_value) for r in rejected_rows(patterns, "population_int").collect()}
    samp = {r.place_id: (r.reason, r.raw_value) for r in rejected_rows(patterns, "sample_float").collect()}
    assert pop == {"a": ("visits", "[1,2,]"), "b": ("range_start", "03/04/2019")}
    assert samp == {"a": ("visits", "[1,2,]"), "b": ("range_start", "03/04/2019"),
                    "c": ("range_end", "2019-03-11")}
