"""Parsing of visit lists, week starts and instants."""

import datetime as dt

from pyspark.sql import functions as F

from footfall.functions.dates import aligned_date, day_offset, inclusive_day_count, offset_to_date_text
from footfall.functions.parse import local_start_date, parse_instant, parse_visit_array, split_line_field
from footfall.functions.text import format_csv_line, render_csv_line

VISIT_CASES = [
    ("[1,2,3]", [1, 2, 3]),
    ("[ 4, 5 ,6 ]", [4, 5, 6]),
    ("[]", []),
    ("[ ]", []),
    ("[0]", [0]),
    ("[-3,7]", [-3, 7]),
    ("[1,2,]", None),
    ("[3,null,5]", None),
    ("[1.5,2]", None),
    ("(4,5,6)", None),
    ("", None),
    ("n/a", None),
    ("[01,2]", None),
    ("[1e2]", None),
    ('["1"]', None),
    ("[1,2]x", None),
    ("[9223372036854775807]", [9223372036854775807]),
    ("[9223372036854775808]", None),
    ("[12345678901234567890]", None),
    (None, None),
]


def test_visit_arrays(spark):
    df = spark.createDataFrame([(t,) for t, _ in VISIT_CASES], "t string")
    got = {r.t: r.v for r in df.select("t", parse_visit_array("t").alias("v")).collect()}
    for text, want in VISIT_CASES:
        assert got[text] == want, text


def test_local_start_date_ignores_time_and_offset(spark):
    rows = ["2019-03-04T00:00:00-05:00", "2019-03-04T05:00:00Z", "2019-02-30T00:00:00Z",
            "03/04/2019", "", "NaT", "2019-3-4T00:00:00Z"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = {r.t: r.d for r in df.select("t", local_start_date("t").alias("d")).collect()}
    assert got["2019-03-04T00:00:00-05:00"] == dt.date(2019, 3, 4)
    assert got["2019-03-04T05:00:00Z"] == dt.date(2019, 3, 4)
    assert all(got[t] is None for t in rows[2:])


def test_instants_honour_offsets(spark):
    rows = ["2019-03-04T00:00:00-05:00", "2019-03-04T05:00:00Z", "2019-03-04T00:00:00",
            "2019-02-30T00:00:00Z", "2019-03-04T25:00:00Z", "2019-03-04 00:00:00Z"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = {r.t: r.s for r in df.select("t", F.unix_timestamp(parse_instant("t")).alias("s")).collect()}
    assert got[rows[0]] == got[rows[1]] == 1551675600
    assert all(got[t] is None for t in rows[2:])


def test_inclusive_day_count_counts_elapsed_time(spark):
    rows = [("2019-03-04T00:00:00-05:00", "2019-03-11T00:00:00-05:00", 8),   # plain week
            ("2019-03-04T00:00:00-05:00", "2019-03-11T00:00:00-04:00", 7),   # loses an hour
            ("2019-10-28T00:00:00-04:00", "2019-11-04T00:00:00-05:00", 8),   # gains an hour
            ("2019-03-11T00:00:00-05:00", "2019-03-04T00:00:00-05:00", -6)]  # swapped
    df = spark.createDataFrame(rows, "s string, e string, k int")
    out = df.select("k", inclusive_day_count(parse_instant("s"), parse_instant("e")).alias("got")).collect()
    assert all(r.k == r.got for r in out)


def test_offsets_round_trip_and_calendar_overlay(spark):
    days = [dt.date(2018, 12, 31), dt.date(2019, 1, 1), dt.date(2020, 2, 29), dt.date(2021, 1, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select("d", day_offset("d").alias("o"), offset_to_date_text(day_offset("d")).alias("t"),
                    aligned_date("d").alias("a")).collect()
    for r in out:
        assert r.t == r.d.isoformat()
        assert r.o == (r.d - dt.date(2019, 1, 1)).days
        assert r.a == dt.date(2020, r.d.month, r.d.day)


def test_plain_split_shifts_on_quoted_commas(spark):
    # Made-up registry line with a quoted comma in the name.
    line = 'p1,,"Cafe, Inc.",b,B,top,sub,1.0,2.0,722511,st'
    df = spark.createDataFrame([(line,), ("a,b",)], "line string")
    out = df.select(split_line_field("line", 0).alias("f0"), split_line_field("line", 9).alias("f9")).collect()
    assert out[0].f0 == "p1" and out[0].f9 == "2.0"
    assert out[1].f9 is None


def test_csv_rendering(spark):
    df = spark.createDataFrame([("a,b", 'say "hi"', None, 3)], "x string, y string, z string, n int")
    row = df.select(render_csv_line("x", "y", "z", "n").alias("r"),
                    format_csv_line("x", "z", "n").alias("f")).first()
    assert row.r == '"a,b","say ""hi""",,3'
    assert row.f == "a,b,,3"
