"""Merging restated weeks in any order, once or twice."""

import datetime as dt
import os
import tempfile

from footfall.sources.tables import WEEKLY_PATTERNS_SCHEMA
from footfall.streaming.place_weeks import merge_place_weeks, read_place_weeks


def weekly(spark, *rows):
    names = ("place_id", "panel", "visits_by_day", "feed_file", "delivered_at")
    fixed = {"range_start": "2020-03-02T00:00:00-05:00", "range_end": "2020-03-09T00:00:00-05:00"}
    full = [fixed | dict(zip(names, row)) for row in rows]
    return spark.createDataFrame([tuple(row.get(f.name) for f in WEEKLY_PATTERNS_SCHEMA) for row in full],
                                 WEEKLY_PATTERNS_SCHEMA)


def parquet_files(table):
    return sorted(name for _, _, names in os.walk(table) for name in names if name.endswith(".parquet"))


def test_merge_order_and_repeats_do_not_matter(spark):
    # Made-up deliveries: a restatement, a missing panel and a list that does not parse.
    early, late = dt.datetime(2020, 3, 10), dt.datetime(2020, 3, 20)
    first = weekly(spark, ("p", "a", "[1,2]", "f1", early), ("p", None, "[5]", "f1", early))
    second = weekly(spark, ("p", "a", "[3,4]", "f2", late), ("p", "a", "[3,", "f3", late))
    results = []
    for order in ((first, second), (second, first)):
        table = os.path.join(tempfile.mkdtemp(prefix="place-weeks-"), "table")
        for delivery in order:
            merge_place_weeks(spark, delivery, table)
        files = parquet_files(table)
        merge_place_weeks(spark, first, table)
        merge_place_weeks(spark, second, table)
        assert parquet_files(table) == files
        results.append(sorted((r.panel or "", r.visits, r.feed_file) for r in read_place_weeks(spark, table).collect()))
    assert results[0] == results[1] == [("", [5], "f1"), ("a", [3, 4], "f2")]
