"""Registry upserts, snapshot versions and report folders."""

import os
import tempfile

import pytest

from footfall.sinks.files import read_report_folders, write_report_folders
from footfall.streaming import snapshots
from footfall.streaming.registry import merge_registry, read_registry

LINES = "place_id string, industry_code string, location_name string, parent_place_id string, record_no bigint"


def test_merge_is_order_independent_and_idempotent(spark):
    # Made-up registry lines, including a reclassification and malformed codes.
    a = spark.createDataFrame([("p1", "445110", "A", None, 1), ("p2", None, "B", None, 2)], LINES)
    b = spark.createDataFrame([("p1", " 722511", "A2", "m", 5), ("p3", "722511.0", "C", None, 3)], LINES)
    t1 = tempfile.mkdtemp(prefix="registry-")
    t2 = tempfile.mkdtemp(prefix="registry-")
    assert merge_registry(spark, a, t1) == 0
    assert merge_registry(spark, b, t1) == 1
    assert merge_registry(spark, b, t2) == 0
    assert merge_registry(spark, a, t2) == 1
    assert merge_registry(spark, a, t1) is None
    one = sorted(tuple(r) for r in read_registry(spark, t1).collect())
    two = sorted(tuple(r) for r in read_registry(spark, t2).collect())
    assert one == two == [("p1", " 722511", "A2", "m", 5), ("p2", None, "B", None, 2),
                          ("p3", "722511.0", "C", None, 3)]


def test_snapshot_versions_need_a_success_marker(spark):
    table = tempfile.mkdtemp(prefix="snap-")
    df = spark.createDataFrame([(1,)], "x int")
    snapshots.write_version(df, table, 0)
    os.makedirs(snapshots.version_path(table, 5))
    assert snapshots.committed_versions(spark, table) == [0]


REPORT = "category string, year int, date date, median bigint, low bigint, high bigint"


def test_report_folders_have_headers_even_when_empty(spark):
    # Made-up report rows.
    import datetime as dt
    rows = [("a", 2020, dt.date(2020, 1, 2), 3, 1, 5), ("a", 2019, dt.date(2020, 1, 3), 2, 0, 4)]
    report = spark.createDataFrame(rows, REPORT)
    prefix = os.path.join(tempfile.mkdtemp(prefix="report-"), "out")
    write_report_folders(report, prefix, ["a", "b"])
    text_a = open([os.path.join(prefix, "a", f) for f in os.listdir(os.path.join(prefix, "a"))
                   if f.endswith(".csv")][0]).read().splitlines()
    assert text_a == ["year,date,median,low,high", "2019,2020-01-03,2,0,4", "2020,2020-01-02,3,1,5"]
    text_b = [open(os.path.join(prefix, "b", f)).read() for f in os.listdir(os.path.join(prefix, "b"))
              if f.endswith(".csv")]
    assert text_b == ["year,date,median,low,high\n"]
    back = sorted(tuple(r) for r in read_report_folders(spark, prefix).collect())
    assert back == sorted(rows)
    with pytest.raises(FileExistsError):
        write_report_folders(report, prefix, ["a", "b"])
