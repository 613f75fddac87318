"""The float report as files, and both profiles computed in one pass."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from footfall import jobs
from footfall.functions.text import plain_decimal


def test_plain_decimals_read_back_unchanged(spark):
    values = [0.0, 3.0, 12.5, 12345678.0, 1.2345678912345678e9, 9.2e18, 1e7, 0.1, 1.5e-4, 1.2345e-7, -2.5e8, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_decimal(F.col("v")).alias("t"))
    for value, text in rows.collect():
        assert (value is None) == (text is None)
        assert text is None or (float(text) == value and "E" not in text and text.split(".")[1])


def test_float_folders_equal_the_report(spark, tables):
    folder, out = str(tables / "sf0.001"), os.path.join(tempfile.mkdtemp(prefix="job-"), "out")
    back = sorted(map(str, jobs.visit_report_sample_float_folders(spark, folder, out).collect()))
    assert back == sorted(map(str, jobs.visit_report_sample_float(spark, folder).collect()))
    assert len([name for name in os.listdir(out) if not name.startswith(".")]) == 9
    with pytest.raises(FileExistsError):
        jobs.visit_report_sample_float_folders(spark, folder, out)


def test_comparison_equals_the_two_reports(spark, tables):
    folder = str(tables / "sf0.01")
    side = {}
    for name, profile in (("pop", "population_int"), ("samp", "sample_float")):
        rows = jobs._report_with_groups(spark, folder, profile).collect()
        side[name] = {(r.group_id, r.year, r.date): (r.median, r.low, r.high) for r in rows}
    none = (None, None, None)
    expected = {key: (*side["pop"].get(key, none), *side["samp"].get(key, none)) for key in side["pop"] | side["samp"]}
    got = jobs.report_profile_comparison(spark, folder).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected and len(got) == len(expected)
