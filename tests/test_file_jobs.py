"""Archive, catalog and comparison jobs on the real tables, against brute force."""

import csv
import hashlib
import io
import json
import zipfile

import duckdb
import pytest

from footfall import jobs
from footfall.plans.report import visit_report
from tests.compare import assert_same, norm, sort_key, spark_rows
from tests.conftest import data_dir


def archives(folder):
    return duckdb.sql(f"select path, content from '{folder}/pattern_archives.parquet'").fetchall()


def readable(content):
    try:
        return zipfile.ZipFile(io.BytesIO(content)) if content else None
    except zipfile.BadZipFile:
        return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir() / request.param


def test_member_scan(spark, folder):
    want = []
    for path, content in archives(folder):
        z = readable(content)
        if z is None:
            continue
        for info in z.infolist():
            if not info.is_dir():
                body = z.read(info)
                want.append((path, info.filename, len(body), hashlib.md5(body).hexdigest()))
    assert_same(spark_rows(jobs.archive_member_scan(spark, str(folder))),
                sorted(want, key=sort_key), "archive_member_scan")


def brute_rows(folder):
    rows = []
    for path, content in archives(folder):
        z = readable(content)
        if z is None:
            continue
        for info in z.infolist():
            if info.is_dir() or not info.filename.endswith(".csv"):
                continue
            lines = list(csv.reader(io.StringIO(z.read(info).decode("utf-8"))))
            for f in lines[1:]:
                f = [v if v != "" else None for v in f]
                rows.append((path, info.filename, f[0], f[12], f[13], f[16], f[22]))
    return rows


def test_archive_rows(spark, folder):
    got = [r[:6] for r in spark_rows(jobs.archive_pattern_rows(spark, str(folder)))]
    want = sorted((tuple(r[:6]) for r in brute_rows(folder)), key=sort_key)
    assert sorted(got, key=sort_key) == want


def test_report_from_archives(spark, folder):
    rows = brute_rows(folder)
    schema = "place_id string, range_start string, range_end string, visits_by_day string"
    patterns = spark.createDataFrame([(r[2], r[3], r[4], r[5]) for r in rows], schema)
    places = jobs._places(spark, str(folder))
    assert_same(spark_rows(jobs.visit_report_from_archives(spark, str(folder))),
                spark_rows(visit_report(places, patterns)), "visit_report_from_archives")


def test_link_catalogs(spark, folder):
    want = []
    for path, text in duckdb.sql(f"select path, text from '{folder}/link_catalogs.parquet'").fetchall():
        try:
            pairs = json.loads(text, object_pairs_hook=lambda p: p, parse_float=str, parse_int=str)
        except ValueError:
            continue
        if not isinstance(pairs, list) or (pairs and not isinstance(pairs[0], tuple)):
            if pairs != []:
                continue
        for i, (k, v) in enumerate(pairs):
            want.append((path, i, k, v if v is None or isinstance(v, str) else json.dumps(v)))
    got = spark_rows(jobs.link_catalog_load(spark, str(folder)))
    assert got == sorted((tuple(norm(x) for x in r) for r in want), key=sort_key)


def test_profile_comparison_keeps_both_sides(spark):
    folder = str(data_dir() / "sf0.01")
    comp = {(r.group_id, r.year, r.date): r for r in jobs.report_profile_comparison(spark, folder).collect()}
    pop = jobs._report_with_groups(spark, folder, "population_int").collect()
    samp = jobs._report_with_groups(spark, folder, "sample_float").collect()
    assert set(comp) == {(r.group_id, r.year, r.date) for r in pop} | {(r.group_id, r.year, r.date) for r in samp}
    for r in pop:
        c = comp[(r.group_id, r.year, r.date)]
        assert (c.pop_median, c.pop_low, c.pop_high) == (r.median, r.low, r.high)
    for r in samp:
        c = comp[(r.group_id, r.year, r.date)]
        assert (c.samp_median, c.samp_low, c.samp_high) == (r.median, r.low, r.high)
