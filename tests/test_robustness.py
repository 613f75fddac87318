"""Single odd inputs must not stop or distort a job. All inputs are made up for the tests."""

import io
import math
import os
import statistics
import tempfile
import time
import zipfile

import pytest
from pyspark.sql import functions as F

from footfall import session
from footfall.functions.parse import parse_visit_array
from footfall.operators.categories import classify_places, place_group_lookup
from footfall.operators.expand import attach_group, known_place_patterns
from footfall.operators.padded import padded_statistics
from footfall.sources.archives import archive_status_counts, member_lines, member_scan
from footfall.sources.catalogs import load_catalogs
from footfall.sources.csv_files import PATTERN_HEADER
from footfall.sources.tables import PLACE_COLUMNS
from footfall.streaming import incremental, ingest
from tests.test_golden import make_places, week
from tests.test_streaming import PLACES, WAVE_1, WAVE_2, land


def test_files_stamped_long_ago_are_read(spark):
    places, landing = make_places(spark, PLACES), tempfile.mkdtemp(prefix="landing-")
    typed, bad, state, store, *checkpoints = (tempfile.mkdtemp(prefix="late-") for _ in range(7))
    for rows, name, age_days in ((WAVE_1, "w1", 0), (WAVE_2, "w2", 30)):
        before = set(os.listdir(landing))
        land(spark, rows, landing, name)
        for file in set(os.listdir(landing)) - before:
            stamp = time.time() - 86400 * age_days
            os.utime(os.path.join(landing, file), (stamp, stamp))
        ingest.ingest_patterns(spark, landing, typed, bad, checkpoints[0])
        incremental.daily_store(spark, places, landing, store, checkpoints[1])
        incremental.incremental_report(spark, places, landing, state, checkpoints[2])
    assert ingest.read_batches(spark, typed, ingest.TYPED_SCHEMA).count() == 5
    assert incremental.read_daily_store(spark, store).count() == 28
    assert incremental.read_quarantine(spark, state).count() == 2


@pytest.mark.parametrize("profile", ["population_int", "sample_float"])
def test_line_ten_of_a_csv_registry_comes_after_line_nine(spark, profile):
    from footfall.__main__ import run_report

    base = tempfile.mkdtemp(prefix="job-")
    with open(f"{base}/places.csv", "w") as file:
        file.write(",".join(PLACE_COLUMNS) + "\n")
        file.writelines(f"a,,,,,,,,,{code},,,,,,,,{line}\n" for line, code in ((9, "722410"), (10, "445110")))
    start, end, _ = (*week("2019-03-04"), None)[:3]
    fields = [""] * 23
    fields[0], fields[12], fields[13], fields[16] = "a", start, end, '"[4,4]"'
    with open(f"{base}/weekly.csv", "w") as file:
        file.write(PATTERN_HEADER + "\n" + ",".join(fields) + "\n")
    run_report(spark, f"{base}/out", f"{base}/places.csv", f"{base}/weekly.csv", profile)
    rows = {name: spark.read.option("header", True).csv(f"{base}/out/{name}").count()
            for name in ("drinking_places", "supermarkets_except_convenience_stores")}
    assert rows == {"drinking_places": 0, "supermarkets_except_convenience_stores": 2}


def test_hot_place_is_split_when_the_lookup_is_too_big_to_broadcast(spark):
    lookup = place_group_lookup(classify_places(make_places(spark, [(f"p{i}", "445110") for i in range(500)])))
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 2 == 0, "p7").otherwise(F.concat(F.lit("p"), F.col("id") % 500)).alias("place_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("range_start"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2m",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        for join in (attach_group, known_place_patterns):
            joined = join(rows, lookup, broadcast_budget=10)
            assert len(joined.collect()) == 400_000
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_long_visit_lists_and_faulty_ones(spark):
    good = {"[" + ", ".join(["12"] * 20_000) + "]": 20_000, "[]": 0, " [ ] ": 0, "[-0,0,-7]": 3, "[ 1 ,\n2 ]": 2}
    faulty = ["[1,2,]", "[,1]", "[,]", "[1 2]", "[01]", "[-01]", "[--1]", "[1-2]", "[- 1]", "[-]", "[1.0]", "[1][2]",
              "[[1]]", "(1)", "", "[1", "1]", "[1,,2]", "[1, ,2]", "[9223372036854775808]", "[1]\u0085", "[1]\u2028"]
    rows = spark.createDataFrame([(text,) for text in [*good, *faulty]], "text string")
    got = {r.text: r.n for r in rows.select("text", F.size(parse_visit_array("text")).alias("n")).collect()}
    assert got == {**good, **dict.fromkeys(faulty)} or got == {**good, **dict.fromkeys(faulty, -1)}


def test_deviation_of_any_count(spark):
    huge = 9 * 10**18
    day = "2019-03-04"
    daily = spark.createDataFrame([(0, day, huge), (0, day, huge - 5), (1, day, 3), (1, day, 9), (2, day, -huge)],
                                  "group_id int, visit_date string, visits long")
    sizes = spark.createDataFrame([(0, 12), (1, 2), (2, 1)], "group_id int, group_size long")
    got = {r.group_id: r.sd for r in padded_statistics(daily, sizes).collect()}
    mean = (2 * huge - 5) / 12
    assert got[0] == pytest.approx(math.sqrt(((huge - mean) ** 2 * 2 + 10 * mean**2) / 12), rel=1e-12)
    assert got[1] == 3.0 and got[2] == 0.0


def test_deviation_of_close_large_counts(spark):
    cases = [[999_999_999, 1_000_000_001], [10**9 - 1, 10**9, 10**9 + 1] * 50, [5 * 10**12 - 3, 5 * 10**12 + 3]]
    daily = spark.createDataFrame([(i, "2019-03-04", v) for i, values in enumerate(cases) for v in values],
                                  "group_id int, visit_date string, visits long")
    sizes = spark.createDataFrame([(i, 1) for i in range(len(cases))], "group_id int, group_size long")
    got = {r.group_id: r.sd for r in padded_statistics(daily, sizes).collect()}
    assert got == {i: pytest.approx(statistics.pstdev(values), rel=1e-12) for i, values in enumerate(cases)}


def test_good_members_of_a_damaged_archive_are_used(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for name in ("a.csv", "bad.csv", "c.csv"):
            z.writestr(name, "header\n" + name * 50)
    data = bytearray(buffer.getvalue())
    with zipfile.ZipFile(buffer) as z:
        info = z.getinfo("bad.csv")
    begin = info.header_offset + 30 + len("bad.csv")
    wrong_bytes = bytes(data[:begin]) + b"\xff" * 6 + bytes(data[begin + 6:])
    entry = data.rindex(b"bad.csv") - 46
    wrong_sum, new_version = bytearray(data), bytearray(data)
    wrong_sum[entry + 16] ^= 255
    new_version[entry + 6] = 99
    archives = spark.createDataFrame([("x", wrong_bytes), ("y", bytes(wrong_sum)), ("z", bytes(new_version)), ("ok", bytes(data))],
                                     "path string, content binary")
    members = {(r.archive, r.member) for r in member_scan(archives).collect()}
    assert {m for a, m in members if a == "ok"} == {"a.csv", "bad.csv", "c.csv"}
    for archive in "xy":
        assert {m for a, m in members if a == archive} == {"a.csv", "c.csv"}
    assert {r.member for r in member_lines(archives).where("archive = 'x'").collect()} == {"a.csv", "c.csv"}
    counts = {r.status: r.archives for r in archive_status_counts(archives).collect()}
    assert counts == {"ok": 1, "damaged": 2, "unreadable": 1}


def test_a_damaged_lzma_member_is_counted(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_LZMA) as z:
        z.writestr("bad.csv", "header\n" * 50)
        z.writestr("good.csv", "header\n" * 50)
    data = bytearray(buffer.getvalue())
    begin = 30 + len("bad.csv") + 9  # past the header and the decoder's settings
    data[begin:begin + 12] = b"\xff" * 12
    archives = spark.createDataFrame([("x", bytes(data))], "path string, content binary")
    assert [r.member for r in member_scan(archives).collect()] == ["good.csv"]
    assert [(r.status, r.archives) for r in archive_status_counts(archives).collect()] == [("damaged", 1)]


def test_unpaired_escapes_do_not_stop_the_catalogs(spark):
    files = spark.createDataFrame([("c", r'{"half \ud83d title": "x\ude00", "whole 😀": "y"}')], "path string, text string")
    assert [(r.title, r.locator) for r in load_catalogs(files).orderBy("position").collect()] == [
        ("half � title", "x�"), ("whole \U0001f600", "y")]


def test_empty_batches_can_be_read_back(spark):
    landing, typed, bad, checkpoint = (tempfile.mkdtemp(prefix="clean-") for _ in range(4))
    land(spark, WAVE_1[:1], landing, "w1")
    ingest.ingest_patterns(spark, landing, typed, bad, checkpoint)
    assert ingest.read_batches(spark, typed, ingest.TYPED_SCHEMA).count() == 1
    assert ingest.read_batches(spark, bad, ingest.QUARANTINE_SCHEMA).count() == 0


@pytest.mark.parametrize("master, allowed", [("local[4]", True), ("local", True), ("yarn", False), ("spark://a:7077", False),
                                             ("local-cluster[2,1,1024]", False)])
def test_a_cluster_needs_a_shared_scratch_folder(master, allowed):
    class Session:
        """A session without any scratch setting, on the given master."""
        def __init__(self):
            self.values, self.folder, self.master = {}, None, master
            self.sparkContext = self.conf = self
        def getConf(self):
            return self
        def get(self, key, default=None):
            return self.values.get(key, default)
        def set(self, key, value):
            self.values[key] = value
        def getCheckpointDir(self):
            return self.folder
        def setCheckpointDir(self, folder):
            self.folder = folder

    if allowed:
        assert os.path.isdir(session.ensure_checkpoint_dir(Session()))
    else:
        with pytest.raises(RuntimeError):
            session.ensure_checkpoint_dir(Session())
