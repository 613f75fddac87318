"""Stream jobs: two waves of files with a stop in between equal one batch run."""

import datetime as dt
import os
import re
import tempfile

from footfall.operators.audit import quarantine
from footfall.operators.expand import daily_observations, grouped_patterns, rejected_rows, with_spans
from footfall.plans.report import visit_report
from footfall.sources.csv_files import PATTERN_HEADER
from footfall.streaming import incremental, ingest
from tests.test_golden import make_patterns, make_places, week

# Made-up registry and two waves of weekly rows.
PLACES = [("a", "722410"), ("b", "722410"), ("c", "445120"), ("d", "445120"), ("e", "999999")]
WAVE_1 = [("a", *week("2019-03-04"), "[1,2,3,4,5,6,7]"), ("b", *week("2019-03-04"), "[7,6,5,4,3,2,1]"),
          ("c", *week("2019-03-04"), "[1,2,]"), ("e", *week("2019-03-04"), "[9,9,9]")]
# A late restatement of an old week, a new week and an invalid row.
WAVE_2 = [("a", *week("2019-03-04"), "[10,10,10,10,10,10,10]"), ("d", *week("2019-03-11"), "[2,2,2,2,2,2,2]"),
          ("c", "bad", "2019-03-18T00:00:00-04:00", "[1]")]


def land(spark, rows, landing, name):
    df = make_patterns(spark, rows).coalesce(1)
    out = os.path.join(tempfile.mkdtemp(prefix="wave-"), name)
    df.write.parquet(out)
    for f in os.listdir(out):
        if f.endswith(".parquet"):
            os.replace(os.path.join(out, f), os.path.join(landing, f"{name}-{f}"))


def test_incremental_report_matches_batch_report(spark):
    places = make_places(spark, PLACES)
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    ckpt = tempfile.mkdtemp(prefix="progress-")
    land(spark, WAVE_1, landing, "w1")
    incremental.incremental_report(spark, places, landing, state, ckpt)
    land(spark, WAVE_2, landing, "w2")
    incremental.incremental_report(spark, places, landing, state, ckpt)
    incremental.incremental_report(spark, places, landing, state, ckpt)  # nothing new: no change
    got = sorted(tuple(r) for r in incremental.read_incremental_report(spark, state).collect())
    want = sorted(tuple(r) for r in visit_report(places, make_patterns(spark, WAVE_1 + WAVE_2)).collect())
    assert got == want
    reasons = sorted(r.reason for r in incremental.read_quarantine(spark, state).collect())
    assert reasons == ["range_start", "visits"]


def test_ingest_and_daily_store_keep_every_row_once(spark):
    places = make_places(spark, PLACES)
    landing = tempfile.mkdtemp(prefix="landing-")
    typed, bad = tempfile.mkdtemp(prefix="typed-"), tempfile.mkdtemp(prefix="bad-")
    store = tempfile.mkdtemp(prefix="store-")
    ck1, ck2 = tempfile.mkdtemp(prefix="p1-"), tempfile.mkdtemp(prefix="p2-")
    for rows, name in ((WAVE_1, "w1"), (WAVE_2, "w2")):
        land(spark, rows, landing, name)
        ingest.ingest_patterns(spark, landing, typed, bad, ck1, max_files_per_batch=1)
        incremental.daily_store(spark, places, landing, store, ck2, max_files_per_batch=1)
    assert ingest.read_batches(spark, typed, ingest.TYPED_SCHEMA).count() == 5
    assert ingest.read_batches(spark, bad, ingest.QUARANTINE_SCHEMA).count() == 2
    days = incremental.read_daily_store(spark, store)
    assert days.count() == 7 * 4
    assert {r.visit_date for r in days.collect()} >= {dt.date(2019, 3, 4), dt.date(2019, 3, 17)}


def forget_last_commit(checkpoint):
    """Make the last micro-batch look unfinished, as after a crash before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


def test_replayed_batches_count_once(spark):
    places = make_places(spark, PLACES)
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    typed, bad = tempfile.mkdtemp(prefix="typed-"), tempfile.mkdtemp(prefix="bad-")
    store = tempfile.mkdtemp(prefix="store-")
    ck_report, ck_ingest, ck_store = (tempfile.mkdtemp(prefix=p) for p in ("r-", "i-", "s-"))
    land(spark, WAVE_1, landing, "w1")
    land(spark, WAVE_2, landing, "w2")
    runs = [
        lambda: incremental.incremental_report(spark, places, landing, state, ck_report, max_files_per_batch=1),
        lambda: ingest.ingest_patterns(spark, landing, typed, bad, ck_ingest, max_files_per_batch=1),
        lambda: incremental.daily_store(spark, places, landing, store, ck_store, max_files_per_batch=1),
    ]
    for run in runs:
        run()
    for ck in (ck_report, ck_ingest, ck_store):
        assert forget_last_commit(ck) >= 1
    for run in runs:
        run()
    got = sorted(tuple(r) for r in incremental.read_incremental_report(spark, state).collect())
    want = sorted(tuple(r) for r in visit_report(places, make_patterns(spark, WAVE_1 + WAVE_2)).collect())
    assert got == want
    assert ingest.read_batches(spark, typed, ingest.TYPED_SCHEMA).count() == 5
    assert ingest.read_batches(spark, bad, ingest.QUARANTINE_SCHEMA).count() == 2
    assert incremental.read_daily_store(spark, store).count() == 7 * 4


def test_csv_deliveries_stream(spark):
    landing = tempfile.mkdtemp(prefix="csv-landing-")
    typed, bad = tempfile.mkdtemp(prefix="typed-"), tempfile.mkdtemp(prefix="bad-")
    ckpt = tempfile.mkdtemp(prefix="progress-")
    # Made-up CSV deliveries: one good row, one row with a broken list, per file.
    for j in range(2):
        good = [""] * 23
        good[0], good[11], good[12], good[13] = f"p{j}", "P00", "2019-03-04T00:00:00-05:00", "2019-03-11T00:00:00-05:00"
        good[16], good[21], good[22] = '"[1,2,3]"', f"weekly/{j}.csv", "2019-03-13T10:00:00Z"
        broken = list(good)
        broken[16] = '"[1,2,]"'
        with open(os.path.join(landing, f"delivery-{j}.csv"), "w") as fh:
            fh.write("\n".join([PATTERN_HEADER, ",".join(good), ",".join(broken)]) + "\n")
    ingest.ingest_patterns(spark, landing, typed, bad, ckpt, fmt="csv")
    rows = ingest.read_batches(spark, typed, ingest.TYPED_SCHEMA).collect()
    assert sorted(r.place_id for r in rows) == ["p0", "p1"]
    assert all(r.visits == [1, 2, 3] and r.week_start == dt.date(2019, 3, 4) for r in rows)
    assert rows[0].delivered_at is not None
    assert [r.reason for r in ingest.read_batches(spark, bad, ingest.QUARANTINE_SCHEMA).collect()] == ["visits", "visits"]


# Made-up rows with missing fields, an empty list, a repeated row and a week before the first day kept.
ODD_ROWS = [("a", *week("2019-03-04"), "[1,2,3]"), ("a", *week("2019-03-04"), "[1,2,3]"), ("b", *week("2019-03-04"), None),
            ("b", None, None, "[4]"), (None, *week("2019-03-04"), "[5]"), ("c", *week("2019-03-11"), "[]"),
            ("c", *week("2018-12-31"), "[6,7]"), ("c", *week("2018-01-01"), "[8]")]


def columns_read(query, capsys):
    """The columns that the last micro-batch of a stream took from its files."""
    capsys.readouterr()
    query.explain()
    return re.findall(r"(\w+)#", re.search(r"FileScan \w+ ?\[(.*?)\]", capsys.readouterr().out)[1])


def test_daily_store_reads_the_registry_once_and_few_columns(spark, capsys):
    lines_read = spark.sparkContext.accumulator(0)

    def counted(line):
        lines_read.add(1)
        return line

    registry = make_places(spark, PLACES)
    places = spark.createDataFrame(registry.rdd.map(counted), registry.schema)
    landing, store, checkpoint = (tempfile.mkdtemp(prefix=p) for p in ("landing-", "store-", "progress-"))
    for rows, name in ((ODD_ROWS, "w1"), (WAVE_2, "w2")):
        land(spark, rows, landing, name)
        query = incremental.daily_store(spark, places, landing, store, checkpoint)
        assert columns_read(query, capsys) == ["place_id", "range_start", "visits_by_day"]
    assert lines_read.value == len(PLACES)
    want = daily_observations(grouped_patterns(registry, make_patterns(spark, ODD_ROWS + WAVE_2)))
    got = incremental.read_daily_store(spark, store).select(want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_daily_store_of_csv_deliveries_with_short_lines(spark):
    # Made-up lines: one whole with a quoted comma, one cut off after the visits, one before them.
    fields = ["a", *[""] * 11, "2019-03-04T00:00:00-05:00", *[""] * 3, '"[1,2]"', *[""] * 6]
    fields[2] = '"Bar, the ""old"" one"'
    landing, store, checkpoint = (tempfile.mkdtemp(prefix=p) for p in ("landing-", "store-", "progress-"))
    with open(os.path.join(landing, "delivery.csv"), "w") as fh:
        fh.write("\n".join([PATTERN_HEADER, *(",".join(fields[:n]) for n in (23, 17, 13))]) + "\n")
    incremental.daily_store(spark, make_places(spark, PLACES), landing, store, checkpoint, fmt="csv")
    rows = incremental.read_daily_store(spark, store).collect()
    assert sorted((r.visit_date.day, r.visits) for r in rows) == [(4, 1), (4, 1), (5, 2), (5, 2)]


def test_incremental_report_of_odd_rows_reads_few_columns(spark, capsys):
    places = make_places(spark, PLACES)
    landing, state, checkpoint = (tempfile.mkdtemp(prefix=p) for p in ("landing-", "state-", "progress-"))
    for rows, name in ((ODD_ROWS, "w1"), (WAVE_2, "w2")):
        land(spark, rows, landing, name)
        query = incremental.incremental_report(spark, places, landing, state, checkpoint)
        assert columns_read(query, capsys) == ["place_id", "range_start", "visits_by_day", "feed_file", "delivered_at"]
    patterns = make_patterns(spark, ODD_ROWS + WAVE_2)
    got = incremental.read_incremental_report(spark, state).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, visit_report(places, patterns).collect()))
    quarantined = sorted((r.place_id, r.reason, r.raw_value) for r in incremental.read_quarantine(spark, state).collect())
    assert quarantined == [("b", "range_start", None), ("b", "visits", None), ("c", "range_start", "bad")]


def test_parsed_rows_are_not_parsed_again(spark):
    grouped = grouped_patterns(make_places(spark, PLACES), make_patterns(spark, ODD_ROWS + WAVE_2))
    spans = with_spans(grouped)
    assert with_spans(spans) is spans
    for step in (daily_observations, rejected_rows):
        first, again = (step(rows).drop("delivered_at").collect() for rows in (grouped, spans))
        assert sorted(map(str, first)) == sorted(map(str, again)) != []


def test_ingest_of_odd_rows_reads_few_columns(spark, capsys):
    landing, typed, bad, checkpoint = (tempfile.mkdtemp(prefix=p) for p in ("landing-", "typed-", "bad-", "progress-"))
    for rows, name in ((ODD_ROWS, "w1"), (WAVE_2, "w2")):
        land(spark, rows, landing, name)
        query = ingest.ingest_patterns(spark, landing, typed, bad, checkpoint)
        assert columns_read(query, capsys) == [
            "place_id", "panel", "range_start", "range_end", "visits_by_day", "feed_file", "delivered_at"]
    good = ingest.read_batches(spark, typed, ingest.TYPED_SCHEMA).collect()
    assert sorted((r.place_id or "", r.week_start.isoformat(), r.visits) for r in good) == [
        ("", "2019-03-04", [5]), ("a", "2019-03-04", [1, 2, 3]), ("a", "2019-03-04", [1, 2, 3]), ("a", "2019-03-04", [10] * 7),
        ("c", "2018-01-01", [8]), ("c", "2018-12-31", [6, 7]), ("c", "2019-03-11", []), ("d", "2019-03-11", [2] * 7)]
    want = quarantine(make_patterns(spark, ODD_ROWS + WAVE_2)).collect()
    got = ingest.read_batches(spark, bad, ingest.QUARANTINE_SCHEMA).collect()
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert sorted((r.place_id, r.reason) for r in got) == [("b", "range_start"), ("b", "visits"), ("c", "range_start")]
