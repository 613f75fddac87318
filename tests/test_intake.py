"""Whole CSV deliveries as a stream, and the account of all deliveries."""

import csv
import datetime as dt
import io
import json
import os
import tempfile
import zipfile

from pyspark.sql import Observation

from footfall.sources import tables
from footfall.sources.intake import audit_deliveries
from footfall.streaming import ingest

HEADER = ",".join(tables.PATTERN_COLUMNS)


def data_line(place, visits="[1,2]", start="2020-03-02T00:00:00-05:00", name="A, B \"q\""):
    values = {"place_id": place, "location_name": name, "range_start": start, "range_end": "2020-03-09T00:00:00-05:00",
              "visits_by_day": visits, "feed_file": "landing/x.csv", "delivered_at": "2020-03-10T00:00:00Z"}
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow([values.get(c, "") for c in tables.PATTERN_COLUMNS])
    return out.getvalue()


# Made-up deliveries; the cut-off lines stand for interrupted transfers.
WAVES = [
    [("lf", "\n".join([HEADER, data_line("a"), data_line("b", "[1,"), data_line("c"), ""]).encode()),
     ("crlf", "\r\n".join([HEADER, data_line("d"), data_line("d")]).encode()), ("empty", b""), ("header", HEADER.encode())],
    [("cut", "\n".join([HEADER, data_line("e"), data_line("f")[:60]]).encode()),
     ("cut letter", "\n".join([HEADER, data_line("g"), data_line("h", name="é")]).encode().partition(b"\xa9")[0]),
     ("cut at the end", "\n".join([HEADER, data_line("i"), data_line("j")[:-4]]).encode()),
     ("again", "\n".join([HEADER, "", data_line("a"), data_line("k", start="soon")]).encode())],
]


def test_every_line_lands_or_is_quarantined_once(spark):
    base = tempfile.mkdtemp(prefix="csv-stream-")
    landing, typed, quarantine, checkpoint = (os.path.join(base, x) for x in ("landing", "typed", "quarantine", "checkpoint"))
    for day, wave in enumerate(WAVES):
        rows = [(path, dt.datetime(2020, 3, 1 + day), len(content), bytearray(content)) for path, content in wave]
        spark.createDataFrame(rows, tables.DELIVERIES_SCHEMA).repartition(2).write.mode("append").parquet(landing)
        for _ in range(2):  # the second start finds nothing new
            ingest.ingest_csv_deliveries(spark, landing, typed, quarantine, checkpoint, max_files_per_batch=1)
    good = ingest.read_batches(spark, typed, ingest.TYPED_SCHEMA).collect()
    assert sorted(r.place_id for r in good) == ["a", "a", "c", "d", "d", "e", "g", "i"]
    assert {(r.week_start, tuple(r.visits), r.feed_file, r.delivered_at) for r in good} == {
        (dt.date(2020, 3, 2), (1, 2), "landing/x.csv", dt.datetime(2020, 3, 10))}
    bad = ingest.read_batches(spark, quarantine, ingest.QUARANTINE_SCHEMA).collect()
    assert sorted((r.place_id, r.reason) for r in bad) == [
        ("b", "visits"), ("f", "fields"), ("h", "fields"), ("j", "delivered_at"), ("k", "range_start")]
    assert {r.place_id: (r.feed_file, r.raw_value) for r in bad if r.place_id in "bfjk"} == {
        "b": ("landing/x.csv", "[1,"), "f": ("cut", data_line("f")[:60]),
        "j": ("cut at the end", data_line("j")[:-4]), "k": ("landing/x.csv", "soon")}


def plain_audit(archives, deliveries, catalogs):
    for r in archives:
        try:
            with zipfile.ZipFile(io.BytesIO(r.content)) as z:
                members = [m for m in z.infolist() if not m.is_dir()]
                yield "pattern_archives", r.path, "read", len(members), 0
        except zipfile.BadZipFile:
            yield "pattern_archives", r.path, "unreadable" if r.content else "empty", 0, 0
    for r in deliveries:
        rows = [row for row in csv.reader(io.StringIO(r.content.decode("utf-8", "replace"), newline="")) if row][1:]
        yield "csv_deliveries", r.path, "read" if r.content else "empty", len(rows), sum(len(row) < 23 for row in rows)
    for r in catalogs:
        try:
            members = json.loads(r.text, object_pairs_hook=lambda pairs: pairs)
            yield "link_catalogs", r.path, "read", len(members), 0
        except ValueError:
            yield "link_catalogs", r.path, "unreadable" if r.text.strip() else "empty", 0, 0


def test_audit_accounts_for_every_delivery(spark, tables):
    from footfall.sources.tables import read_csv_deliveries, read_link_catalogs, read_pattern_archives

    folder = tables / "sf0.1"
    inputs = (read_pattern_archives(spark, f"{folder}/pattern_archives.parquet"),
              read_csv_deliveries(spark, f"{folder}/csv_deliveries.parquet"),
              read_link_catalogs(spark, f"{folder}/link_catalogs.parquet"))
    counts = Observation()
    got = [tuple(r) for r in audit_deliveries(*inputs, counts).collect()]
    expected = list(plain_audit(*(table.collect() for table in inputs)))
    assert sorted(got) == sorted(expected)
    for name, number in counts.get.items():
        assert number == sum(f"{source} {outcome}" == name for source, _, outcome, *_ in expected)
    assert sum(counts.get.values()) == len(expected)


def test_audit_of_damaged_and_blank_deliveries(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("folder/", "")
        z.writestr("a.csv", "some text")
        z.writestr("b.csv", "more text")
    damaged = buffer.getvalue().replace(b"some text", b"same text")
    listing = lambda *rows: spark.createDataFrame([(p, None, 0, c) for p, c in rows], tables.DELIVERIES_SCHEMA)
    catalogs = spark.createDataFrame([("blank", " \n"), ("list", "[1]"), ("twice", '{"t": 1, "t": 2}'), ("none", None)],
                                     tables.LINK_CATALOGS_SCHEMA)
    got = {tuple(r)[1:] for r in audit_deliveries(listing(("zip", damaged), ("nothing", None)), listing(("no rows", HEADER.encode())),
                                                  catalogs).collect()}
    assert got == {("zip", "read", 2, 1), ("nothing", "empty", 0, 0), ("no rows", "read", 0, 0), ("blank", "empty", 0, 0),
                   ("list", "unreadable", 0, 0), ("twice", "read", 2, 0), ("none", "empty", 0, 0)}
