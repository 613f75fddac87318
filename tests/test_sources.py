"""Zip archives and JSON link catalogs, checked against the standard library."""

import hashlib
import io
import zipfile

from footfall.sources.archives import archive_pattern_rows, archive_status_counts, member_scan
from footfall.sources.catalogs import invalid_catalogs, load_catalogs
from footfall.sources.csv_files import PATTERN_HEADER


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buf.getvalue()


def pattern_line(place, start, end, visits, delivered):
    fields = [""] * 23
    fields[0], fields[2], fields[12], fields[13] = place, '"Cafe, ""Inc."""', start, end
    fields[16], fields[22] = visits, delivered
    return ",".join(fields)


# Made-up deliveries: two good archives, a truncated one and an empty file.
CSV_A = "\n".join([PATTERN_HEADER,
                   pattern_line("p1", "2019-03-04T00:00:00-05:00", "2019-03-11T00:00:00-05:00",
                                '"[1,2,3]"', "2019-03-13T10:00:00Z"),
                   pattern_line("p2", "", "2019-03-11T00:00:00-05:00", '"[4]"', "2019-03-13T10:00:00Z")]) + "\n"
GOOD = make_zip([("weekly/", b""), ("weekly/a.csv", CSV_A.encode()), ("README.txt", b"notes")])
SECOND = make_zip([("b.CSV", (PATTERN_HEADER + "\r\n").encode())])
ARCHIVES = [("d/1.zip", GOOD), ("d/2.zip", SECOND), ("d/3.zip", GOOD[:40]), ("d/4.zip", b"")]


def archives_df(spark):
    return spark.createDataFrame(ARCHIVES, "path string, content binary")


def test_member_scan_matches_zipfile(spark):
    got = sorted(tuple(r) for r in member_scan(archives_df(spark)).collect())
    want = []
    for path, data in ARCHIVES[:2]:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            for info in z.infolist():
                if not info.is_dir():
                    body = z.read(info)
                    want.append((path, info.filename, len(body), hashlib.md5(body).hexdigest()))
    assert got == sorted(want)


def test_unreadable_and_empty_archives_are_counted(spark):
    counts = {r.status: r.archives for r in archive_status_counts(archives_df(spark)).collect()}
    assert counts == {"ok": 2, "unreadable": 1, "empty": 1}


def test_csv_members_parse_quote_aware(spark):
    rows = archive_pattern_rows(archives_df(spark)).collect()
    assert len(rows) == 2
    by_place = {r.place_id: r for r in rows}
    assert by_place["p1"].visits_by_day == "[1,2,3]"
    assert by_place["p1"].range_start == "2019-03-04T00:00:00-05:00"
    assert by_place["p2"].range_start is None
    assert by_place["p1"].delivered_at.isoformat().startswith("2019-03-13T10:00")
    assert by_place["p1"].member == "weekly/a.csv"


# Made-up catalogs: repeated title, escapes, numbers, null, bad JSON.
CATALOGS = [
    ("c/1.json", '\n {"Week 1: Intro ":"s/abc%29x.mp4?", "T\\u00e9l\\u00e9":"x", "Week 1: Intro ":"y",'
                 ' "n": 12.50, "z": null, "q": "say \\"hi\\""}\n'),
    ("c/2.json", "{}"),
    ("c/3.json", '{"a":"b",}'),
    ("c/4.json", '{"a":"b"'),
    ("c/5.json", '["a"]'),
]


def test_catalog_members_in_text_order(spark):
    files = spark.createDataFrame(CATALOGS, "path string, text string")
    rows = sorted(tuple(r) for r in load_catalogs(files).collect())
    assert rows == [
        ("c/1.json", 0, "Week 1: Intro ", "s/abc%29x.mp4?"),
        ("c/1.json", 1, "Télé", "x"),
        ("c/1.json", 2, "Week 1: Intro ", "y"),
        ("c/1.json", 3, "n", "12.50"),
        ("c/1.json", 4, "z", None),
        ("c/1.json", 5, "q", 'say "hi"'),
    ]
    bad = sorted(r.path for r in invalid_catalogs(files).collect())
    assert bad == ["c/3.json", "c/4.json", "c/5.json"]
