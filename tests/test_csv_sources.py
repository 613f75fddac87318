"""CSV deliveries: headers once per file, splits lose nothing, quotes honoured."""

import os
import tempfile


from footfall.functions.dates import zip_dates_visits
from footfall.plans.extract import read_sample_extract, sample_extract
from footfall.sources.csv_files import (
    PATTERN_HEADER, data_lines, read_header, scan_patterns_csv, scan_places_csv,
)
from footfall.sources.tables import PLACE_COLUMNS


def pattern_line(i):
    f = [""] * 23
    f[0], f[2], f[12], f[16], f[21] = f"p{i}", '"Diner, ""the"" best"', "2019-03-04T00:00:00-05:00", '"[1,2]"', "weekly/x.csv"
    return ",".join(f)


def write_files(folder, n_files, rows_per_file):
    os.makedirs(folder, exist_ok=True)
    k = 0
    for j in range(n_files):
        with open(os.path.join(folder, f"part-{j}.csv"), "w") as fh:
            fh.write(PATTERN_HEADER + "\n")
            for _ in range(rows_per_file):
                fh.write(pattern_line(k) + "\n")
                k += 1
    with open(os.path.join(folder, "header-only.csv"), "w") as fh:
        fh.write(PATTERN_HEADER + "\n")
    open(os.path.join(folder, "empty.csv"), "w").close()
    return k


def test_split_files_lose_no_row_and_keep_no_header(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "in")
    n = write_files(folder, 3, 400)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = scan_patterns_csv(spark, folder)
        assert rows.rdd.getNumPartitions() > 3
        got = rows.collect()
        lines = data_lines(spark, folder).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == n == lines
    assert sorted(r.place_id for r in got) == sorted(f"p{i}" for i in range(n))
    assert all(r.visits_by_day == "[1,2]" and r.range_end is None for r in got)
    header = read_header(spark, folder).first()
    assert header.line == PATTERN_HEADER and header.n_fields == 23


def test_registry_scan_is_quote_aware(spark):
    folder = tempfile.mkdtemp(prefix="places-")
    # Made-up registry lines: a quoted comma before the code, a code with a leading space.
    lines = [",".join(PLACE_COLUMNS),
             'a,,"Cafe, Inc.",,,,,1.0,2.0,722511,,,,,,,,1',
             'b,,Plain,,,,,1.0,2.0, 445110,,,,,,,,2',
             'c,,"Say ""hi""",,,,,,,,,,,,,,,3']
    with open(os.path.join(folder, "places.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = sorted(tuple(r) for r in scan_places_csv(spark, folder).collect())
    assert got == [("a", "722511"), ("b", " 445110"), ("c", None)]


def test_full_sample_keeps_every_row_once_with_one_header(spark):
    base = tempfile.mkdtemp(prefix="sample-")
    n = write_files(os.path.join(base, "in"), 4, 50)
    out = os.path.join(base, "out")
    sample_extract(spark, os.path.join(base, "in"), out, fraction=1.0)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1
    text = open(os.path.join(out, parts[0])).read().splitlines()
    assert text[0] == PATTERN_HEADER and text.count(PATTERN_HEADER) == 1
    assert read_sample_extract(spark, out).count() == n


def test_zip_dates_visits_stops_at_the_shorter(spark):
    df = spark.createDataFrame([([1, 2, 3], [7, 8])], "d array<int>, v array<int>")
    pairs = df.select(zip_dates_visits("d", "v").alias("z")).first().z
    assert [(p["date"], p["visits"]) for p in pairs] == [(1, 7), (2, 8)]
