"""The command-line report job: invalid rows, group sizes by id, output layout."""

import os
import tempfile

import pytest

from footfall.__main__ import InvalidRowsError, run_report
from footfall.plans.report import visit_report
from footfall.sources.csv_files import PATTERN_HEADER
from footfall.sources.tables import PLACE_COLUMNS
from tests.test_golden import make_patterns, make_places, week


def write_inputs(base, patterns):
    """Made-up registry and weekly CSV deliveries for the job."""
    places_csv = os.path.join(base, "places.csv")
    with open(places_csv, "w") as fh:
        fh.write(",".join(PLACE_COLUMNS) + "\n")
        for pid, code, rec in (("a", "452210", 1), ("b", "722410", 2), ("c", "722410", 3)):
            fh.write(f"{pid},,,,,,,,,{code},,,,,,,,{rec}\n")
    folder = os.path.join(base, "weekly")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as fh:
        fh.write(PATTERN_HEADER + "\n")
        for pid, start, visits in patterns:
            f = [""] * 23
            f[0], f[12], f[16] = pid, start, f'"{visits}"'
            fh.write(",".join(f) + "\n")
    return places_csv, folder


def test_invalid_rows_stop_the_job_unless_skipped(spark):
    base = tempfile.mkdtemp(prefix="job-")
    places, weekly = write_inputs(base, [("a", "2019-03-04T00:00:00-05:00", "[1,2,]"),
                                         ("b", "2019-03-04T00:00:00-05:00", "[4,4]"),
                                         ("x", "bad", "[1]")])
    with pytest.raises(InvalidRowsError):
        run_report(spark, os.path.join(base, "out1"), places, weekly)
    assert not os.path.exists(os.path.join(base, "out1"))
    assert run_report(spark, os.path.join(base, "out2"), places, weekly, skip_invalid=True) == 1
    folders = sorted(os.listdir(os.path.join(base, "out2")))
    assert len(folders) == 9 and "drinking_places" in folders
    with pytest.raises(FileExistsError):
        run_report(spark, os.path.join(base, "out2"), places, weekly, skip_invalid=True)


def test_group_sizes_are_joined_by_group_not_position(spark):
    # Only groups 0 and 2 have stores; group 2 must use its own size (2).
    places = make_places(spark, [("a", "452210"), ("b", "722410"), ("c", "722410")])
    patterns = make_patterns(spark, [("b", *week("2019-03-04"), "[8]")])
    rows = visit_report(places, patterns).collect()
    assert [(r.category, r.median, r.low, r.high) for r in rows] == [("drinking_places", 4, 0, 8)]
