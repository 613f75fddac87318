"""Command-line jobs.

``python -m footfall report OUTPUT_PREFIX --places PATH --patterns GLOB``
    Writes the category-day visit report as one CSV folder per category
    (``OUTPUT_PREFIX/<category>``, header ``year,date,median,low,high``, rows
    by year and date).  Inputs are read with declared schemas, one header per
    file.  Weekly rows of grouped places whose visit list or dates do not
    parse are counted; the job stops unless ``--skip-invalid`` is given.
    Refuses to overwrite an existing output prefix.  ``--format zip`` reads
    the weekly rows from the CSV members of zip deliveries; archives that do
    not open are skipped and counted.

``python -m footfall sample INPUT_GLOB OUTPUT --fraction 0.01 --seed 42``
    Cuts a reproducible sample of weekly pattern CSVs into one CSV file with
    one header line.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.categories import POPULATION_INT, PROFILES, category_names
from footfall.operators.expand import grouped_patterns, invalid_rows
from footfall.plans.extract import sample_extract
from footfall.plans.report import visit_report
from footfall.session import build_session
from footfall.sinks.files import path_exists, write_report_folders
from footfall.sources.archives import archive_pattern_rows, archive_status_counts, read_binary_files
from footfall.sources.csv_files import read_patterns_csv, read_places_csv
from footfall.sources.tables import read_places, read_weekly_patterns


class InvalidRowsError(RuntimeError):
    """Weekly rows of grouped places that give no observation."""


def _numbered(places: DataFrame) -> DataFrame:
    """A registry read as text, with its line numbers as numbers: 10 comes after 9."""
    return places.withColumn("record_no", F.col("record_no").try_cast("bigint"))


def load_inputs(spark: SparkSession, places: str, patterns: str, fmt: str) -> tuple[DataFrame, DataFrame]:
    """Registry and weekly rows; ``zip`` reads CSV members of zip deliveries."""
    if fmt == "csv":
        return _numbered(read_places_csv(spark, places)), read_patterns_csv(spark, patterns)
    if fmt == "zip":
        return _numbered(read_places_csv(spark, places)), archive_pattern_rows(read_binary_files(spark, patterns))
    return read_places(spark, places), read_weekly_patterns(spark, patterns)


def count_invalid(places: DataFrame, patterns: DataFrame, profile: str) -> int:
    """Weekly rows of grouped places whose fields do not parse under ``profile``."""
    grouped = grouped_patterns(places, patterns.select(
        "place_id", "range_start", "range_end", "visits_by_day"))
    return invalid_rows(grouped, profile).count()


def run_report(spark: SparkSession, output: str, places_path: str, patterns_path: str,
               profile: str = POPULATION_INT, fmt: str = "csv", skip_invalid: bool = False) -> int:
    """The report job; returns the number of invalid rows that were skipped."""
    if path_exists(spark, output):
        raise FileExistsError(f"output path already exists: {output}")
    places, patterns = load_inputs(spark, places_path, patterns_path, fmt)
    invalid = count_invalid(places, patterns, profile)
    if invalid and not skip_invalid:
        raise InvalidRowsError(
            f"{invalid} weekly rows of grouped places do not parse; rerun with --skip-invalid to skip them")
    report = visit_report(places, patterns, profile)
    write_report_folders(report, output, [name for _, name in category_names(profile)])
    return invalid


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="write the category-day visit report")
    rep.add_argument("output")
    rep.add_argument("--places", required=True, help="place registry file or folder")
    rep.add_argument("--patterns", required=True, help="weekly pattern files (glob or folder)")
    rep.add_argument("--profile", choices=PROFILES, default=POPULATION_INT)
    rep.add_argument("--format", choices=("csv", "parquet", "zip"), default="csv",
                     help="csv files, parquet tables, or zip archives of CSV files (registry as CSV)")
    rep.add_argument("--skip-invalid", action="store_true")

    smp = sub.add_parser("sample", help="cut a reproducible sample into one CSV file")
    smp.add_argument("input")
    smp.add_argument("output")
    smp.add_argument("--fraction", type=float, default=0.01)
    smp.add_argument("--seed", type=int, default=42)

    for p in (rep, smp):
        p.add_argument("--master", default=None, help="Spark master; default: spark-submit's")
        p.add_argument("--shuffle-partitions", type=int, default=2000,
                       help="initial shuffle partitions; adaptive execution coalesces small ones")

    args = parser.parse_args(argv)
    spark = build_session(args.master, args.shuffle_partitions)
    if args.command == "report":
        skipped = run_report(spark, args.output, args.places, args.patterns, args.profile,
                             args.format, args.skip_invalid)
        if args.format == "zip":
            for row in archive_status_counts(read_binary_files(spark, args.patterns)).orderBy("status").collect():
                print(f"archives {row.status}: {row.archives}", file=sys.stderr)
        if skipped:
            print(f"skipped {skipped} invalid weekly rows of grouped places", file=sys.stderr)
    else:
        sample_extract(spark, args.input, args.output, args.fraction, args.seed)
    return 0


if __name__ == "__main__":
    sys.exit(main())
