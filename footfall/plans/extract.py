"""End-to-end file jobs: the sample extract and the report folder export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.categories import POPULATION_INT, category_names
from footfall.operators.sampling import keyed_sample
from footfall.sinks.files import read_report_folders, write_report_folders, write_single_csv
from footfall.sources.csv_files import read_patterns_csv


def sample_extract(spark: SparkSession, input_path: str, output_path: str,
                   fraction: float = 0.01, seed: int = 42, recursive: bool = False) -> str:
    """Cut a reproducible sample of many weekly pattern CSVs into one CSV file.

    All files are read in parallel with one header each (headers are never
    sampled); rows are kept by a hash of ``place_id | range_start | feed_file``,
    so verbatim repeats are kept or dropped together and the same input always
    gives the same sample.  The output is one part file with one header line.
    """
    rows = read_patterns_csv(spark, input_path, recursive)
    write_single_csv(keyed_sample(rows, fraction, seed), output_path)
    return output_path


def read_sample_extract(spark: SparkSession, path: str) -> DataFrame:
    return read_patterns_csv(spark, path).select("place_id", "range_start", "feed_file", "visits_by_day")


def export_report_folders(report: DataFrame, prefix: str, profile: str = POPULATION_INT) -> DataFrame:
    """Write the report as one CSV folder per category and return it read back."""
    names = [name for _, name in category_names(profile)]
    write_report_folders(report, prefix, names)
    value_type = "bigint" if profile == POPULATION_INT else "double"
    return read_report_folders(report.sparkSession, prefix, value_type)

