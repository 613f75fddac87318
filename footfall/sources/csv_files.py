"""Readers of CSV deliveries: the place registry and weekly pattern files.

Deliveries are plain CSV with one header line per file, fields quoted with
``"`` where they hold a comma or quote, inner quotes doubled, and an empty
field meaning NULL.  Every reader passes a declared all-text schema, so no
inference pass runs and a header is dropped once per file however the file is
split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.parse import csv_field_count, parse_csv_fields, split_line_field
from footfall.sources.tables import PATTERN_COLUMNS, PLACE_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Positions the visit report reads from a weekly pattern line.
PATTERN_FIELDS = {"place_id": 0, "range_start": 12, "range_end": 13, "visits_by_day": 16}
DELIVERED_AT_FIELD = 22
PLACE_FIELDS = {"place_id": 0, "industry_code": 9}
PATTERN_HEADER = ",".join(PATTERN_COLUMNS)


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


PLACES_TEXT_SCHEMA = text_schema(PLACE_COLUMNS)
PATTERNS_TEXT_SCHEMA = text_schema(PATTERN_COLUMNS)


def _reader(spark: SparkSession, schema: T.StructType, recursive: bool):
    r = spark.read.schema(schema).options(**CSV_OPTIONS)
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    return r


def read_places_csv(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """All registry fields as text, quote-aware."""
    return _reader(spark, PLACES_TEXT_SCHEMA, recursive).csv(path)


def scan_places_csv(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """``place_id, industry_code`` of a registry CSV; a quoted comma shifts nothing."""
    return read_places_csv(spark, path, recursive).select("place_id", "industry_code")


def read_patterns_csv(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """All 23 weekly pattern fields as text from one or many files (glob or folder)."""
    return _reader(spark, PATTERNS_TEXT_SCHEMA, recursive).csv(path)


def scan_patterns_csv(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """The four fields the report uses, from many weekly pattern files as one table."""
    return read_patterns_csv(spark, path, recursive).select(*PATTERN_FIELDS)


def typed_patterns(text_rows: DataFrame) -> DataFrame:
    """Weekly pattern text rows with counts, dwell and delivery time typed."""
    out = text_rows
    for c in ("raw_visit_counts", "raw_visitor_counts"):
        out = out.withColumn(c, F.col(c).try_cast("bigint"))
    out = out.withColumn("median_dwell", F.col("median_dwell").try_cast("double"))
    return out.withColumn("delivered_at", F.try_to_timestamp(
        F.col("delivered_at"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def read_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Raw text lines (``value``) of the files, line breaks removed."""
    r = spark.read
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    return r.text(path)


def read_header(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """``line, n_fields`` of the first line of the deliveries.

    Every non-empty delivery starts with its header, and the first input split
    always starts at the beginning of a file, so the first non-empty line read
    is a header; one row is the feature.
    """
    first = read_lines(spark, path, recursive).where(F.length("value") > 0).limit(1)
    return first.select(F.col("value").alias("line"),
                        F.size(F.split("value", ",", -1)).cast("int").alias("n_fields"))


def data_lines(spark: SparkSession, path: str, header: str = PATTERN_HEADER,
               recursive: bool = False) -> DataFrame:
    """``place_id, line`` of every data line; all header lines are removed.

    A header is recognized by its text, so a file split into several tasks
    loses no data line, and header-only or empty files give nothing.
    """
    lines = read_lines(spark, path, recursive).where(F.col("value") != F.lit(header))
    lines = lines.where(F.length("value") > 0)
    return lines.select(F.substring_index("value", ",", 1).alias("place_id"),
                        F.col("value").alias("line"))


def split_place_line(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``field0`` and ``field9`` of registry lines split on every comma, quotes ignored."""
    return lines.withColumn("field0", split_line_field(line_col, PLACE_FIELDS["place_id"])) \
        .withColumn("field9", split_line_field(line_col, PLACE_FIELDS["industry_code"]))


def parse_pattern_line(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The report's four fields of weekly pattern lines, parsed quote-aware."""
    schema = ", ".join(f"`{c}` string" for c in PATTERN_COLUMNS)
    parsed = lines.withColumn("_f", parse_csv_fields(line_col, schema))
    return parsed.select(*[F.col("_f")[c].alias(c) for c in PATTERN_FIELDS])


def delivered_lines(content: str = "content") -> Column:
    """The data lines of a whole CSV delivery given as bytes, header and blank lines left out.

    Lines end in LF or CRLF, the last one perhaps in neither.  Bytes that are no
    UTF-8, as where a delivery was cut within a letter, become U+FFFD.
    """
    text = F.make_valid_utf8(F.col(content).cast("string"))
    lines = F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, r"\r\z", ""))
    after_header = F.slice(lines, F.lit(2), F.greatest(F.size(lines) - 1, F.lit(0)))
    return F.filter(after_header, lambda line: F.trim(line) != "")


def parse_delivered_lines(deliveries: DataFrame) -> DataFrame:
    """Every data line of whole CSV deliveries (``path, content``) as a weekly row.

    The 23 fields are typed as in :func:`typed_patterns`; ``path``, ``line`` and
    ``n_fields`` tell where a row comes from and whether it is complete.
    """
    schema = ", ".join(f"`{c}` string" for c in PATTERN_COLUMNS)
    lines = deliveries.select("path", F.explode(delivered_lines()).alias("line"))
    parsed = lines.select("*", csv_field_count("line").alias("n_fields"), parse_csv_fields("line", schema).alias("_f"))
    return typed_patterns(parsed.select("path", "line", "n_fields", "_f.*"))
