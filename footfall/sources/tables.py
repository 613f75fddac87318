"""Declared schemas and readers of the parquet tables.

Readers take the table's path (file or folder) and always pass the declared
schema, so no job depends on inference and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType()

PLACES_SCHEMA = T.StructType([
    T.StructField("place_id", S), T.StructField("parent_place_id", S),
    T.StructField("location_name", S), T.StructField("brand_ids", S),
    T.StructField("brands", S), T.StructField("top_category", S),
    T.StructField("sub_category", S), T.StructField("latitude", D),
    T.StructField("longitude", D), T.StructField("industry_code", S),
    T.StructField("street_address", S), T.StructField("city", S),
    T.StructField("region", S), T.StructField("postal_code", S),
    T.StructField("phone_number", S), T.StructField("open_hours", S),
    T.StructField("category_tags", T.ArrayType(S)), T.StructField("record_no", L),
])

WEEKLY_PATTERNS_SCHEMA = T.StructType([
    T.StructField("place_id", S), T.StructField("parent_place_id", S),
    T.StructField("location_name", S), T.StructField("street_address", S),
    T.StructField("city", S), T.StructField("region", S),
    T.StructField("postal_code", S), T.StructField("iso_country_code", S),
    T.StructField("brand_ids", S), T.StructField("brands", S),
    T.StructField("poi_block_group", S), T.StructField("panel", S),
    T.StructField("range_start", S), T.StructField("range_end", S),
    T.StructField("raw_visit_counts", L), T.StructField("raw_visitor_counts", L),
    T.StructField("visits_by_day", S), T.StructField("visits_by_each_hour", S),
    T.StructField("median_dwell", D), T.StructField("visitor_home_blocks", S),
    T.StructField("dwell_buckets", S), T.StructField("feed_file", S),
    T.StructField("delivered_at", TS),
])

# Deliveries listed as binary files: zip archives and CSV texts alike.
DELIVERIES_SCHEMA = T.StructType([
    T.StructField("path", S), T.StructField("modification_time", TS),
    T.StructField("length", L), T.StructField("content", T.BinaryType()),
])

LINK_CATALOGS_SCHEMA = T.StructType([T.StructField("path", S), T.StructField("text", S)])

IMAGE_BOXES_SCHEMA = T.StructType([
    T.StructField("box_id", L), T.StructField("image_id", S), T.StructField("label", S),
    T.StructField("source", S), T.StructField("confidence", D),
    T.StructField("x_min", D), T.StructField("x_max", D),
    T.StructField("y_min", D), T.StructField("y_max", D),
    T.StructField("is_occluded", T.BooleanType()), T.StructField("is_truncated", T.BooleanType()),
    T.StructField("is_group", T.BooleanType()),
    T.StructField("image_url", S), T.StructField("split", S),
])

# Names of the weekly pattern columns in delivery order; CSV deliveries carry
# them as their header line.
PATTERN_COLUMNS = [f.name for f in WEEKLY_PATTERNS_SCHEMA.fields]
PLACE_COLUMNS = [f.name for f in PLACES_SCHEMA.fields]


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_places(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, PLACES_SCHEMA)


def read_weekly_patterns(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, WEEKLY_PATTERNS_SCHEMA)


def read_pattern_archives(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, DELIVERIES_SCHEMA)


def read_csv_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, DELIVERIES_SCHEMA)


def read_link_catalogs(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, LINK_CATALOGS_SCHEMA)


def read_image_boxes(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, IMAGE_BOXES_SCHEMA)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"
