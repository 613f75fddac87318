"""File sinks: per-category report folders and single CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.text import plain_decimal
from footfall.plans.report import REPORT_HEADER
from footfall.session import ensure_checkpoint_dir

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_single_csv(df: DataFrame, path: str) -> None:
    """One part file with one header line; fails if ``path`` exists.

    Reading and filtering stay parallel; only the rows to be written meet in
    the single writing task, which is what a one-file output requires.
    """
    df.repartition(1).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def write_report_folders(report: DataFrame, prefix: str, categories: list[str]) -> list[str]:
    """Write ``prefix/<category>`` for every category: header, then rows by year and date.

    The report holds at most one row per category and day, so it is
    checkpointed once (to the shared checkpoint folder) and each category is
    written from that small table as one sorted part file.  A category without
    rows still gets a header-only file.  Doubles are written as plain decimals.
    Fails if ``prefix`` exists.
    """
    spark = report.sparkSession
    if path_exists(spark, prefix):
        raise FileExistsError(f"output path already exists: {prefix}")
    ensure_checkpoint_dir(spark)
    stable = report.select("category", "year", "date", "median", "low", "high").checkpoint(eager=True)
    columns = [plain_decimal(F.col(name)).alias(name) if kind == "double" else F.col(name)
               for name, kind in stable.dtypes if name != "category"]
    written = []
    for category in categories:
        out = f"{prefix.rstrip('/')}/{category}"
        (stable.where(F.col("category") == F.lit(category))
         .repartition(1).sortWithinPartitions("year", "date").select(*columns)
         .write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(out))
        written.append(out)
    return written


def read_report_folders(spark: SparkSession, prefix: str, value_type: str = "bigint") -> DataFrame:
    """Read ``prefix/<category>`` folders back; the category comes from the folder name."""
    schema = T.StructType([
        T.StructField("year", T.IntegerType()), T.StructField("date", T.DateType()),
        T.StructField("median", T.DataType.fromDDL(value_type)),
        T.StructField("low", T.DataType.fromDDL(value_type)),
        T.StructField("high", T.DataType.fromDDL(value_type)),
    ])
    rows = (spark.read.schema(schema).options(**CSV_WRITE_OPTIONS)
            .csv(f"{prefix.rstrip('/')}/*/"))
    category = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    return rows.select(category.alias("category"), "year", "date", "median", "low", "high")


def header_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """``category, line`` of every first line in the report folders (for checks)."""
    lines = spark.read.text(f"{prefix.rstrip('/')}/*/")
    category = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    return lines.where(F.col("value") == F.lit(REPORT_HEADER)).select(category.alias("category"), "value")
