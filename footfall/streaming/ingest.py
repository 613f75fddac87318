"""Restartable ingestion of weekly pattern deliveries.

Delivery files land in a folder and are read as a Structured Streaming file
source with a declared schema, oldest first.  Each micro-batch is written
with ``foreachBatch`` into tables partitioned by ``batch_id`` with dynamic
partition overwrite: a batch that is replayed after a failure rewrites exactly
its own partitions, and the checkpoint's offset and commit logs decide which
files belong to which batch.  Together that gives every input row exactly
once in the output, whether the stream runs once, stops or restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.parse import add_visit_array, local_start_date, parse_instant
from footfall.operators.audit import with_rejection
from footfall.operators.expand import DAYS_PER_WEEK
from footfall.sources.csv_files import PATTERNS_TEXT_SCHEMA, CSV_OPTIONS, parse_delivered_lines, typed_patterns
from footfall.sources.tables import DELIVERIES_SCHEMA, PATTERN_COLUMNS, WEEKLY_PATTERNS_SCHEMA

BATCH_COL = "batch_id"
NO_FILE_TOO_OLD = "36500d"

# What a row is checked and typed from.  The optimizer does not see through a
# micro-batch to its files, so a stream must name the columns it reads.
CHECKED_COLUMNS = ("place_id", "panel", "range_start", "range_end", "visits_by_day", "feed_file", "delivered_at")
TYPED_COLUMNS = ("place_id", "panel", "week_start", "range_start", "range_end", "visits",
                 "feed_file", "delivered_at")
QUARANTINE_COLUMNS = ("place_id", "feed_file", "delivered_at", "reason", "raw_value")
TYPED_SCHEMA = ("place_id string, panel string, week_start date, range_start timestamp, range_end timestamp,"
                " visits array<bigint>, feed_file string, delivered_at timestamp, batch_id bigint")
QUARANTINE_SCHEMA = ("place_id string, feed_file string, delivered_at timestamp, reason string,"
                     " raw_value string, batch_id bigint")


def read_pattern_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                        max_files_per_batch: int | None = 1000) -> DataFrame:
    """Weekly pattern files arriving in ``landing`` as a stream, oldest file first.

    ``fmt`` is ``parquet`` (typed deliveries) or ``csv`` (text deliveries with
    a header per file; counts and times are typed after reading).  A file is read
    however old it is: by default Spark skips files much older than the newest.
    """
    reader = spark.readStream.option("latestFirst", "false").option("maxFileAge", NO_FILE_TOO_OLD)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    if fmt == "parquet":
        return reader.schema(WEEKLY_PATTERNS_SCHEMA).parquet(landing)
    if fmt == "csv":
        return typed_patterns(reader.schema(PATTERNS_TEXT_SCHEMA).options(**CSV_OPTIONS).csv(landing))
    raise ValueError(f"unsupported delivery format {fmt!r}")


def check_rows(rows: DataFrame, *keep: str) -> DataFrame:
    """The typed columns of every row, with ``reason`` and ``raw_value`` of its first failing check.

    Columns named in ``keep`` are passed on.
    """
    return with_rejection(add_visit_array(rows), parsed="visits").select(
        "place_id", "panel", local_start_date("range_start").alias("week_start"),
        parse_instant("range_start").alias("range_start"),
        parse_instant("range_end").alias("range_end"),
        "visits", "feed_file", "delivered_at", "reason", "raw_value", *keep)


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed valid rows and quarantined rows (with the first failing check)."""
    return (checked.where(F.col("reason").isNull()).select(*TYPED_COLUMNS),
            checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))


def write_batch_partition(df: DataFrame, path: str, batch_id: int,
                          partition_by: tuple[str, ...] = (), spread_by: str | None = None) -> None:
    """Append ``df`` as batch ``batch_id``, replacing what an earlier attempt wrote.

    Rows are first clustered by the partition columns, so that a partition
    value of a batch becomes a few files rather than one per task.  With
    ``spread_by`` each value is dealt into as many pieces as the session's
    shuffle width allows for a week of values, so a large batch of few values
    still has all tasks writing.
    """
    if partition_by:
        width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        pieces = max(1, width // DAYS_PER_WEEK)
        spread = [F.pmod(F.hash(spread_by), F.lit(pieces))] if spread_by and pieces > 1 else []
        df = df.repartition(*partition_by, *spread)
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH_COL).parquet(path))


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` on every micro-batch; with ``available_now`` process what
    has landed and stop (the call then waits for the stream to finish)."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def check_lines(deliveries: DataFrame) -> DataFrame:
    """The same for whole CSV deliveries; a line without all fields is quarantined as a text.

    So is one whose delivery time does not parse: it was cut off in its last field.
    """
    fault = (F.when(F.col("n_fields") != len(PATTERN_COLUMNS), F.lit("fields"))
             .when(F.col("delivered_at").isNull(), F.lit("delivered_at")))
    rows = parse_delivered_lines(deliveries).withColumn("fault", fault)
    broken = F.col("fault").isNotNull()
    return check_rows(rows, "path", "line", "fault").withColumns({
        "feed_file": F.when(broken, F.col("path")).otherwise(F.col("feed_file")),
        "reason": F.coalesce("fault", "reason"),
        "raw_value": F.when(broken, F.col("line")).otherwise(F.col("raw_value"))}).drop("path", "line", "fault")


def _ingest(stream: DataFrame, check: Callable[[DataFrame], DataFrame], typed_table: str,
            quarantine_table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check(batch).persist()
        typed, bad = split_valid(checked)
        write_batch_partition(typed, typed_table, batch_id)
        write_batch_partition(bad, quarantine_table, batch_id)
        checked.unpersist()

    return run_stream(stream, handle, checkpoint, available_now=available_now)


def ingest_patterns(spark: SparkSession, landing: str, typed_table: str, quarantine_table: str,
                    checkpoint: str, fmt: str = "parquet", max_files_per_batch: int | None = 1000,
                    available_now: bool = True) -> StreamingQuery:
    """Land weekly pattern files as a typed table, quarantining invalid rows."""
    stream = read_pattern_stream(spark, landing, fmt, max_files_per_batch).select(*CHECKED_COLUMNS)
    return _ingest(stream, check_rows, typed_table, quarantine_table, checkpoint, available_now)


def ingest_csv_deliveries(spark: SparkSession, landing: str, typed_table: str, quarantine_table: str,
                          checkpoint: str, max_files_per_batch: int | None = 100,
                          available_now: bool = True) -> StreamingQuery:
    """Land whole CSV deliveries as the same typed table, quarantining invalid lines.

    ``landing`` receives Parquet files that list deliveries as binary files do:
    path, modification_time, length, content.  Each content has its own header.
    """
    reader = (spark.readStream.schema(DELIVERIES_SCHEMA).option("latestFirst", "false")
              .option("maxFileAge", NO_FILE_TOO_OLD))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return _ingest(reader.parquet(landing), check_lines, typed_table, quarantine_table, checkpoint, available_now)


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """A batch-partitioned table without its bookkeeping column.

    The declared ``schema`` makes a table without any row readable as well.
    """
    return spark.read.schema(schema).parquet(table).drop(BATCH_COL)
