"""The current daily counts of every place, panel and week.

Deliveries restate earlier weeks.  The table holds, for each key, every row
that was the newest when it was merged; a reader takes the newest of them.  A
merge therefore only appends, at a cost that follows the delivery and the
weeks it touches.  A stored row wins over an equal incoming one, so merging a
delivery again, whole or after a failure, adds only what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.parse import add_visit_array, local_start_date, parse_instant
from footfall.operators.audit import with_rejection
from footfall.operators.expand import DAYS_PER_WEEK
from footfall.sinks.files import path_exists

KEY = ("place_id", "panel", "week_start")
# Later values win, compared in this order.
PRECEDENCE = ("delivered_at", "feed_file", "visits_by_day")
STORED_SCHEMA = ("place_id string, panel string, delivered_at timestamp, feed_file string,"
                 " visits_by_day string, week_start date")


def usable_weeks(patterns: DataFrame) -> DataFrame:
    """Weekly rows that parse and whose range ends after it starts."""
    forward = parse_instant("range_end") > parse_instant("range_start")
    return (with_rejection(patterns).where(F.col("reason").isNull() & forward)
            .select("place_id", "panel", local_start_date("range_start").alias("week_start"), *PRECEDENCE))


def newest(rows: DataFrame, *tie_breaks: str, by: tuple[str, ...] = KEY) -> DataFrame:
    """One row per place, panel and week; a NULL panel is a value of its own."""
    return (rows.groupBy(*by).agg(F.max(F.struct(*PRECEDENCE, *tie_breaks)).alias("_newest"))
            .select(*by, "_newest.*"))


def with_counts(rows: DataFrame) -> DataFrame:
    """The rows of :func:`newest` with their visit list parsed."""
    return add_visit_array(rows).select(*KEY, "visits", "feed_file", "delivered_at")


def _stored(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(table)


def merge_place_weeks(spark: SparkSession, patterns: DataFrame, table: str) -> None:
    """Upsert a delivery of weekly rows into ``table``."""
    incoming = usable_weeks(patterns)
    # Distinct week starts are bounded by the calendar.
    weeks = F.broadcast(incoming.select("week_start").distinct())
    stored = _stored(spark, table).join(weeks, "week_start", "left_semi")
    both = (stored.withColumn("held", F.lit(True))
            .unionByName(incoming.withColumn("held", F.lit(False))))
    fresh = newest(both, "held").where(~F.col("held")).drop("held")
    pieces = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // DAYS_PER_WEEK)
    (fresh.repartition("week_start", F.pmod(F.hash("place_id"), F.lit(pieces)))
     .write.mode("append").partitionBy("week_start").parquet(table))


def read_place_weeks(spark: SparkSession, table: str) -> DataFrame:
    """``place_id, panel, week_start, visits, feed_file, delivered_at``, one row per key."""
    return with_counts(newest(_stored(spark, table)))
