"""Alarms for feeds that stop delivering, raised while other deliveries keep arriving.

A feed is the file name of its deliveries, without the folder.  The stream
keeps one small state per feed: its latest delivery, and whether the silence
after it has been reported.  Event time is the time of delivery, so the alarm
follows the deliveries of all feeds, not the clock: it is raised as soon as
any feed has delivered more than ``DAYS_OF_SILENCE`` days later.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DAYS_OF_SILENCE = 14
DAY_MS = 86_400_000
# Rows at or before the watermark are late and dropped.  It trails the newest delivery by this
# much, so another delivery at the very same time is still counted.
TRAIL_MS = 1000

ALARM_SCHEMA = "feed string, last_delivered timestamp"
_MICROS_SCHEMA = "feed string, last_delivered bigint"
_STATE_SCHEMA = "last_delivered bigint, reported boolean"


def _one_of_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A delivery has one time for all its rows; one row of each is enough to send on."""
    for rows in batches:
        yield rows.drop_duplicates()


def _silences(silent_days: int):
    limit_ms = silent_days * DAY_MS

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, reported = state.get if state.exists else (None, False)
        found = []
        if state.hasTimedOut:
            found.append(last)
            state.update((last, True))
        else:
            times = sorted(set().union(*(frame["delivered"].tolist() for frame in frames)))
            for time in times:
                if last is not None and time <= last:
                    continue
                if last is not None and time - last > limit_ms * 1000 and not reported:
                    found.append(last)
                last, reported = time, False
            state.update((last, reported))
            if not reported:
                # The watermark passes this when the newest delivery of any feed passes the limit.
                state.setTimeoutTimestamp(last // 1000 + limit_ms - TRAIL_MS)
        yield pd.DataFrame({"feed": [key[0]] * len(found), "last_delivered": pd.Series(found, dtype="int64")})

    return follow


def silent_feeds(deliveries: DataFrame, silent_days: int = DAYS_OF_SILENCE) -> DataFrame:
    """One row per silence: the feed and its last delivery before it.

    ``deliveries`` is a stream with ``feed_file`` and ``delivered_at`` whose
    batches arrive in the order of ``delivered_at``; within a batch any order
    will do.  A silence is a time of more than ``silent_days`` days without a delivery
    of the feed.  It gives one row however long it lasts.  The end of the
    silence is measured in whole milliseconds while it lasts.
    """
    named = deliveries.select(F.substring_index("feed_file", "/", -1).alias("feed"), "delivered_at",
                              F.unix_micros("delivered_at").alias("delivered"))
    times = named.mapInPandas(_one_of_each, named.schema).withWatermark("delivered_at", f"{TRAIL_MS} milliseconds")
    alarms = times.groupBy("feed").applyInPandasWithState(
        _silences(silent_days), _MICROS_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return alarms.select("feed", F.timestamp_micros("last_delivered").alias("last_delivered"))


def watch_feeds(deliveries: DataFrame, alarms: str, checkpoint: str, silent_days: int = DAYS_OF_SILENCE,
                available_now: bool = True) -> StreamingQuery:
    """Append the silences of ``deliveries`` to the table ``alarms``, each exactly once.

    Progress and the state of the feeds lie in ``checkpoint``; a stream started
    again with it goes on where the last one stopped.  With ``available_now``
    the call handles what has landed and returns.
    """
    writer = (silent_feeds(deliveries, silent_days).writeStream.format("parquet").outputMode("append")
              .option("path", alarms).option("checkpointLocation", checkpoint))
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_alarms(spark: SparkSession, alarms: str) -> DataFrame:
    return spark.read.schema(ALARM_SCHEMA).parquet(alarms)
