"""Silent feeds: alarms against a plain loop, with the stream stopped and started after every wave."""

import datetime as dt
import random

from footfall.streaming import silence

DAY = dt.timedelta(days=1)
START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def plain_silences(rows):
    newest = max(time for _, time in rows)
    out = []
    for feed in {name.rsplit("/", 1)[-1] for name, _ in rows}:
        times = sorted({time for name, time in rows if name.rsplit("/", 1)[-1] == feed})
        out += [(feed, a) for a, b in zip(times, times[1:] + [newest]) if b - a > 14 * DAY]
    return sorted(out)


def watch(spark, folder, waves):
    landed, alarms, progress = (str(folder / name) for name in ("landed", "alarms", "progress"))
    after_each = []
    for rows in waves:
        spark.createDataFrame(rows, "feed_file string, delivered_at timestamp").write.mode("append").parquet(landed)
        stream = spark.readStream.schema("feed_file string, delivered_at timestamp").parquet(landed)
        silence.watch_feeds(stream, alarms, progress)
        found = silence.read_alarms(spark, alarms).selectExpr("feed", "unix_seconds(last_delivered) AS s").collect()
        after_each.append(sorted((r.feed, dt.datetime.fromtimestamp(r.s, dt.timezone.utc)) for r in found))
    return after_each


def test_alarms_equal_a_plain_loop_after_every_wave(spark, tmp_path):
    rng = random.Random(8)
    rows = [("steady", START + day * DAY) for day in range(0, 120, 5)]
    rows += [(f"{rng.choice('ab')}/{feed}", START + rng.randrange(120 * 24) * DAY / 24) for feed in ("x.csv", "y.csv", "Y.csv") for _ in range(7)]
    # Exactly 14 days of silence raise nothing; an hour more does, and so does falling silent again.
    rows += [("edge", START), ("edge", START + 14 * DAY), ("edge", START + 28 * DAY + DAY / 24), ("edge", START + 60 * DAY)]
    rows += [("w/once", START + 10 * DAY)] * 3
    rows.sort(key=lambda row: row[1])
    cuts = [0, 9, 20, 21, 40, len(rows)]
    waves = [rows[a:b] for a, b in zip(cuts, cuts[1:])]
    for end, found in zip(cuts[1:], watch(spark, tmp_path, waves)):
        assert found == plain_silences(rows[:end])


def test_deliveries_at_the_same_time_in_two_waves_both_count(spark, tmp_path):
    waves = [[("a", START), ("b", START)], [("b", START + 10 * DAY)], [("a", START + 10 * DAY)], [("b", START + 24 * DAY)]]
    assert watch(spark, tmp_path, waves)[-1] == []
