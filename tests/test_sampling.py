"""Samples and capped subsets."""

import math

from footfall import jobs
from footfall.operators.sampling import bernoulli_sample, keyed_sample, limit_per_label
from tests.conftest import data_dir


def test_keyed_sample_ignores_partitioning(spark):
    df = spark.range(20000).selectExpr("cast(id as string) as place_id", "cast(null as string) as range_start",
                                       "'f' as feed_file")
    a = sorted(r.place_id for r in keyed_sample(df.repartition(1), 0.05).collect())
    b = sorted(r.place_id for r in keyed_sample(df.repartition(13), 0.05).collect())
    assert a == b and abs(len(a) - 1000) < 5 * math.sqrt(20000 * 0.05 * 0.95)


def test_bernoulli_sample_count_is_plausible(spark):
    df = spark.range(50000)
    c = bernoulli_sample(df, 0.01, 7).count()
    assert abs(c - 500) <= 5 * math.sqrt(0.0099 * 50000) + 1


def test_limit_per_label_matches_brute_force(spark):
    # Made-up boxes: one label holds most rows; near-miss labels must not be chosen.
    rows = [(i, "Bench" if i % 3 else ("bench" if i % 2 else "Bench "), f"img{i % 17}") for i in range(400)]
    rows += [(1000 + i, "Mailbox", "x") for i in range(5)]
    df = spark.createDataFrame(rows, "box_id bigint, label string, image_id string")
    got = sorted((r.label, r.box_id) for r in limit_per_label(df, "label", ["Bench", "Mailbox"], 30, ["box_id"]).collect())
    want = sorted([("Bench", b) for b, lab, _ in rows if lab == "Bench"][:30] +
                  [("Mailbox", 1000 + i) for i in range(5)])
    assert got == want


def test_random_sample_job_bound(spark):
    folder = str(data_dir() / "sf0.01")
    r = jobs._patterns(spark, folder).count()
    c = jobs.pattern_random_sample(spark, folder).count()
    assert abs(c - 0.01 * r) <= 5 * math.sqrt(0.0099 * r) + 1
