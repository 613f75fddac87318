"""Weighted statistics over a histogram equal those of an explicitly padded list."""

import datetime as dt
import math
import statistics

from hypothesis import given, settings, strategies as st

from footfall.operators.padded import padded_statistics
from footfall.plans.report import report_from_statistics, group_names

DAY = dt.date(2019, 5, 6)


def brute(values, size, sample):
    padded = sorted(values + [0] * max(size - len(values), 0))
    med = statistics.median(padded)
    if sample:
        sd = statistics.stdev(padded) if len(padded) > 1 else None
    else:
        sd = statistics.pstdev(padded)
    return len(padded), med, sd


@settings(max_examples=25, deadline=None)
@given(values=st.lists(st.integers(min_value=0, max_value=500), min_size=1, max_size=30),
       size=st.integers(min_value=1, max_value=40), sample=st.booleans())
def test_weighted_equals_padded(spark, values, size, sample):
    daily = spark.createDataFrame([(0, DAY, v) for v in values], "group_id int, visit_date date, visits bigint")
    sizes = spark.createDataFrame([(0, size)], "group_id int, group_size bigint")
    row = padded_statistics(daily, sizes, sample=sample).first()
    n, med, sd = brute(values, size, sample)
    assert row.n_values == n
    assert math.isclose(row.median, med, abs_tol=1e-9)
    if sd is None:
        assert row.sd is None
    else:
        assert math.isclose(row.sd, sd, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=15, deadline=None)
@given(values=st.lists(st.integers(min_value=0, max_value=1000), min_size=1, max_size=20),
       size=st.integers(min_value=1, max_value=25))
def test_band_is_ordered(spark, values, size):
    daily = spark.createDataFrame([(3, DAY, v) for v in values], "group_id int, visit_date date, visits bigint")
    sizes = spark.createDataFrame([(3, size)], "group_id int, group_size bigint")
    stats = padded_statistics(daily, sizes)
    row = report_from_statistics(stats, group_names(spark), "population_int").first()
    assert 0 <= row.low <= row.median <= row.high


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(g, DAY + dt.timedelta(days=d), (g * 7 + d * 3 + i) % 11)
            for g in range(3) for d in range(4) for i in range(9)]
    daily = spark.createDataFrame(rows, "group_id int, visit_date date, visits bigint")
    sizes = spark.createDataFrame([(0, 12), (1, 5), (2, 9)], "group_id int, group_size bigint")
    a = sorted(padded_statistics(daily.repartition(1), sizes).collect())
    b = sorted(padded_statistics(daily.repartition(7), sizes).collect())
    assert a == b
