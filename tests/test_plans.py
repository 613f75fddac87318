"""Plan shape of the flagship report."""

from footfall import jobs
from tests.conftest import data_dir


def test_flagship_runs_no_python_and_no_cartesian_product(spark):
    df = jobs.visit_report_population_int(spark, str(data_dir() / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_flagship_reads_only_the_columns_it_needs(spark):
    df = jobs.visit_report_population_int(spark, str(data_dir() / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "visits_by_each_hour" not in plan
    assert "visitor_home_blocks" not in plan


def test_lookup_is_broadcast_only_within_budget(spark):
    from footfall.operators.expand import attach_group
    # Made-up lookup and weekly rows.
    lookup = spark.createDataFrame([(f"p{i}", i % 9) for i in range(100)], "place_id string, group_id int")
    weekly = spark.createDataFrame([(f"p{i % 150}", "2019-03-04") for i in range(1000)],
                                   "place_id string, range_start string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = attach_group(weekly, lookup, broadcast_budget=1 << 20)
        large = attach_group(weekly, lookup, broadcast_budget=100)
        small_plan = small._jdf.queryExecution().executedPlan().toString()
        large_plan = large._jdf.queryExecution().executedPlan().toString()
        assert small.count() == large.count() == sum(1 for i in range(1000) if i % 150 < 100)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in small_plan
    assert "BroadcastHashJoin" not in large_plan
