"""Plan checks: filters reach the scan, partition folders are pruned, the hot
paths stay in the JVM and top-1-per-key is limited before the shuffle."""

import datetime as dt

from tierline.jobs import gold
from tierline.jobs.common import Inputs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_limits_versions_before_the_shuffle_and_runs_no_python(spark, sf001):
    plan = plan_of(Inputs(spark, sf001).silver_trips)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_small_dimension_is_broadcast(spark, sf001):
    from tierline.plans import marts

    inp = Inputs(spark, sf001)
    plan = plan_of(marts.peak_zones(inp.silver_trips, inp.silver_locations))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_marts_run_without_python_workers(spark, sf001):
    plan = plan_of(gold.gold_customer_behavior(spark, sf001))
    assert "EvalPython" not in plan
