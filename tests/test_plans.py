"""Physical plans: broadcasts where proven small, pushed filters, no Python UDFs."""

from contrail.plans import star
from helpers import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_are_broadcast(spark):
    plan = _plan(star.fact_flights(spark, sf_dir("0.01")))
    assert plan.count("BroadcastHashJoin") == 13  # ten lookups, and the offsets that number three dimensions
    assert "SortMergeJoin" not in plan


def test_latest_change_is_a_partial_aggregate(spark):
    plan = _plan(star.cdc_latest(spark, sf_dir("0.01")))
    assert "partial_max_by" in plan
    assert "Window" not in plan
