import pytest

from loadpanel.plans import  forecasts
from loadpanel.plans.stages import LoadStages


def test_scan_is_pruned_and_filtered(spark, sf0001):
    plan = forecasts.effective_forecasts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan


def test_station_windows_are_partitioned(spark, sf0001):
    from loadpanel.plans.stages import LoadStages

    plan = LoadStages(spark, sf0001).windowed._jdf.queryExecution().executedPlan().toString()
    assert "Window [" in plan and "hashpartitioning(customer_id" in plan
    assert "SinglePartition" not in plan
