"""Physical plans: filters reach the scan, no Python in the hot path, no all-pairs joins."""

import re

import pytest

from marketlens.jobs import ranking, targets
from marketlens.jobs.registry import JOBS

# Jobs whose returned frame is read back from a sink, or a model's output.
_SKIP = {"sku_segments_kmeans", "return_risk_model"}


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


# A window whose specification starts with an ordering term has no
# partition key and runs in a single task.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\([^,()]* (ASC|DESC)")

# The only window without a partition key ranks the 100 rows a top-100 keeps.
_SINGLE_TASK_WINDOW_OK = {"top_viewed_skus_approx"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - _SKIP))
def test_no_python_and_no_cartesian_products(spark, sf0001, name):
    plan = plan_text(JOBS[name](spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan has {bad}"
    if name not in _SINGLE_TASK_WINDOW_OK:
        assert not UNPARTITIONED_WINDOW.search(plan), f"{name} has a window without a partition key"


def test_snapshot_and_window_filters_are_pushed(spark, sf0001):
    plan = plan_text(ranking.sku_sales_60d(spark, sf0001))
    assert "EqualTo(ds,20250831)" in plan
    assert "GreaterThanOrEqual(fulfillment_create_date,2025-07-03" in plan
    assert "GreaterThanOrEqual(ds,20250825)" in plan


def test_target_window_is_pushed_and_columns_pruned(spark, sf0001):
    plan = plan_text(targets.category_month_sales(spark, sf0001))
    assert "LessThan(fulfillment_create_date,2025-09-01" in plan
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema:")][0]
    assert "voucher_code" not in schema and "shop_account_name" not in schema


def test_top_deals_limits_groups_before_the_shuffle(spark, sf0001):
    plan = plan_text(ranking.top_deals_per_category1(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_alert_day_and_flags_are_pushed(spark, sf0001):
    from marketlens.plans.alert import deep_discount_alert
    from marketlens.settings import RunSettings
    from marketlens.sources.tables import read_table

    s = RunSettings()
    plan = plan_text(deep_discount_alert(read_table(spark, sf0001, "order_lines_hourly"), s.run_day, s))
    assert "GreaterThanOrEqual(order_create_date,2025-09-01" in plan
    assert "LessThan(order_create_date,2025-09-02" in plan
    assert "EqualTo(b2b,0)" in plan


def test_single_task_window_is_detected(spark, sf0001):
    assert UNPARTITIONED_WINDOW.search(plan_text(JOBS["top_viewed_skus_approx"](spark, sf0001)))
    assert not UNPARTITIONED_WINDOW.search(plan_text(JOBS["top_deals_per_category1"](spark, sf0001)))
