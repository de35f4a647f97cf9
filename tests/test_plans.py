"""Plan checks: every job stays in the JVM and reads only the columns it uses."""

import contextlib
import inspect
import io
import os

import pytest

from pyspark.sql.classic.dataframe import DataFrame

from tiffin.operators import dealing
from tiffin.plans import jobs
from tests.conftest import data_root

JOB_NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if not n.startswith("_") and f.__module__ == jobs.__name__)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")
# Jobs on order lines joined to their orders.
LINE_JOBS = (
    "restaurant_top_items",
    "serving_restaurants",
    "menu_gaps",
    "monthly_veg_split",
    "combo_performance",
    "restaurant_veg_split",
    "restaurant_kpis",
    "top_items_by_month",
    "top_items_by_weekday",
    "top_items",
    "restaurant_dashboard",
    "fasting_stock_forecast",
)
# Joins that pair every row with every row of the other side.
PAIRING_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_or_pairing_joins_in_plan(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert not [node for node in PYTHON_NODES + PAIRING_JOINS if node in plan]


def test_scans_are_pruned(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(jobs.revenue_by_cuisine(spark, folder))
    assert "ReadSchema: struct<restaurant_id:bigint,final_amount:decimal(18,2)>" in plan
    assert "PushedFilters: [IsNotNull(restaurant_id)]" in plan


@pytest.mark.parametrize("name", LINE_JOBS)
def test_no_task_keeps_a_table_of_all_its_lines(spark, monkeypatch, name):
    # Steps before a checkpoint stay visible in the plan.
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, eager=True: df)
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert "order_item_id" in plan
    assert not [x for x in plan.splitlines() if x.startswith("Keys") and "order_item_id" in x]


def _last_stage(df) -> list[str]:
    """The steps of a plan that run after its last shuffles."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    steps, shuffle = [], None
    for line in out.getvalue().splitlines():
        step = line.lstrip(" :+-")
        depth = len(line) - len(step)
        if shuffle is not None and depth > shuffle:
            continue
        shuffle = depth if step.startswith("Exchange") else None
        steps.append(step)
    return steps


def test_dashboard_figures_share_one_grouping(spark):
    # Each sort or grouping of a stage takes memory of the same task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        steps = _last_stage(jobs.restaurant_dashboard(spark, os.path.join(data_root(), "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" in "".join(steps)
    assert len([x for x in steps if x.startswith("Sort ") or "Aggregate" in x]) <= 3


def test_large_tables_are_dealt_by_their_rows(spark, monkeypatch):
    folder = os.path.join(data_root(), "sf0.001")
    whole = jobs.restaurant_dashboard(spark, folder).collect()
    monkeypatch.setattr(dealing, "ROWS_AT_ONCE", 50)
    orders = spark.range(1000).selectExpr("id % 100 restaurant_id")
    assert dealing.deal_rows(orders, 1000, "restaurant_id").rdd.getNumPartitions() == 20
    dealt = jobs.restaurant_dashboard(spark, folder).collect()
    assert {r.restaurant_id: r for r in dealt} == {r.restaurant_id: r for r in whole}
