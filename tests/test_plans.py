"""Physical-plan properties that matter at scale.

The reports stay in the JVM (no Python evaluation nodes), read only the
columns they use, and never window by user over raw events.
"""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from unitecon import jobs
from unitecon.operators import relational
from unitecon.plans.customer_value import cohort_lifetime_value
from unitecon.plans.diagnostics import daily_action_counts, order_status, orders_with_repeated_actions
from unitecon.sources.tables import Tables

REPORTS = [
    "revenue_dynamics",
    "daily_unit_metrics",
    "running_unit_metrics",
    "weekday_unit_metrics",
    "new_user_revenue_share",
    "product_revenue_share",
    "gross_profit",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_no_python_nodes(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_dir() / "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_do_not_window_by_user(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_dir() / "sf0.001")))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "user_id" not in line


def test_paid_orders_reads_one_column(spark):
    plan = plan_text(jobs.paid_orders(spark, str(data_dir() / "sf0.001")))
    assert "ReadSchema: struct<order_id:bigint>" in plan


@pytest.mark.parametrize(
    ("name", "column", "most"),
    [
        ("running_unit_metrics", "user_id", 2),
        ("daily_unit_metrics", "user_id", 1),
        ("weekday_audience_totals", "user_id", 1),
        ("new_user_revenue_share", "user_id", 2),
        ("courier_delivery_times", "courier_id", 1),
    ],
)
def test_event_logs_are_read_few_times(spark, name, column, most):
    plan = plan_text(getattr(jobs, name)(spark, str(data_dir() / "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line and column in line]
    assert 1 <= len(scans) <= most


def test_order_status_keeps_one_list_of_orders(spark):
    time = "timestamp_ntz'2022-09-01 10:00:00'"
    tables = Tables.of(
        shop_orders=spark.sql(f"select id as order_id, {time} as creation_time, array(1L) as product_ids from range(1, 4)"),
        products=spark.sql("select 1L as product_id, 'tea' as name, cast(2 as decimal(18, 2)) as price"),
        user_actions=spark.sql(f"select 7L as user_id, nullif(id, 0) as order_id, 'create_order' as action, {time} as time from range(0, 3)"),
        courier_actions=spark.sql(f"select 5L as courier_id, id as order_id, 'deliver_order' as action, {time} as time from range(2, 6)"),
    )
    status = order_status(tables)
    assert "Join" not in plan_text(status)
    rows = {(row.order_id, row.created_rows, row.paid, row.accepted, row.delivered, row.delivered_at is None) for row in status.collect()}
    assert rows == {(1, 1, True, False, False, True), (2, 1, True, False, True, False), (3, 0, False, False, True, False)}


def many_events(spark, monkeypatch) -> Tables:
    """300 orders of 30 customers on two days, every tenth order with a repeated event."""
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    time = "timestamp_ntz'2022-09-01 10:00:00' + make_dt_interval(cast(id % 2 as int))"
    return Tables.of(
        shop_orders=spark.sql(f"select id as order_id, {time} as creation_time, array(1L, 1L) as product_ids from range(300)"),
        products=spark.sql("select 1L as product_id, 'tea' as name, cast(2 as decimal(18, 2)) as price"),
        user_actions=spark.sql(
            f"select id % 30 as user_id, id as order_id, 'create_order' as action, {time} as time "
            "from (select id from range(300) union all select id from range(0, 300, 10))"
        ),
        courier_actions=spark.sql(f"select 5L as courier_id, id as order_id, 'deliver_order' as action, {time} as time from range(3)"),
    )


def test_cohorts_of_more_events_take_more_tasks(spark, monkeypatch):
    value = cohort_lifetime_value(many_events(spark, monkeypatch))
    plan = plan_text(value)
    assert all(f"hashpartitioning({key}" in plan for key in ("order_id", "user_id"))
    assert ", 33), REPARTITION_BY_NUM" in plan and ", 66), REPARTITION_BY_NUM" in plan
    rows = {(str(row.cohort_date), row.day_number, row.users, row.active_users, int(row.revenue)) for row in value.collect()}
    assert rows == {("2022-09-01", 0, 15, 15, 480), ("2022-09-01", 1, 15, 0, 0), ("2022-09-02", 0, 15, 15, 600)}


def test_action_counts_of_more_events_take_more_tasks(spark, monkeypatch):
    counts = daily_action_counts(many_events(spark, monkeypatch).user_actions)
    assert ", 66), REPARTITION_BY_NUM" in plan_text(counts)
    rows = {(str(row.date), row.action, row.events, row.orders, row.users) for row in counts.collect()}
    assert rows == {("2022-09-01", "create_order", 180, 150, 15), ("2022-09-02", "create_order", 150, 150, 15)}


def test_repeated_actions_of_more_events_take_more_tasks(spark, monkeypatch):
    repeated = orders_with_repeated_actions(many_events(spark, monkeypatch).user_actions)
    assert ", 33), REPARTITION_BY_NUM" in plan_text(repeated)
    assert {tuple(row) for row in repeated.collect()} == {(order, 2, 2, 0, 0, True) for order in range(0, 300, 10)}
