"""Quarantine tables and report laws on small tables built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from unitecon.plans import quality
from unitecon.sources.schemas import TABLE_SCHEMAS
from unitecon.sources.tables import Tables

NOON = dt.datetime(2022, 9, 1, 12)


def build(spark, orders=(), products=(), users=(), couriers=()) -> Tables:
    rows = {"shop_orders": orders, "products": products, "user_actions": users, "courier_actions": couriers}
    return Tables.of(**{name: spark.createDataFrame(list(found), TABLE_SCHEMAS[name]) for name, found in rows.items()})


def test_quarantine_writes_two_tables_that_add_up(spark, scratch_dir):
    users = [(1, 1, "create_order", NOON), (None, 1, "create_order", NOON), (2, 9, "create_order", NOON)]
    tables = build(spark, orders=[(1, NOON, [5])], users=users)
    bad = quality.quarantine_user_actions(tables, f"{scratch_dir}/quarantine")
    assert sorted(r.reason for r in bad.collect()) == ["null_user_id", "unknown_order"]
    assert [r.user_id for r in quality.clean_user_actions(spark, f"{scratch_dir}/quarantine").collect()] == [1]


def test_an_empty_log_has_two_empty_tables(spark, scratch_dir):
    assert quality.quarantine_user_actions(build(spark), f"{scratch_dir}/quarantine-empty").count() == 0
    assert quality.clean_user_actions(spark, f"{scratch_dir}/quarantine-empty").count() == 0


def test_a_day_of_unpriced_units_breaks_no_law(spark):
    tables = build(
        spark,
        orders=[(1, NOON, [5]), (2, NOON + dt.timedelta(days=1), [6])],
        products=[(5, "bread", None), (6, "milk", Decimal("60.00"))],
        users=[(1, 1, "create_order", NOON), (2, 2, "create_order", NOON + dt.timedelta(days=1))],
        couriers=[(7, 1, "deliver_order", NOON), (7, 2, "deliver_order", NOON + dt.timedelta(days=1))],
    )
    assert all(row.passed for row in quality.report_consistency_checks(tables).collect())
