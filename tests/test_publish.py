"""Published tables hold their reports, in order, and survive a stopped run."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from unitecon.operators import orders
from unitecon.plans import refresh as refreshing
from unitecon.plans.publish import PUBLISHED_REPORTS, publish
from unitecon.sources.tables import Tables
from unitecon.sources.versions import current_table


def test_published_tables_equal_their_reports_in_order(spark, scratch_dir):
    tables = Tables.read(spark, str(data_dir() / "odd"))
    counts = {row.report: row.rows for row in publish(tables, f"{scratch_dir}/published").collect()}
    for name, build in PUBLISHED_REPORTS.items():
        expected = build(tables).collect()
        assert current_table(spark, f"{scratch_dir}/published/{name}").collect() == expected, name
        assert counts[name] == len(expected)


def test_a_stopped_refresh_leaves_the_earlier_reports_live(spark, scratch_dir, monkeypatch):
    tables, root = Tables.read(spark, str(data_dir() / "sf0.001")), f"{scratch_dir}/stopped"
    refreshing.refresh(tables, root, "1")
    before = refreshing.published(spark, root, "revenue_dynamics").collect()

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(refreshing, "make_current", stop)
        with pytest.raises(InterruptedError):
            refreshing.refresh(tables, root, "2")
    assert refreshing.published(spark, root, "revenue_dynamics").collect() == before


def test_orders_are_valued_once_for_all_reports(spark, scratch_dir, monkeypatch):
    tables, calls, value = Tables.read(spark, str(data_dir() / "sf0.001")), [], orders.order_values
    monkeypatch.setattr(orders, "order_values", lambda *args: calls.append(1) or value(*args))
    refreshing.refresh(tables, f"{scratch_dir}/once", "1")
    assert len(calls) == 1
    publish(tables, f"{scratch_dir}/once-published")
    assert len(calls) == 2
