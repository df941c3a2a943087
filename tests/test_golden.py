"""Seven reports on eleven hand-built orders, checked row by row.

The orders cover a repeated product, a delivered-but-cancelled order, a
returning user, a new payer who is not a new user, an unknown product, an
empty basket, a cancel after midnight, a day without a new payer, an order
whose create event falls on the next day, and an order without events. The
only reduced-VAT name is ``bread``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from unitecon.functions.vat import VatRule
from unitecon.plans import reports
from unitecon.sources.schemas import COURIER_ACTIONS, PRODUCTS, SHOP_ORDERS, USER_ACTIONS
from unitecon.sources.tables import Tables


def ts(day: str, clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2022-{day}T{clock}")


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(f"2022-{day}")


PRODUCT_ROWS = [(1, "bread", D("55.00")), (2, "coffee", D("300.03")), (3, "gum", D("1.00")), (4, "mint", D("2.00"))]

ORDER_ROWS = [
    (1, ts("08-30", "10:00:00"), [1, 1, 2]),
    (2, ts("08-30", "11:00:00"), [2]),
    (3, ts("08-31", "09:00:00"), [1]),
    (4, ts("08-31", "10:00:00"), [2, 3]),
    (5, ts("08-31", "11:00:00"), [1, 4]),
    (6, ts("08-31", "12:00:00"), [1, 99]),
    (7, ts("08-31", "13:00:00"), []),
    (8, ts("08-31", "23:55:00"), [2]),
    (9, ts("09-01", "10:00:00"), [2]),
    (10, ts("09-01", "23:59:59"), [1, 2]),
    (11, ts("09-02", "12:00:00"), [1]),
]

USER_ROWS = [
    (1, 1, "create_order", ts("08-30", "10:00:00")),
    (2, 2, "create_order", ts("08-30", "11:00:00")),
    (2, 2, "cancel_order", ts("08-30", "11:45:00")),
    (1, 3, "create_order", ts("08-31", "09:00:00")),
    (2, 4, "create_order", ts("08-31", "10:00:00")),
    (3, 5, "create_order", ts("08-31", "11:00:00")),
    (3, 6, "create_order", ts("08-31", "12:00:00")),
    (4, 7, "create_order", ts("08-31", "13:00:00")),
    (5, 8, "create_order", ts("08-31", "23:55:00")),
    (5, 8, "cancel_order", ts("09-01", "00:05:00")),
    (1, 9, "create_order", ts("09-01", "10:00:00")),
    (6, 10, "create_order", ts("09-02", "00:00:01")),
]

COURIER_ROWS = [
    (1, 1, "deliver_order", ts("08-30", "10:30:00")),
    (1, 2, "deliver_order", ts("08-30", "11:30:00")),
    (1, 3, "deliver_order", ts("08-31", "09:30:00")),
    (1, 4, "deliver_order", ts("08-31", "10:30:00")),
    (1, 5, "deliver_order", ts("08-31", "11:30:00")),
    (1, 6, "deliver_order", ts("08-31", "12:30:00")),
    (1, 7, "deliver_order", ts("08-31", "13:30:00")),
    (2, 9, "deliver_order", ts("09-02", "09:00:00")),
    (2, 10, "deliver_order", ts("09-02", "00:30:00")),
]

BREAD_ONLY = VatRule(reduced_names=("bread",))


def make_tables(spark, orders=ORDER_ROWS, products=PRODUCT_ROWS, users=USER_ROWS, couriers=COURIER_ROWS):
    return Tables.of(
        shop_orders=spark.createDataFrame(orders, SHOP_ORDERS),
        products=spark.createDataFrame(products, PRODUCTS),
        user_actions=spark.createDataFrame(users, USER_ACTIONS),
        courier_actions=spark.createDataFrame(couriers, COURIER_ACTIONS),
    )


@pytest.fixture(scope="module")
def golden(spark):
    return make_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_dynamics(golden):
    assert rows(reports.revenue_dynamics(golden)) == [
        (d("08-30"), D("410.03"), D("410.03"), None),
        (d("08-31"), D("468.03"), D("878.06"), D("14.15")),
        (d("09-01"), D("655.06"), D("1533.12"), D("39.96")),
    ]


def test_daily_unit_metrics(golden):
    assert rows(reports.daily_unit_metrics(golden)) == [
        (d("08-30"), D("205.02"), D("410.03"), D("410.03")),
        (d("08-31"), D("117.01"), D("156.01"), D("117.01")),
        (d("09-01"), D("150.02"), D("300.03"), D("300.03")),
        (d("09-02"), D("355.03"), D("355.03"), D("355.03")),
        (None, None, None, None),
    ]


def test_weekday_unit_metrics(golden):
    assert rows(reports.weekday_unit_metrics(golden)) == [
        ("Tuesday  ", 2, D("205.02"), D("410.03"), D("410.03")),
        ("Wednesday", 3, D("117.01"), D("156.01"), D("117.01")),
        ("Thursday ", 4, D("150.02"), D("300.03"), D("300.03")),
        ("Friday   ", 5, D("355.03"), D("355.03"), D("355.03")),
    ]


def test_running_unit_metrics_drops_days_without_new_payer(golden):
    assert rows(reports.running_unit_metrics(golden)) == [
        (d("08-30"), D("205.02"), D("410.03"), D("410.03")),
        (d("08-31"), D("175.61"), D("219.52"), D("175.61")),
        (d("09-02"), D("205.52"), D("246.62"), D("205.52")),
    ]


def test_new_user_revenue_share(golden):
    assert rows(reports.new_user_revenue_share(golden)) == [
        (d("08-30"), D("410.03"), D("410.03"), D("100.00"), D("0.00")),
        (d("08-31"), D("468.03"), D("112.00"), D("23.93"), D("76.07")),
        (d("09-01"), D("300.03"), None, None, None),
        (d("09-02"), D("355.03"), D("355.03"), D("100.00"), D("0.00")),
    ]


def test_product_revenue_share(golden):
    assert rows(reports.product_revenue_share(golden)) == [
        ("coffee", D("1200.12"), D("78.28")),
        ("bread", D("330.00"), D("21.52")),
        ("ДРУГОЕ", D("3.00"), D("0.20")),
    ]


def test_gross_profit(golden):
    got = rows(reports.gross_profit(golden, vat=BREAD_ONLY))
    columns = [
        ("revenue", ["410.03", "468.03", "355.03"]),
        ("costs", ["120290.00", "121710.00", "150415.00"]),
        ("tax", ["60.01", "65.51", "55.01"]),
        ("gross_profit", ["-119939.98", "-121307.48", "-150114.98"]),
        ("total_revenue", ["410.03", "878.06", "1533.12"]),
        ("total_costs", ["120290.00", "242000.00", "392415.00"]),
        ("total_tax", ["60.01", "125.52", "230.54"]),
        ("total_gross_profit", ["-119939.98", "-241247.46", "-391362.44"]),
        ("gross_profit_ratio", ["-29251.51", "-25918.74", "-42282.34"]),
        ("total_gross_profit_ratio", ["-29251.51", "-27475.05", "-25527.19"]),
    ]
    expected = [
        (day, *[D(values[i]) for _, values in columns])
        for i, day in enumerate([d("08-30"), d("08-31"), d("09-02")])
    ]
    assert got == expected


def test_empty_tables_give_empty_reports_with_schema(spark):
    empty = make_tables(spark, orders=[], products=[], users=[], couriers=[])
    for build in (
        reports.revenue_dynamics,
        reports.daily_unit_metrics,
        reports.running_unit_metrics,
        reports.weekday_unit_metrics,
        reports.new_user_revenue_share,
        reports.product_revenue_share,
        reports.gross_profit,
    ):
        df = build(empty)
        assert df.count() == 0
        assert all(isinstance(f.dataType, T.DataType) for f in df.schema.fields)
        assert len(df.columns) >= 3


def test_null_cancel_id_empties_running_metrics(spark):
    users = USER_ROWS + [(7, None, "cancel_order", ts("08-31", "15:00:00"))]
    tables = make_tables(spark, users=users)
    assert reports.running_unit_metrics(tables).count() == 0


def test_small_products_merge_on_rounded_share(spark):
    # Made-up catalogue: revenues 99,112, 444 and 444 in one paid order.
    products = [(1, "big", D("99112.00")), (2, "small a", D("444.00")), (3, "small b", D("444.00"))]
    orders = [(1, ts("08-30", "10:00:00"), [1, 2, 3])]
    users = [(1, 1, "create_order", ts("08-30", "10:00:00"))]
    tables = make_tables(spark, orders=orders, products=products, users=users, couriers=[])
    assert rows(reports.product_revenue_share(tables)) == [
        ("big", D("99112.00"), D("99.11")),
        ("ДРУГОЕ", D("888.00"), D("0.88")),
    ]


def test_share_exactly_at_threshold_is_kept(spark):
    products = [(1, "big", D("99505.00")), (2, "edge", D("495.00"))]
    orders = [(1, ts("08-30", "10:00:00"), [1, 2])]
    users = [(1, 1, "create_order", ts("08-30", "10:00:00"))]
    tables = make_tables(spark, orders=orders, products=products, users=users, couriers=[])
    assert rows(reports.product_revenue_share(tables)) == [
        ("big", D("99505.00"), D("99.51")),
        ("edge", D("495.00"), D("0.50")),
    ]


def test_bonus_goes_to_every_courier_reaching_five(spark):
    orders = [(i, ts("09-05", "10:00:00"), [1]) for i in range(1, 10)]
    users = [(1, i, "create_order", ts("09-05", "10:00:00")) for i in range(1, 10)]
    couriers = [(1 if i <= 4 else 2, i, "deliver_order", ts("09-05", "11:00:00")) for i in range(1, 10)]
    tables = make_tables(spark, orders=orders, users=users, couriers=couriers)
    from unitecon.operators.couriers import daily_courier_costs

    assert rows(daily_courier_costs(tables)) == [
        (d("09-05"), D("1350.00"), D("500.00"), D("1850.00"))
    ]


def test_zero_revenue_day_gives_null_ratio(spark):
    products = [(1, "free", D("0.00")), (2, "paid", D("10.00"))]
    orders = [(1, ts("08-30", "10:00:00"), [2]), (2, ts("08-31", "10:00:00"), [1])]
    users = [(1, 1, "create_order", ts("08-30", "10:00:00")), (1, 2, "create_order", ts("08-31", "10:00:00"))]
    tables = make_tables(spark, orders=orders, products=products, users=users, couriers=[])
    assert rows(reports.revenue_dynamics(tables)) == [
        (d("08-30"), D("10.00"), D("10.00"), None),
        (d("08-31"), D("0.00"), D("10.00"), D("-100.00")),
    ]
    assert rows(reports.new_user_revenue_share(tables))[1] == (d("08-31"), D("0.00"), None, None, None)
