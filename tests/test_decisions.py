"""Offers, staffing and order value on small hand-made tables and on odd rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

from tests.conftest import data_dir
from unitecon.operators.baskets import products_bought_together
from unitecon.operators.costs import daily_sales
from unitecon.plans.customer_value import order_contribution
from unitecon.plans.open_deliveries import hourly_open_deliveries
from unitecon.sources.schemas import TABLE_SCHEMAS
from unitecon.sources.tables import Tables

NOON = dt.datetime(2022, 9, 1, 12)


def made_up(spark, **rows):
    return Tables(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in TABLE_SCHEMAS.items()})


def test_pairs_with_a_long_basket_and_a_share_at_the_limit(spark):
    baskets = [list(range(150)), [1, 2, 2, None, 999], [1, 2], [3], [2, 3], [999], []] + [[5]] * 3
    tables = made_up(
        spark,
        shop_orders=[(i, NOON, basket) for i, basket in enumerate(baskets)],
        products=[(i, "same name", Decimal(1)) for i in range(150)],
        user_actions=[(1, i, "create_order", NOON) for i in range(len(baskets))],
    )
    sets = [{x for x in basket if x is not None and x < 150} for basket in baskets]
    sets = [s for s in sets if s]
    pairs = Counter(pair for s in sets for pair in permutations(s, 2))
    for share in ("12.5", "25", "37.5", "37.6"):
        got = {(r.product_id, r.other_product_id): r.orders for r in products_bought_together(tables, share).collect()}
        assert got == {pair: n for pair, n in pairs.items() if Decimal(100 * n) / len(sets) >= Decimal(share)}


def test_open_deliveries_with_ties_at_one_instant(spark):
    def at(minutes):
        return NOON + dt.timedelta(minutes=minutes)

    spans = [(0, 60), (10, 20), (20, 30), (20, 20), (59, 200), (60, 61)]
    events = [(9, i, action, at(t)) for i, span in enumerate(spans) for action, t in zip(("accept_order", "deliver_order"), span)]
    events += [(9, 50, "accept_order", at(5)), (9, 51, "deliver_order", at(5)), (9, None, "accept_order", at(1)), (9, 1, "deliver_order", at(2))]
    got = [tuple(r) for r in hourly_open_deliveries(made_up(spark, courier_actions=events).courier_actions).orderBy("hour").collect()]
    assert got == [(at(0), 5, 3, 2, 2), (at(60), 1, 2, 2, 1), (at(180), 0, 1, 1, 0)]


def test_order_contribution_adds_up(spark):
    tables = Tables.read(spark, str(data_dir() / "odd"))
    rows = order_contribution(tables).collect()
    paid = Counter(r.order_id for r in tables.courier_actions.where("action = 'deliver_order'").collect())
    totals = defaultdict(lambda: [0, 0])
    for r in rows:
        assert r.delivery_cost == 150 * paid[r.order_id]
        assert r.assembly_cost == (140 if r.date and r.date.month == 8 else 115)
        assert r.contribution == r.revenue - r.tax - r.assembly_cost - r.delivery_cost
        totals[r.date][0] += r.revenue
        totals[r.date][1] += r.tax
    assert len(rows) == len({r.order_id for r in rows})
    assert totals == {r.date: [r.revenue or 0, r.tax or 0] for r in daily_sales(tables).collect()}
