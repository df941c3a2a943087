"""Orders, baskets and their value.

Rules shared by every report:

* A **paid order** is a non-NULL ``order_id`` found in exactly one
  ``user_actions`` row, whatever its action. A lone cancel is paid; a
  repeated create, or create plus cancel, is not.
* A basket holds one element per unit sold. Repeated elements count each
  time, and a repeated ``shop_orders`` row adds its units again. NULL and
  empty baskets hold no units.
* Units are priced from the catalogue by ``product_id``. Unknown ids are
  dropped from sales; NULL prices add nothing.

Plan shape: every order-level operator deals rows by ``order_id``, so joins
between them are co-partitioned and need no further shuffle. The catalogue
is fixed-size; Spark broadcasts it when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
otherwise.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitecon.functions.calendar import event_date
from unitecon.functions.decimals import money
from unitecon.functions.vat import DEFAULT_VAT, VatRule
from unitecon.operators.relational import tasks_for
from unitecon.sources.tables import Tables


def paid_events(user_actions: DataFrame) -> DataFrame:
    """``order_id, user_id, time`` of the only event of every paid order.

    Over one row, ``min`` is the row's own value, so the count that finds paid
    orders also returns their event.
    """
    return (
        user_actions.where(F.col("order_id").isNotNull())
        .repartition(tasks_for(user_actions), "order_id")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("events"), F.min("user_id").alias("user_id"), F.min("time").alias("time"))
        .where(F.col("events") == 1)
        .select("order_id", "user_id", "time")
    )


def paid_orders(user_actions: DataFrame) -> DataFrame:
    """``order_id`` of every order with exactly one customer event."""
    return paid_events(user_actions).select("order_id")


def basket_units(shop_orders: DataFrame) -> DataFrame:
    """One row per basket element, with its 1-based ``position``."""
    return shop_orders.select(
        "order_id",
        "creation_time",
        F.posexplode("product_ids").alias("pos", "product_id"),
    ).select(
        "order_id",
        "creation_time",
        (F.col("pos") + 1).cast("int").alias("position"),
        "product_id",
    )


def priced_catalogue(products: DataFrame, vat: VatRule = DEFAULT_VAT) -> DataFrame:
    """Catalogue with each product's contained VAT, computed once per product."""
    return products.select(
        "product_id",
        "name",
        "price",
        vat.unit_tax("price", "name").alias("tax"),
        F.lit(True).alias("known"),
    )


def order_values(tables: Tables, vat: VatRule = DEFAULT_VAT) -> DataFrame:
    """Per order with at least one basket element: counts, value and VAT.

    Columns: ``order_id, creation_time, elements, matched_units, revenue,
    tax``. ``revenue`` and ``tax`` are NULL when no element matched a priced
    product. Whole baskets are dealt by order, to as many tasks as the events
    of ``paid_events``; the explode, the catalogue join and the sums follow there.
    """
    baskets = tables.shop_orders.repartition(tasks_for(tables.user_actions, tables.shop_orders), "order_id")
    units = baskets.select(
        "order_id", "creation_time", F.explode("product_ids").alias("product_id")
    )
    priced = units.join(priced_catalogue(tables.products, vat), on="product_id", how="left")
    return priced.groupBy("order_id").agg(
        F.min("creation_time").alias("creation_time"),
        F.count(F.lit(1)).alias("elements"),
        F.count("known").alias("matched_units"),
        F.sum("price").alias("revenue"),
        F.sum("tax").alias("tax"),
    )


def order_revenue(tables: Tables) -> DataFrame:
    """Basket value of every order with at least one element, paid or not."""
    return order_values(tables).select("order_id", money(F.col("revenue")).alias("revenue"))


def paid_order_values(tables: Tables, vat: VatRule = DEFAULT_VAT) -> DataFrame:
    """Paid orders with at least one matched unit: creation time, value, VAT."""
    shared = _shared_paid_orders(tables, vat)
    if shared is not None:
        return shared.select("order_id", "creation_time", "matched_units", "revenue", "tax")
    return (
        order_values(tables, vat)
        .join(paid_orders(tables.user_actions), on="order_id", how="left_semi")
        .where(F.col("matched_units") > 0)
        .select(
            "order_id",
            "creation_time",
            "matched_units",
            money(F.col("revenue")).alias("revenue"),
            money(F.col("tax")).alias("tax"),
        )
    )


def paid_order_rows(tables: Tables) -> DataFrame:
    """``shop_orders`` rows of paid orders, filtered before any explode."""
    return tables.shop_orders.join(paid_orders(tables.user_actions), on="order_id", how="left_semi")


def order_lines(tables: Tables) -> DataFrame:
    """One priced row per unit of a paid order that the catalogue knows."""
    units = paid_order_rows(tables).select(
        "order_id", "creation_time", F.explode("product_ids").alias("product_id")
    )
    catalogue = tables.products.select("product_id", "name", "price")
    return units.join(catalogue, on="product_id", how="inner").select(
        "order_id", "creation_time", "product_id", "name", "price"
    )


def daily_revenue(tables: Tables) -> DataFrame:
    """Paid revenue per calendar date of order creation."""
    return (
        paid_order_values(tables)
        .groupBy(event_date("creation_time").alias("date"))
        .agg(money(F.sum("revenue")).alias("revenue"))
    )


def valued_events(tables: Tables) -> DataFrame:
    """Every customer event on an order with a basket element, with the order's value.

    Columns: ``order_id, creation_time, matched_units, revenue, tax, user_id,
    action, time, is_paid``; VAT by the default rule. An order without events
    gives one row with NULL event columns. ``is_paid`` marks paid orders: their
    events are counted in the shuffle that the join needs anyway.
    """
    if tables.valued_events is not None:
        return tables.valued_events
    events = tables.user_actions.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "user_id",
        "action",
        "time",
        (F.count(F.lit(1)).over(Window.partitionBy("order_id")) == 1).alias("only_event"),
    )
    return order_values(tables).join(events, on="order_id", how="left").select(
        "order_id",
        "creation_time",
        "matched_units",
        money(F.col("revenue")).alias("revenue"),
        money(F.col("tax")).alias("tax"),
        "user_id",
        "action",
        "time",
        F.coalesce("only_event", F.lit(False)).alias("is_paid"),
    )


def share_valued_events(tables: Tables, path: str) -> Tables:
    """``tables`` for several reports: their valued events are written to the new folder ``path`` once."""
    found = valued_events(tables)
    found.write.parquet(path)
    return replace(tables, valued_events=found.sparkSession.read.schema(found.schema).parquet(path))


def _shared_paid_orders(tables: Tables, vat: VatRule) -> DataFrame | None:
    """Rows of paid orders with a matched unit, one each, if ``tables`` has them under this VAT rule."""
    if tables.valued_events is None or vat != DEFAULT_VAT:
        return None
    return tables.valued_events.where(F.col("is_paid") & (F.col("matched_units") > 0))


def action_revenue(tables: Tables) -> DataFrame:
    """Every customer event on a valued order, with the order's value.

    Each event of an order with a basket element gives one row, and an order
    without events gives one row with NULL ``date``, ``user_id`` and ``action``.
    """
    return valued_events(tables).select(
        event_date("time").alias("date"),
        "user_id",
        "order_id",
        "action",
        "revenue",
        "is_paid",
    )


def paid_order_events(tables: Tables, vat: VatRule = DEFAULT_VAT) -> DataFrame:
    """Each paid, valued order with its single customer event.

    Columns: ``order_id, user_id, date, revenue, tax``; ``date`` is the
    event's calendar date, which may differ from the creation date.
    """
    shared = _shared_paid_orders(tables, vat)
    if shared is not None:
        return shared.select("order_id", "user_id", event_date("time").alias("date"), "revenue", "tax")
    return (
        order_values(tables, vat)
        .where(F.col("matched_units") > 0)
        .join(paid_events(tables.user_actions), on="order_id", how="inner")
        .select(
            "order_id",
            "user_id",
            event_date("time").alias("date"),
            money(F.col("revenue")).alias("revenue"),
            money(F.col("tax")).alias("tax"),
        )
    )
