"""Diagnostics: order status, cancellations, unknown products, odd events.

These explain the reports' numbers: which orders count as paid and why,
which baskets name products the catalogue lacks, which orders are dated
differently by the two clocks, and how each customer spends over time.

Every per-order step aggregates by ``order_id`` first, so the joins between
orders, customer events and courier events are co-partitioned. Rows with a
NULL join key are split off before an outer join rather than shuffled to a
single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.functions.calendar import event_date
from unitecon.functions.decimals import money, round_percent
from unitecon.operators.orders import order_revenue, paid_orders
from unitecon.operators.relational import tasks_for, with_membership
from unitecon.sources.schemas import ACCEPT_ORDER, CANCEL_ORDER, CREATE_ORDER, DELIVER_ORDER
from unitecon.sources.tables import Tables


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def distinct_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order id with its creation time and basket length.

    Repeated export rows are copies, so any row gives the values. ``units``
    is the basket length, 0 for an empty list and NULL for a NULL one.
    """
    units = F.when(F.col("product_ids").isNull(), F.lit(None)).otherwise(F.size("product_ids"))
    return shop_orders.groupBy("order_id").agg(
        F.min("creation_time").alias("creation_time"),
        F.min(units).cast("bigint").alias("units"),
    )


def cancelled_orders(user_actions: DataFrame) -> DataFrame:
    """Orders with an exact ``'cancel_order'`` event: first cancel time, rows."""
    return (
        user_actions.where((F.col("action") == CANCEL_ORDER) & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("time").alias("first_cancel_time"), F.count(F.lit(1)).alias("cancel_rows"))
    )


def unknown_basket_products(tables: Tables) -> DataFrame:
    """Basket product ids missing from the catalogue, with units and orders."""
    units = tables.shop_orders.select(
        "order_id", F.explode("product_ids").alias("product_id")
    ).where(F.col("product_id").isNotNull())
    unknown = units.join(tables.products.select("product_id"), on="product_id", how="left_anti")
    return (
        unknown.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("units"), F.count_distinct("order_id").alias("orders"))
        .orderBy(F.desc("units"), F.asc("product_id"))
    )


def orders_without_actions(tables: Tables) -> DataFrame:
    """Orders that no customer event refers to."""
    referenced = tables.user_actions.where(F.col("order_id").isNotNull()).select("order_id")
    return distinct_orders(tables.shop_orders).join(referenced, on="order_id", how="left_anti")


def orders_with_repeated_actions(user_actions: DataFrame) -> DataFrame:
    """Orders left unpaid by two or more customer events, with their mix.

    Rows are first counted per identical (order, user, action, time), which
    also tells whether an exact repeat exists. They are dealt by order before,
    to more tasks the more events there are, so both counts stay small.
    """
    identical = (
        user_actions.where(F.col("order_id").isNotNull())
        .repartition(tasks_for(user_actions), "order_id")
        .groupBy("order_id", "user_id", "action", "time")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_order = identical.groupBy("order_id").agg(
        F.sum("copies").alias("action_rows"),
        F.sum(F.when(F.col("action") == CREATE_ORDER, F.col("copies")).otherwise(0)).alias("create_rows"),
        F.sum(F.when(F.col("action") == CANCEL_ORDER, F.col("copies")).otherwise(0)).alias("cancel_rows"),
        F.max(F.col("copies") >= 2).alias("has_exact_repeat"),
    )
    return per_order.where(F.col("action_rows") >= 2).select(
        "order_id",
        F.col("action_rows").cast("bigint").alias("action_rows"),
        F.col("create_rows").cast("bigint").alias("create_rows"),
        F.col("cancel_rows").cast("bigint").alias("cancel_rows"),
        (F.col("action_rows") - F.col("create_rows") - F.col("cancel_rows")).cast("bigint").alias("other_rows"),
        "has_exact_repeat",
    )


def order_status(tables: Tables) -> DataFrame:
    """One status row per order from its customer and courier events.

    The rows of all three tables meet in one aggregation, dealt by order
    before it, so that no task keeps a list of orders for each table.
    """
    no_time = F.lit(None).cast("timestamp_ntz").alias("time")
    orders = tables.shop_orders.select("order_id", F.lit("order").alias("source"), F.lit(None).cast("string").alias("action"), no_time)
    customer = tables.user_actions.select("order_id", F.lit("customer").alias("source"), "action", no_time)
    courier = tables.courier_actions.select("order_id", F.lit("courier").alias("source"), "action", "time")
    events = customer.unionByName(courier).where(F.col("order_id").isNotNull())
    by_customer, by_courier = F.col("source") == "customer", F.col("source") == "courier"
    delivery = by_courier & (F.col("action") == DELIVER_ORDER)
    found = (
        orders.unionByName(events)
        .repartition("order_id")
        .groupBy("order_id")
        .agg(
            _count_if(F.col("source") == "order").alias("exported"),
            _count_if(by_customer & (F.col("action") == CREATE_ORDER)).alias("created_rows"),
            _count_if(by_customer & (F.col("action") == CANCEL_ORDER)).alias("cancel_rows"),
            _count_if(by_customer).alias("events"),
            _count_if(by_courier & (F.col("action") == ACCEPT_ORDER)).alias("accepted"),
            _count_if(delivery).alias("delivered"),
            F.min(F.when(delivery, F.col("time"))).alias("delivered_at"),
        )
    )
    return found.where(F.col("exported") > 0).select(
        "order_id",
        "created_rows",
        "cancel_rows",
        (F.col("events") == 1).alias("paid"),
        (F.col("accepted") > 0).alias("accepted"),
        (F.col("delivered") > 0).alias("delivered"),
        "delivered_at",
    )


def delivered_cancelled_orders(tables: Tables) -> DataFrame:
    """Orders both cancelled by the customer and delivered by a courier."""
    customer = (
        tables.user_actions.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(F.when(F.col("action") == CANCEL_ORDER, F.col("time"))).alias("first_cancel_time"),
            _count_if(F.col("action") == CANCEL_ORDER).alias("cancels"),
            F.count(F.lit(1)).alias("events"),
        )
        .where(F.col("cancels") > 0)
    )
    first_delivery = F.min(F.struct(F.col("time").alias("time"), F.col("courier_id").alias("courier_id")))
    courier = (
        tables.courier_actions.where(
            (F.col("action") == DELIVER_ORDER) & F.col("order_id").isNotNull()
        )
        .groupBy("order_id")
        .agg(first_delivery.alias("first"))
    )
    return customer.join(courier, on="order_id", how="inner").select(
        "order_id",
        "first_cancel_time",
        F.col("first.time").alias("first_delivery_time"),
        F.col("first.courier_id").alias("courier_id"),
        (F.col("events") == 1).alias("paid"),
    )


def clock_mismatch_orders(tables: Tables) -> DataFrame:
    """Orders whose creation date differs from their create event's date.

    One row per (order, create event) pair; ``lag_seconds`` is whole seconds
    from creation to the event, truncated toward zero.
    """
    orders = tables.shop_orders.groupBy("order_id").agg(F.min("creation_time").alias("creation_time"))
    creates = tables.user_actions.where(F.col("action") == CREATE_ORDER).select(
        "order_id", F.col("time").alias("action_time")
    )
    pairs = orders.join(creates, on="order_id", how="inner")
    return pairs.where(event_date("creation_time") != event_date("action_time")).select(
        "order_id",
        "creation_time",
        "action_time",
        F.timestamp_diff("SECOND", F.col("creation_time"), F.col("action_time")).cast("bigint").alias(
            "lag_seconds"
        ),
    )


def user_lifetime_revenue(tables: Tables) -> DataFrame:
    """Per customer: events, paid orders, paid revenue, first and last time."""
    events = tables.user_actions.where(F.col("user_id").isNotNull())
    keyed = events.where(F.col("order_id").isNotNull())
    flagged = with_membership(keyed, paid_orders(tables.user_actions), "order_id", "is_paid").join(
        order_revenue(tables), on="order_id", how="left"
    )
    unkeyed = events.where(F.col("order_id").isNull()).select(
        "*", F.lit(False).alias("is_paid"), F.lit(None).cast("decimal(38,2)").alias("revenue")
    )
    rows = flagged.unionByName(unkeyed)
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("is_paid")).alias("paid_orders"),
        money(F.sum(F.when(F.col("is_paid"), F.col("revenue")))).alias("revenue"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def daily_action_counts(user_actions: DataFrame) -> DataFrame:
    """Customer events per date and exact action spelling.

    The ids of each date and action are dealt to more tasks the more events
    there are, and reduced to distinct ones there.
    """
    ids = F.array(
        F.struct(F.lit(True).alias("is_order"), F.col("order_id").alias("id")),
        F.struct(F.lit(False).alias("is_order"), F.col("user_id").alias("id")),
    )
    distinct = (
        user_actions.select(event_date("time").alias("date"), "action", F.inline(ids))
        .where(~F.col("is_order") | F.col("id").isNotNull())
        .repartition(tasks_for(user_actions, copies=2), "date", "action", "is_order", "id")
        .groupBy("date", "action", "is_order", "id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return distinct.groupBy("date", "action").agg(
        F.coalesce(F.sum(F.when(~F.col("is_order"), F.col("rows"))), F.lit(0)).alias("events"),
        _count_if(F.col("is_order")).alias("orders"),
        _count_if(~F.col("is_order") & F.col("id").isNotNull()).alias("users"),
    )


def daily_cancellation_rate(tables: Tables) -> DataFrame:
    """Share of each creation date's orders that were ever cancelled."""
    orders = tables.shop_orders.groupBy("order_id").agg(
        event_date(F.min("creation_time")).alias("date")
    )
    cancelled = cancelled_orders(tables.user_actions).select("order_id")
    flagged = with_membership(orders, cancelled, "order_id", "cancelled")
    per_day = flagged.groupBy("date").agg(
        F.count(F.lit(1)).alias("orders"),
        _count_if(F.col("cancelled")).alias("cancelled"),
    )
    return per_day.withColumn("cancel_rate", round_percent(F.col("cancelled"), F.col("orders")))
