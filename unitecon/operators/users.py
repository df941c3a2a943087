"""Customers: first days, new and paying users, and audience counts.

A customer's events are ordered by time, then ``order_id`` with NULLs last.
Events with a NULL ``user_id`` form one group, which counts as one user
where a rule says so.

Skew: one corporate account may hold a large share of all events. Nothing
here windows or sorts by ``user_id``; every per-user step is an aggregation
(``min``, ``max``, ``count``) that Spark combines map-side before the
shuffle, so a hot account costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitecon.functions.calendar import event_date
from unitecon.functions.decimals import money
from unitecon.operators.orders import paid_order_events, paid_orders
from unitecon.operators.relational import not_in
from unitecon.sources.schemas import CANCEL_ORDER
from unitecon.sources.tables import Tables


def uncancelled_actions(user_actions: DataFrame) -> DataFrame:
    """Events on orders never cancelled (SQL ``order_id NOT IN`` cancels).

    Only the exact spelling ``'cancel_order'`` cancels. One cancel with a
    NULL ``order_id`` empties the result.
    """
    cancels = user_actions.where(F.col("action") == CANCEL_ORDER)
    return not_in(user_actions, cancels, "order_id")


def user_first_day(user_actions: DataFrame) -> DataFrame:
    """Each non-NULL customer's first active date, over events of any kind."""
    return (
        user_actions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(event_date(F.min("time")).alias("date"))
    )


def action_dates(user_actions: DataFrame) -> DataFrame:
    """Every calendar date with at least one customer event."""
    return user_actions.select(event_date("time").alias("date")).distinct()


def _first_events(user_actions: DataFrame) -> DataFrame:
    """Per user (NULL users as one group), the date and order of the first event."""
    first = F.min(
        F.struct(
            F.col("time").alias("time"),
            F.col("order_id").isNull().alias("no_order"),
            F.col("order_id").alias("order_id"),
        )
    )
    return (
        user_actions.groupBy("user_id")
        .agg(first.alias("first"))
        .select(
            "user_id",
            event_date("first.time").alias("date"),
            F.col("first.order_id").alias("order_id"),
        )
    )


def _with_all_dates(user_actions: DataFrame, counts: DataFrame, column: str) -> DataFrame:
    return (
        action_dates(user_actions)
        .join(counts, on="date", how="left")
        .select("date", F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias(column))
    )


def daily_new_users(user_actions: DataFrame) -> DataFrame:
    """Users whose first event falls on each date; zeros for other event dates."""
    counts = (
        user_actions.groupBy("user_id")
        .agg(event_date(F.min("time")).alias("date"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    return _with_all_dates(user_actions, counts, "new_users")


def daily_new_paying_users(user_actions: DataFrame) -> DataFrame:
    """Non-NULL users per date of their first event on a never-cancelled order."""
    return (
        uncancelled_actions(user_actions)
        .groupBy("user_id")
        .agg(event_date(F.min("time")).alias("date"))
        .where(F.col("user_id").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("new_paying_users"))
    )


def daily_first_events(user_actions: DataFrame) -> DataFrame:
    """Per date with either: ``new_users`` and ``new_paying_users``.

    Counts what ``daily_new_users`` and ``daily_new_paying_users`` count, but
    in one pass: events are reduced to one row per order and user, each order
    learns whether any of them cancels it, and each user's first event and
    first event on a never-cancelled order are aggregated together. Rows
    without an order stay apart by user, so they don't crowd one partition.
    """
    cancels = F.coalesce(F.col("action") == CANCEL_ORDER, F.lit(False))
    order_users = user_actions.groupBy("order_id", "user_id").agg(
        F.min("time").alias("time"), F.max(cancels).alias("cancels")
    )
    same_order = Window.partitionBy("order_id", F.when(F.col("order_id").isNull(), F.col("user_id")))
    unknown = user_actions.where(cancels & F.col("order_id").isNull())
    never_cancelled = F.col("order_id").isNotNull() & ~F.max("cancels").over(same_order)
    firsts = (
        order_users.select("user_id", "time", never_cancelled.alias("never_cancelled"))
        .groupBy("user_id")
        .agg(F.min("time").alias("first"), F.min(F.when(F.col("never_cancelled"), F.col("time"))).alias("paying"))
    )
    paying = F.when(F.col("user_id").isNotNull(), event_date("paying"))
    days = firsts.select(
        F.explode(
            F.array(
                F.struct(event_date("first").alias("date"), F.lit(1).alias("new"), F.lit(0).alias("pays")),
                F.struct(paying.alias("date"), F.lit(0).alias("new"), F.lit(1).alias("pays")),
            )
        ).alias("day")
    ).select("day.*")
    return (
        days.where(F.col("date").isNotNull() & ((F.col("new") == 1) | ~unknown.exists()))
        .groupBy("date")
        .agg(F.sum("new").alias("new_users"), F.sum("pays").alias("new_paying_users"))
    )


def daily_first_action_paid(user_actions: DataFrame) -> DataFrame:
    """Per event date, users whose very first event is on a paid order."""
    counts = (
        _first_events(user_actions)
        .join(paid_orders(user_actions), on="order_id", how="left_semi")
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    return _with_all_dates(user_actions, counts, "users")


def daily_new_user_revenue(tables: Tables) -> DataFrame:
    """Daily paid revenue and the part earned on users' first active days.

    Revenue is dated by the order's single customer event. Per-user revenue
    is first summed per (user, date), so the join with first days sees at
    most one row per user and date however active the user is.
    """
    user_days = (
        paid_order_events(tables)
        .groupBy("user_id", "date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    firsts = user_first_day(tables.user_actions).select(
        "user_id", "date", F.lit(True).alias("first_day")
    )
    marked = user_days.join(firsts, on=["user_id", "date"], how="left")
    return marked.groupBy("date").agg(
        money(F.sum("revenue")).alias("revenue"),
        money(F.sum(F.when(F.col("first_day"), F.col("revenue")))).alias("new_users_revenue"),
    )


def audience_totals(pairs: DataFrame, keys: list[str], bit_sets: dict[str, Column] | None = None) -> DataFrame:
    """Revenue and audience counts behind ARPU, ARPPU and AOV, per ``keys``.

    ``pairs`` are ``action_revenue`` rows. Columns: ``keys..., revenue, users,
    paying_users, paid_orders``. A paid order has exactly one event, hence
    exactly one pair, so counting paid pairs counts distinct paid orders.
    Distinct users are counted in two aggregation levels, per (keys, user)
    and then per keys, instead of one multi-distinct aggregate. ``bit_sets``
    adds columns that hold the OR of whole numbers given per pair.
    """
    bit_sets = bit_sets or {}
    per_user = pairs.groupBy(*keys, "user_id").agg(
        F.sum(F.when(F.col("is_paid"), F.col("revenue"))).alias("revenue"),
        F.count(F.when(F.col("is_paid"), F.lit(1))).alias("paid_pairs"),
        F.max(F.col("is_paid")).alias("pays"),
        *[F.bit_or(bits).alias(name) for name, bits in bit_sets.items()],
    )
    return per_user.groupBy(*keys).agg(
        money(F.sum("revenue")).alias("revenue"),
        F.count("user_id").alias("users"),
        F.count(F.when(F.col("pays") & F.col("user_id").isNotNull(), F.lit(1))).alias("paying_users"),
        F.sum("paid_pairs").cast("bigint").alias("paid_orders"),
        *[F.bit_or(name).alias(name) for name in bit_sets],
    )
