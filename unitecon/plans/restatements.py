"""How each day's revenue changes as later events arrive.

An order is paid while exactly one event names it. So its value is gained on
the day of its first event and lost on the day of its second, and a running
sum of gains and losses gives what every later report would have shown. Orders
are never joined with all dates; only daily sums meet the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitecon.functions.calendar import event_date
from unitecon.functions.decimals import money
from unitecon.sources.tables import Tables


def paid_spells(user_actions: DataFrame) -> DataFrame:
    """``order_id, gained, lost``: the days between which an order is paid.

    Orders with two events on their first day are never paid as of a date, and
    are left out; ``lost`` is NULL for orders with a single event.
    """
    days = (
        user_actions.select("order_id", event_date("time").alias("day"))
        .dropna()
        .groupBy("order_id", "day")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    spells = days.groupBy("order_id").agg(
        F.min(F.struct("day", "events")).alias("first"), F.sort_array(F.collect_set("day")).alias("days")
    )
    return spells.where("first.events = 1").select(
        "order_id", F.col("first.day").alias("gained"), F.get("days", F.lit(1)).alias("lost")
    )


def revenue_restatements(tables: Tables) -> DataFrame:
    """Paid revenue of every creation date as of every later event date."""
    units = tables.shop_orders.select(
        "order_id", event_date("creation_time").alias("date"), F.explode("product_ids").alias("product_id")
    )
    values = (
        units.join(tables.products.select("product_id", "price"), on="product_id")
        .groupBy("order_id", "date")
        .agg(F.sum("price").alias("value"))
    )
    moves = F.inline(
        F.array(
            F.struct(F.col("gained").alias("as_of_date"), F.col("value").alias("moved")),
            F.struct(F.col("lost").alias("as_of_date"), (-F.col("value")).alias("moved")),
        )
    )
    moved = (
        values.join(paid_spells(tables.user_actions), on="order_id")
        .select("date", moves)
        .dropna(subset=["date", "as_of_date"])
        .groupBy("date", "as_of_date")
        .agg(money(F.sum("moved")).alias("moved"))
    )

    created = tables.shop_orders.select(event_date("creation_time").alias("date")).dropna().distinct()
    reported = tables.user_actions.select(event_date("time").alias("as_of_date")).dropna().distinct()
    shown = created.join(reported, F.col("as_of_date") >= F.col("date"))
    # Events may precede their order's creation date: they move revenue on
    # days that are not shown, but count from the first shown day on.
    rows = moved.withColumn("shown", F.lit(False)).unionByName(
        shown.select("date", "as_of_date", money(F.lit(0)).alias("moved"), F.lit(True).alias("shown"))
    )
    days = rows.groupBy("date", "as_of_date").agg(F.sum("moved").alias("moved"), F.max("shown").alias("shown"))
    by_date = Window.partitionBy("date").orderBy("as_of_date")
    revenue = money(F.coalesce(F.sum("moved").over(by_date), F.lit(0)))
    return (
        days.select("date", "as_of_date", "shown", revenue.alias("revenue"))
        .where("shown")
        .select("date", "as_of_date", "revenue", money(F.col("revenue") - F.lag("revenue").over(by_date)).alias("change"))
    )
