"""Courier deliveries and what they cost.

A paid delivery is a ``courier_actions`` row with action exactly
``'deliver_order'`` on a paid order, dated by the delivery's own time.
Repeated rows each count. Every courier reaching the bonus threshold on a
day earns the bonus, however many do; it is not a top-k. The shared dispatch
account is an ordinary courier: the (courier, date) counts are combined
map-side, so its volume does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.functions.calendar import event_date
from unitecon.functions.decimals import money
from unitecon.functions.tariffs import DEFAULT_TARIFFS, CostTariffs
from unitecon.operators.orders import paid_orders
from unitecon.sources.schemas import DELIVER_ORDER
from unitecon.sources.tables import Tables


def paid_deliveries(tables: Tables) -> DataFrame:
    """Delivery events of paid orders: ``courier_id, order_id, date``."""
    deliveries = tables.courier_actions.where(F.col("action") == DELIVER_ORDER)
    return deliveries.join(paid_orders(tables.user_actions), on="order_id", how="left_semi").select(
        "courier_id", "order_id", event_date("time").alias("date")
    )


def courier_day_deliveries(tables: Tables, tariffs: CostTariffs = DEFAULT_TARIFFS) -> DataFrame:
    """Paid deliveries per courier and day, and whether they earn the bonus."""
    return (
        paid_deliveries(tables)
        .groupBy("courier_id", "date")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .withColumn("bonus_eligible", F.col("deliveries") >= F.lit(tariffs.bonus_min_deliveries))
    )


def courier_daily_earnings(tables: Tables, tariffs: CostTariffs = DEFAULT_TARIFFS) -> DataFrame:
    """Per courier and day: deliveries, per-delivery pay, bonus and earnings."""
    days = courier_day_deliveries(tables, tariffs)
    pay = money(F.col("deliveries") * tariffs.delivery_rate())
    bonus = money(F.when(F.col("bonus_eligible"), tariffs.bonus_rate("date")).otherwise(F.lit(0)))
    return days.select(
        "courier_id",
        "date",
        "deliveries",
        pay.alias("pay"),
        bonus.alias("bonus"),
    ).withColumn("earnings", money(F.col("pay") + F.col("bonus")))


def daily_delivery_pay(tables: Tables, tariffs: CostTariffs = DEFAULT_TARIFFS) -> DataFrame:
    """Paid deliveries per day and their per-delivery pay."""
    return (
        paid_deliveries(tables)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .withColumn("delivery_pay", money(F.col("deliveries") * tariffs.delivery_rate()))
    )


def daily_courier_bonus(tables: Tables, tariffs: CostTariffs = DEFAULT_TARIFFS) -> DataFrame:
    """Per day with a qualifying courier: their number and the bonus paid."""
    return (
        courier_day_deliveries(tables, tariffs)
        .where(F.col("bonus_eligible"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("couriers"))
        .withColumn("bonus", money(F.col("couriers") * tariffs.bonus_rate("date")))
    )


def daily_courier_costs(tables: Tables, tariffs: CostTariffs = DEFAULT_TARIFFS) -> DataFrame:
    """Per day with a paid delivery: delivery pay, bonuses (0 if none), total."""
    per_day = courier_day_deliveries(tables, tariffs).groupBy("date").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count(F.when(F.col("bonus_eligible"), F.lit(1))).alias("couriers"),
    )
    return per_day.select(
        "date",
        money(F.col("deliveries") * tariffs.delivery_rate()).alias("delivery_pay"),
        money(F.col("couriers") * tariffs.bonus_rate("date")).alias("bonus"),
    ).withColumn("courier_costs", money(F.col("delivery_pay") + F.col("bonus")))
