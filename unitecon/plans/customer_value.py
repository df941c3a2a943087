"""What orders and customers earn over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitecon.functions.calendar import event_date
from unitecon.functions.decimals import money, round_percent, round_ratio
from unitecon.functions.tariffs import DEFAULT_TARIFFS, CostTariffs
from unitecon.functions.vat import DEFAULT_VAT, VatRule
from unitecon.operators.orders import paid_order_events
from unitecon.operators.relational import tasks_for
from unitecon.sources.schemas import DELIVER_ORDER
from unitecon.sources.tables import Tables


def order_contribution(tables: Tables, vat: VatRule = DEFAULT_VAT, tariffs: CostTariffs = DEFAULT_TARIFFS) -> DataFrame:
    """What each paid order earns after VAT, assembly and delivery pay.

    Every delivery row of an order is paid for, repeated ones too. Fixed costs
    and courier bonuses belong to days, not to orders, and are left out.
    """
    deliveries = (
        tables.courier_actions.where(F.col("action") == DELIVER_ORDER).groupBy("order_id").agg(F.count(F.lit(1)).alias("deliveries"))
    )
    priced = paid_order_events(tables, vat).join(deliveries, on="order_id", how="left")
    delivery = F.coalesce("deliveries", F.lit(0)) * tariffs.delivery_rate()
    parts = priced.select(
        "order_id",
        "user_id",
        "date",
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
        money(F.coalesce("tax", F.lit(0))).alias("tax"),
        tariffs.assembly_rate("date").alias("assembly_cost"),
        money(delivery).alias("delivery_cost"),
    )
    left = F.col("revenue") - F.col("tax") - F.col("assembly_cost") - F.col("delivery_cost")
    return parts.withColumn("contribution", money(left))


def cohort_lifetime_value(tables: Tables) -> DataFrame:
    """Retention and revenue per customer, by days since the cohort's first.

    Activity is first reduced to one row per customer and date, so a customer
    with very many orders weighs no more than the calendar allows. Both steps
    run in more tasks the more events there are. Dates on which a cohort did
    nothing come from the calendar of all events.
    """
    tasks = tasks_for(tables.user_actions, copies=2)
    seen = tables.user_actions.select("user_id", event_date("time").alias("date"), F.lit(None).cast("decimal(38,2)").alias("revenue"))
    paid = paid_order_events(tables).select("user_id", "date", "revenue")
    active = seen.unionByName(paid).dropna(subset=["user_id", "date"]).repartition(tasks, "user_id", "date")
    days = active.groupBy("user_id", "date").agg(F.sum("revenue").alias("revenue")).repartition(tasks, "user_id")
    cohorts = (
        days.withColumn("cohort_date", F.min("date").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", "date")
        .agg(F.count(F.lit(1)).alias("active_users"), money(F.sum("revenue")).alias("revenue"))
    )
    sizes = cohorts.where(F.col("date") == F.col("cohort_date")).select("cohort_date", F.col("active_users").alias("users"))
    calendar = tables.user_actions.select(event_date("time").alias("date")).dropna().distinct()
    grid = sizes.join(calendar, F.col("date") >= F.col("cohort_date")).join(cohorts, on=["cohort_date", "date"], how="left")
    filled = grid.withColumns(
        {
            "active_users": F.coalesce("active_users", F.lit(0).cast("bigint")),
            "revenue": money(F.coalesce("revenue", F.lit(0))),
        }
    )
    total = money(F.sum("revenue").over(Window.partitionBy("cohort_date").orderBy("date")))
    return filled.withColumn("total_revenue", total).select(
        "cohort_date",
        F.date_diff("date", "cohort_date").alias("day_number"),
        "users",
        "active_users",
        round_percent(F.col("active_users"), F.col("users")).alias("retention"),
        "revenue",
        "total_revenue",
        round_ratio(F.col("total_revenue"), F.col("users")).alias("lifetime_value"),
    )
