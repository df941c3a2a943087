"""Data-quality rules on the raw tables, quarantine, and report laws.

The reports read the raw tables as they are, because their definitions
depend on the dirt (a repeated create makes an order unpaid). These jobs
only measure and separate it, and check that published reports agree with
each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitecon.plans import reports
from unitecon.sources.schemas import (
    ACCEPT_ORDER,
    CANCEL_ORDER,
    CREATE_ORDER,
    DELIVER_ORDER,
    USER_ACTIONS,
)
from unitecon.sources.tables import Tables
from unitecon.sources.versions import current_table, make_current, new_version


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def _not_one_of(col: str, values: tuple[str, ...]) -> F.Column:
    return ~F.coalesce(F.col(col).isin(list(values)), F.lit(False))


def _as_rules(one_row: DataFrame, table: str) -> DataFrame:
    """Turn a one-row frame of counts into (table_name, rule, violations) rows."""
    rules = one_row.columns
    return one_row.unpivot([], rules, "rule", "violations").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("bigint").alias("violations")
    )


def _repeated_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows, as a one-row frame."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_rows"))


def _unknown_orders(events: DataFrame, shop_orders: DataFrame) -> DataFrame:
    known = shop_orders.select("order_id")
    unknown = events.where(F.col("order_id").isNotNull()).join(known, on="order_id", how="left_anti")
    return unknown.agg(F.count(F.lit(1)).alias("unknown_order"))


def input_quality_report(tables: Tables) -> DataFrame:
    """Violations of each data-quality rule in the four raw tables (14 rows)."""
    orders = tables.shop_orders
    baskets = orders.agg(
        _count_if(F.col("product_ids").isNull()).alias("null_basket"),
        _count_if(F.size("product_ids") == 0).alias("empty_basket"),
    )
    known = tables.products.select("product_id", F.lit(True).alias("known"))
    elements = orders.select(F.explode("product_ids").alias("product_id")).join(
        known, on="product_id", how="left"
    )
    unknown_units = elements.agg(_count_if(F.col("known").isNull()).alias("unknown_product_units"))

    products = tables.products.agg(
        _count_if(F.col("name").isNull()).alias("null_name"),
        _count_if(F.col("price").isNull()).alias("null_price"),
    )

    users = tables.user_actions
    user_rules = users.agg(
        _count_if(F.col("user_id").isNull()).alias("null_user_id"),
        _count_if(F.col("order_id").isNull()).alias("null_order_id"),
        _count_if(_not_one_of("action", (CREATE_ORDER, CANCEL_ORDER))).alias("unknown_action"),
    )

    couriers = tables.courier_actions
    courier_rules = couriers.agg(
        _count_if(F.col("order_id").isNull()).alias("null_order_id"),
        _count_if(_not_one_of("action", (ACCEPT_ORDER, DELIVER_ORDER))).alias("unknown_action"),
    )

    parts = [
        _as_rules(_repeated_rows(orders), "shop_orders"),
        _as_rules(baskets, "shop_orders"),
        _as_rules(unknown_units, "shop_orders"),
        _as_rules(products, "products"),
        _as_rules(user_rules, "user_actions"),
        _as_rules(_unknown_orders(users, orders), "user_actions"),
        _as_rules(_repeated_rows(users), "user_actions"),
        _as_rules(courier_rules, "courier_actions"),
        _as_rules(_unknown_orders(couriers, orders), "courier_actions"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


QUARANTINE_RULES = ("null_user_id", "null_order_id", "unknown_action", "unknown_order", "null_time")
"""Quarantine rules for customer events, in the order they are checked."""


def label_user_actions(tables: Tables) -> DataFrame:
    """Customer events with ``reason``: the first rule each fails, else NULL."""
    events = tables.user_actions
    known = tables.shop_orders.select("order_id").distinct().select("order_id", F.lit(True).alias("known"))
    keyed = events.where(F.col("order_id").isNotNull()).join(known, on="order_id", how="left")
    unkeyed = events.where(F.col("order_id").isNull()).withColumn("known", F.lit(None).cast("boolean"))
    rows = keyed.unionByName(unkeyed)
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(F.col("order_id").isNull(), F.lit("null_order_id"))
        .when(_not_one_of("action", (CREATE_ORDER, CANCEL_ORDER)), F.lit("unknown_action"))
        .when(F.col("known").isNull(), F.lit("unknown_order"))
        .when(F.col("time").isNull(), F.lit("null_time"))
    )
    return rows.select(*USER_ACTIONS.fieldNames(), reason.alias("reason"))


class QuarantineCountMismatch(RuntimeError):
    """Clean plus quarantined rows do not add up to the input rows."""


def quarantine_user_actions(tables: Tables, target: str) -> DataFrame:
    """Split customer events into clean and quarantined rows at ``target``.

    Writes two tables: ``clean`` holds the usable events (declared columns
    only), ``quarantined`` the rest with their ``reason``. Both are replaced
    on every run. Returns the quarantined rows, after checking that the two
    tables add up to the input.
    """
    labelled = label_user_actions(tables)
    clean = labelled.where(F.col("reason").isNull()).select(*USER_ACTIONS.fieldNames())
    spark = tables.user_actions.sparkSession
    parts = {"clean": clean, "quarantined": labelled.where(F.col("reason").isNotNull())}
    for name, rows in parts.items():
        folder = new_version(f"{target}/{name}")
        rows.write.parquet(folder)
        make_current(spark, f"{target}/{name}", folder)
    quarantined = current_table(spark, f"{target}/quarantined", labelled.schema)
    usable, rejected = clean_user_actions(spark, target).count(), quarantined.count()
    expected = tables.user_actions.count()
    if usable + rejected != expected:
        raise QuarantineCountMismatch(f"clean {usable} + quarantined {rejected} != input {expected}")
    return quarantined


def clean_user_actions(spark: SparkSession, target: str) -> DataFrame:
    """The clean table written by ``quarantine_user_actions``."""
    return current_table(spark, f"{target}/clean", USER_ACTIONS)


class ReportLawViolated(RuntimeError):
    """A consistency law between published reports does not hold."""


CHECKS_SCHEMA = T.StructType(
    [T.StructField("check_name", T.StringType()), T.StructField("passed", T.BooleanType())]
)


def consistency_checks(tables: Tables) -> DataFrame:
    """Four laws between the reports, one row each (lazy, never raises)."""
    dynamics = reports.revenue_dynamics(tables)
    shares = reports.product_revenue_share(tables)
    unit = reports.daily_unit_metrics(tables)
    split = reports.new_user_revenue_share(tables)
    profit = reports.gross_profit(tables)

    last_total = dynamics.agg(F.max_by("total_revenue", "date").alias("v")).select(
        F.coalesce(F.col("v"), F.lit(0)).cast("decimal(38,2)").alias("v")
    )
    share_total = shares.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("v"))
    product_total = share_total.select(
        F.lit("product_revenue_total").alias("check_name"),
        (F.col("v") == last_total.scalar()).alias("passed"),
    )
    arpu = unit.agg(
        F.lit("arpu_le_arppu").alias("check_name"),
        (_count_if(F.col("arpu") > F.col("arppu")) == 0).alias("passed"),
    )
    both = F.col("new_users_revenue_share").isNotNull() & F.col("old_users_revenue_share").isNotNull()
    off = F.abs(F.col("new_users_revenue_share") + F.col("old_users_revenue_share") - F.lit(100))
    shares_100 = split.agg(
        F.lit("shares_sum_100").alias("check_name"),
        (_count_if(both & (off > F.lit(0.01))) == 0).alias("passed"),
    )
    identity = profit.agg(
        F.lit("gross_profit_identity").alias("check_name"),
        (
            _count_if(
                # A day of unpriced units only has neither revenue nor profit.
                ~F.col("gross_profit").eqNullSafe(F.col("revenue") - F.col("tax") - F.col("costs"))
            )
            == 0
        ).alias("passed"),
    )
    return product_total.unionByName(arpu).unionByName(shares_100).unionByName(identity)


def report_consistency_checks(tables: Tables) -> DataFrame:
    """Evaluate the report laws; raise ``ReportLawViolated`` if any fails.

    Returns the four (check_name, passed) rows.
    """
    rows = consistency_checks(tables).collect()
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed:
        raise ReportLawViolated("report laws violated: " + ", ".join(failed))
    spark = tables.user_actions.sparkSession
    return spark.createDataFrame([(r["check_name"], r["passed"]) for r in rows], CHECKS_SCHEMA)
