"""Runnable jobs: each takes a Spark session and the folder of a raw export.

The export folder holds ``shop_orders.parquet``, ``products.parquet``,
``user_actions.parquet`` and ``courier_actions.parquet``. Every job reads
them with their declared schemas and returns a DataFrame; jobs that store
tables write under the session's shared ``spark.checkpoint.dir`` (or an
explicit ``output_root``), in a folder named after the job and the export,
so a rerun replaces its own earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitecon.operators import baskets, costs, couriers, orders, products, users
from unitecon.operators.sequence import number_user_actions
from unitecon.plans import approximate, customer_value, diagnostics, open_deliveries, quality, reports, restatements
from unitecon.plans.publish import publish
from unitecon.sources import loads
from unitecon.sources.tables import Tables
from unitecon.sources.workspace import job_folder
from unitecon.streaming import live


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables.read(spark, root)


# Reports


def revenue_dynamics(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_dynamics(_tables(spark, root))


def daily_unit_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_unit_metrics(_tables(spark, root))


def running_unit_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.running_unit_metrics(_tables(spark, root))


def weekday_unit_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_unit_metrics(_tables(spark, root))


def new_user_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_user_revenue_share(_tables(spark, root))


def product_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_revenue_share(_tables(spark, root))


def gross_profit(spark: SparkSession, root: str) -> DataFrame:
    return reports.gross_profit(_tables(spark, root))


def daily_audience_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_audience_totals(_tables(spark, root))


def weekday_audience_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_audience_totals(_tables(spark, root))


# Orders and baskets


def paid_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.paid_orders(_tables(spark, root).user_actions)


def basket_units(spark: SparkSession, root: str) -> DataFrame:
    return orders.basket_units(_tables(spark, root).shop_orders)


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_lines(_tables(spark, root))


def order_revenue(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_revenue(_tables(spark, root))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return orders.daily_revenue(_tables(spark, root))


def action_revenue(spark: SparkSession, root: str) -> DataFrame:
    return orders.action_revenue(_tables(spark, root))


# Customers


def uncancelled_actions(spark: SparkSession, root: str) -> DataFrame:
    return users.uncancelled_actions(_tables(spark, root).user_actions)


def user_first_day(spark: SparkSession, root: str) -> DataFrame:
    return users.user_first_day(_tables(spark, root).user_actions)


def daily_new_users(spark: SparkSession, root: str) -> DataFrame:
    return users.daily_new_users(_tables(spark, root).user_actions)


def daily_new_paying_users(spark: SparkSession, root: str) -> DataFrame:
    return users.daily_new_paying_users(_tables(spark, root).user_actions)


def daily_first_action_paid(spark: SparkSession, root: str) -> DataFrame:
    return users.daily_first_action_paid(_tables(spark, root).user_actions)


def daily_new_user_revenue(spark: SparkSession, root: str) -> DataFrame:
    return users.daily_new_user_revenue(_tables(spark, root))


def user_action_sequence(spark: SparkSession, root: str) -> DataFrame:
    return number_user_actions(_tables(spark, root).user_actions)


# Products and VAT


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return products.product_revenue(_tables(spark, root))


def product_revenue_share_raw(spark: SparkSession, root: str) -> DataFrame:
    return products.product_revenue_share_raw(_tables(spark, root))


def product_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return products.product_daily_revenue(_tables(spark, root))


def line_vat(spark: SparkSession, root: str) -> DataFrame:
    return costs.line_vat(_tables(spark, root))


def order_vat(spark: SparkSession, root: str) -> DataFrame:
    return costs.order_vat(_tables(spark, root))


def product_vat_totals(spark: SparkSession, root: str) -> DataFrame:
    return costs.product_vat_totals(_tables(spark, root))


# Sales and costs


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return costs.daily_sales(_tables(spark, root))


def daily_site_costs(spark: SparkSession, root: str) -> DataFrame:
    return costs.daily_site_costs(_tables(spark, root))


def daily_costs(spark: SparkSession, root: str) -> DataFrame:
    return costs.daily_costs(_tables(spark, root))


# Couriers


def paid_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return couriers.paid_deliveries(_tables(spark, root))


def courier_day_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return couriers.courier_day_deliveries(_tables(spark, root))


def daily_delivery_pay(spark: SparkSession, root: str) -> DataFrame:
    return couriers.daily_delivery_pay(_tables(spark, root))


def daily_courier_bonus(spark: SparkSession, root: str) -> DataFrame:
    return couriers.daily_courier_bonus(_tables(spark, root))


def daily_courier_costs(spark: SparkSession, root: str) -> DataFrame:
    return couriers.daily_courier_costs(_tables(spark, root))


def courier_daily_earnings(spark: SparkSession, root: str) -> DataFrame:
    return couriers.courier_daily_earnings(_tables(spark, root))


# Decisions: offers, staffing, customers


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(_tables(spark, root))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    return restatements.revenue_restatements(_tables(spark, root))


def hourly_open_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return open_deliveries.hourly_open_deliveries(_tables(spark, root).courier_actions)


def order_contribution(spark: SparkSession, root: str) -> DataFrame:
    return customer_value.order_contribution(_tables(spark, root))


def cohort_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return customer_value.cohort_lifetime_value(_tables(spark, root))


# Diagnostics


def cancelled_orders(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.cancelled_orders(_tables(spark, root).user_actions)


def delivered_cancelled_orders(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.delivered_cancelled_orders(_tables(spark, root))


def unknown_basket_products(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.unknown_basket_products(_tables(spark, root))


def orders_without_actions(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.orders_without_actions(_tables(spark, root))


def orders_with_repeated_actions(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.orders_with_repeated_actions(_tables(spark, root).user_actions)


def order_status(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.order_status(_tables(spark, root))


def clock_mismatch_orders(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.clock_mismatch_orders(_tables(spark, root))


def user_lifetime_revenue(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.user_lifetime_revenue(_tables(spark, root))


def daily_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.daily_action_counts(_tables(spark, root).user_actions)


def daily_cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.daily_cancellation_rate(_tables(spark, root))


# Approximate statistics


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_daily_active_users(_tables(spark, root).user_actions)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(_tables(spark, root))


def courier_delivery_times(spark: SparkSession, root: str) -> DataFrame:
    return approximate.courier_delivery_times(_tables(spark, root))


# Data quality


def input_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.input_quality_report(_tables(spark, root))


def quarantine_user_actions(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    target = job_folder(spark, "quarantine_user_actions", root, output_root)
    return quality.quarantine_user_actions(_tables(spark, root), target)


def report_consistency_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.report_consistency_checks(_tables(spark, root))


# Loads and publishing


def load_shop_orders(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    return loads.load_shop_orders(spark, root, output_root)


def load_products(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    return loads.load_products(spark, root, output_root)


def load_user_actions(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    return loads.load_user_actions(spark, root, output_root)


def load_courier_actions(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    return loads.load_courier_actions(spark, root, output_root)


def publish_reports(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write the seven reports of the export; one row per report."""
    return publish(_tables(spark, root), job_folder(spark, "publish_reports", root, output_root))


# Streams (run to the end of the available input, then read the live table)


def stream_paid_orders(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    return live.run_paid_orders(spark, root, output_root)


def stream_daily_action_counts(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    return live.run_daily_action_counts(spark, root, output_root)


def stream_courier_day_deliveries(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    return live.run_courier_day_deliveries(spark, root, output_root)


def stream_user_first_day(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    return live.run_user_first_day(spark, root, output_root)


def stream_daily_revenue(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    return live.run_daily_revenue(spark, root, output_root)
