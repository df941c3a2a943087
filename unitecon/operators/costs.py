"""Sales, VAT and operating costs per day.

Sales are dated by the paid order's single customer event (not by creation
time); courier costs by the delivery. VAT is rounded per unit before
summing. Site costs (assembly per order plus a fixed daily amount) exist only
on days with sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.functions.decimals import money
from unitecon.functions.tariffs import DEFAULT_TARIFFS, CostTariffs
from unitecon.functions.vat import DEFAULT_VAT, VatRule
from unitecon.operators.couriers import daily_courier_costs
from unitecon.operators.orders import order_lines, paid_order_events, paid_order_values
from unitecon.operators.relational import running_total
from unitecon.sources.tables import Tables


def line_vat(tables: Tables, vat: VatRule = DEFAULT_VAT) -> DataFrame:
    """VAT contained in each paid unit sold."""
    return order_lines(tables).select(
        "order_id",
        "product_id",
        "name",
        "price",
        vat.unit_tax("price", "name").alias("tax"),
    )


def order_vat(tables: Tables, vat: VatRule = DEFAULT_VAT) -> DataFrame:
    """Value and contained VAT of each paid order with a matched unit."""
    return paid_order_values(tables, vat).select("order_id", "revenue", "tax")


def product_vat_totals(tables: Tables, vat: VatRule = DEFAULT_VAT) -> DataFrame:
    """Paid revenue, contained VAT and reduced-rate flag per product name."""
    return (
        line_vat(tables, vat)
        .groupBy("name")
        .agg(money(F.sum("price")).alias("revenue"), money(F.sum("tax")).alias("tax"))
        .withColumn("reduced", vat.is_reduced("name"))
    )


def daily_sales(tables: Tables, vat: VatRule = DEFAULT_VAT) -> DataFrame:
    """Paid revenue, VAT and orders per event date, with running totals."""
    per_day = (
        paid_order_events(tables, vat)
        .groupBy("date")
        .agg(
            money(F.sum("revenue")).alias("revenue"),
            money(F.sum("tax")).alias("tax"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    return per_day.select(
        "date",
        "revenue",
        "tax",
        "orders",
        money(running_total("revenue", "date")).alias("total_revenue"),
        money(running_total("tax", "date")).alias("total_tax"),
    )


def with_site_costs(sales: DataFrame, tariffs: CostTariffs = DEFAULT_TARIFFS) -> DataFrame:
    """Add assembly, fixed and total site costs to each row of ``daily_sales``."""
    return (
        sales.withColumn("assembly_cost", money(F.col("orders") * tariffs.assembly_rate("date")))
        .withColumn("fixed_cost", tariffs.fixed_cost("date"))
        .withColumn("site_costs", money(F.col("assembly_cost") + F.col("fixed_cost")))
    )


def site_costs(sales: DataFrame, tariffs: CostTariffs = DEFAULT_TARIFFS) -> DataFrame:
    """Assembly and fixed costs for each row of ``daily_sales``."""
    return with_site_costs(sales, tariffs).select(
        "date", "orders", "assembly_cost", "fixed_cost", "site_costs"
    )


def daily_site_costs(
    tables: Tables, vat: VatRule = DEFAULT_VAT, tariffs: CostTariffs = DEFAULT_TARIFFS
) -> DataFrame:
    """Assembly and fixed operating costs per sales date."""
    return site_costs(daily_sales(tables, vat), tariffs)


def daily_costs(
    tables: Tables, vat: VatRule = DEFAULT_VAT, tariffs: CostTariffs = DEFAULT_TARIFFS
) -> DataFrame:
    """Site plus courier costs, on dates having both sales and paid deliveries."""
    site = daily_site_costs(tables, vat, tariffs).select("date", "site_costs")
    couriers = daily_courier_costs(tables, tariffs).select("date", "courier_costs")
    return site.join(couriers, on="date", how="inner").withColumn(
        "costs", money(F.col("site_costs") + F.col("courier_costs"))
    )
