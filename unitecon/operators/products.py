"""Revenue by product name.

Products are grouped by their exact name text: two ids sharing a name share
a row, while names differing in case, blanks or Unicode form stay apart. A
NULL name is one group of its own.

Plan shape: paid orders are selected on whole ``shop_orders`` rows before
the explode, units are priced against the (broadcast-sized) catalogue, and
the name aggregation is combined map-side, so only one partial row per name
and task is shuffled. The grand total for shares is a scalar subquery, not
an unpartitioned window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.functions.calendar import event_date
from unitecon.functions.decimals import money, round_percent
from unitecon.operators.orders import order_lines
from unitecon.sources.tables import Tables

OTHER_LABEL = "ДРУГОЕ"
"""Label that collects product names below the share threshold ("OTHER")."""


def product_revenue(tables: Tables) -> DataFrame:
    """Paid revenue and units sold per exact product name."""
    return order_lines(tables).groupBy("name").agg(
        money(F.sum("price")).alias("revenue"),
        F.count(F.lit(1)).alias("units"),
    )


def product_daily_revenue(tables: Tables) -> DataFrame:
    """Paid revenue and units per order creation date and product name."""
    return (
        order_lines(tables)
        .groupBy(event_date("creation_time").alias("date"), "name")
        .agg(money(F.sum("price")).alias("revenue"), F.count(F.lit(1)).alias("units"))
    )


def share_of_total(df: DataFrame, value: str, share: str) -> DataFrame:
    """Add ``share``: ``value`` as a rounded percent of its column total.

    The total is computed once as a scalar subquery and handed to every task.
    """
    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(share, round_percent(F.col(value), total))


def bucket_long_tail(
    df: DataFrame,
    key: str,
    value: str,
    share: str,
    threshold: float | Decimal,
    label: str,
    out_key: str,
    out_share: str,
) -> DataFrame:
    """Merge rows whose rounded ``share`` is below ``threshold`` into ``label``.

    Values and rounded shares are summed per resulting key, so the shares
    need not total 100. A row already named ``label`` joins the merged row.
    """
    limit = F.lit(Decimal(str(threshold)))
    named = df.withColumn(
        out_key, F.when(F.col(share) < limit, F.lit(label)).otherwise(F.col(key))
    )
    return named.groupBy(out_key).agg(
        money(F.sum(value)).alias(value),
        money(F.sum(share)).alias(out_share),
    )


def product_revenue_share_raw(tables: Tables) -> DataFrame:
    """Each name's revenue and rounded percent of total paid revenue."""
    shares = share_of_total(product_revenue(tables).select("name", "revenue"), "revenue", "share")
    return shares.orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("name"))
