"""The seven unit-economics reports.

Each report is a function of the four tables (and parameters whose defaults
are the business's own values) returning a sorted DataFrame. Money and
ratios are ``decimal(38,2)``; ratios round half away from zero and are NULL
where their divisor is zero.

Some rules look surprising but are the business definitions the dashboards
were built on, and are kept on purpose:

* paid means exactly one customer event (see ``operators.orders``);
* revenue is dated by creation time in ``revenue_dynamics`` but by the
  customer event elsewhere, and courier costs by the delivery;
* ``running_unit_metrics`` drops days without a first-time paying user
  before accumulating, so their revenue never reaches later totals;
* in ``gross_profit`` revenue and VAT accumulate over all sales days, costs
  and profit only over days that also have paid deliveries.

Every window here runs on one row per date (or per weekday), after all
heavy work is aggregated.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitecon.functions.calendar import as_date, iso_weekday, padded_weekday_name
from unitecon.functions.decimals import money, round_percent, round_ratio
from unitecon.functions.tariffs import DEFAULT_TARIFFS, CostTariffs
from unitecon.functions.vat import DEFAULT_VAT, VatRule
from unitecon.operators.costs import daily_sales, with_site_costs
from unitecon.operators.couriers import daily_courier_costs
from unitecon.operators.orders import action_revenue, daily_revenue
from unitecon.operators.products import OTHER_LABEL, bucket_long_tail, product_revenue, share_of_total
from unitecon.operators.relational import running_total
from unitecon.operators.users import (
    audience_totals,
    daily_first_events,
    daily_new_user_revenue,
)
from unitecon.sources.tables import Tables

WEEKDAY_RANGE = (dt.date(2022, 8, 26), dt.date(2022, 9, 9))
"""Default half-open action-date range of the weekday report."""


def revenue_dynamics(tables: Tables) -> DataFrame:
    """Daily paid revenue by creation date, running total, percent change.

    ``revenue_change`` compares with the previous reported date, which need
    not be the day before; it is NULL on the first row.
    """
    daily = daily_revenue(tables).select(
        "date",
        "revenue",
        money(running_total("revenue", "date")).alias("total_revenue"),
        F.lag("revenue", 1).over(Window.orderBy("date")).alias("previous"),
    )
    previous = F.col("previous")
    return daily.select(
        "date",
        "revenue",
        "total_revenue",
        round_percent(F.col("revenue") - previous, previous).alias("revenue_change"),
    ).orderBy("date")


def _unit_metrics(totals: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
    return totals.select(
        *keys,
        round_ratio(F.col("revenue"), F.col("users")).alias(f"{prefix}arpu"),
        round_ratio(F.col("revenue"), F.col("paying_users")).alias(f"{prefix}arppu"),
        round_ratio(F.col("revenue"), F.col("paid_orders")).alias(f"{prefix}aov"),
    )


def daily_audience_totals(tables: Tables) -> DataFrame:
    """Per event date (NULL included): revenue, users, paying users, paid orders."""
    return audience_totals(action_revenue(tables), ["date"])


def daily_unit_metrics(tables: Tables) -> DataFrame:
    """ARPU, ARPPU and AOV per event date; NULL date last."""
    metrics = _unit_metrics(daily_audience_totals(tables), ["date"])
    return metrics.orderBy(F.asc_nulls_last("date"))


def running_unit_metrics(tables: Tables) -> DataFrame:
    """Cumulative ARPU, ARPPU and AOV over days with a first-time paying user.

    Per date: paid revenue and paid orders from the event pairs, new users
    (first event of any kind) and new paying users (first event on a never
    cancelled order). Days without a new paying user are dropped before the
    running sums.
    """
    pairs = action_revenue(tables).where(F.col("date").isNotNull())
    per_day = pairs.groupBy("date").agg(
        F.sum(F.when(F.col("is_paid"), F.col("revenue"))).alias("revenue"),
        F.count(F.when(F.col("is_paid"), F.lit(1))).alias("paid_orders"),
    )
    firsts = daily_first_events(tables.user_actions).where(F.col("new_paying_users") > 0)
    kept = per_day.join(firsts, on="date", how="inner")
    running = kept.select(
        "date",
        running_total("revenue", "date").alias("revenue"),
        running_total("new_users", "date").alias("users"),
        running_total("new_paying_users", "date").alias("paying_users"),
        running_total("paid_orders", "date").alias("paid_orders"),
    )
    return _unit_metrics(running, ["date"], prefix="running_").orderBy("date")


def _weekday_pairs(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    lo, hi = as_date(start), as_date(end)
    pairs = action_revenue(tables).where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
    return pairs.withColumn("weekday_number", iso_weekday("date"))


def weekday_audience_totals(
    tables: Tables, start: dt.date | str = WEEKDAY_RANGE[0], end: dt.date | str = WEEKDAY_RANGE[1]
) -> DataFrame:
    """Per ISO weekday of event dates in ``[start, end)``: revenue, audience, days.

    A user active on two Fridays counts once for Friday. Paid status is
    decided over all dates, before the range filter. A weekday's dates are
    counted in the same aggregation, as bits: one for each week of the range.
    """
    lo, hi = as_date(start), as_date(end)
    week = F.floor(F.date_diff("date", F.lit(lo)) / 7).cast("int")
    weeks = {
        f"weeks_{at}": F.when(F.floor(week / 63) == at, F.call_function("shiftleft", F.lit(1).cast("bigint"), week % 63))
        for at in range(max((hi - lo).days, 1) // (7 * 63) + 1)
    }
    totals = audience_totals(_weekday_pairs(tables, start, end), ["weekday_number"], weeks)
    days = reduce(add, [F.coalesce(F.bit_count(name), F.lit(0)) for name in weeks])
    return totals.withColumn("days", days.cast("bigint")).drop(*weeks).orderBy("weekday_number")


def weekday_unit_metrics(
    tables: Tables, start: dt.date | str = WEEKDAY_RANGE[0], end: dt.date | str = WEEKDAY_RANGE[1]
) -> DataFrame:
    """ARPU, ARPPU and AOV per ISO weekday over event dates in ``[start, end)``."""
    totals = audience_totals(_weekday_pairs(tables, start, end), ["weekday_number"])
    metrics = _unit_metrics(totals, ["weekday_number"])
    # Any date with that weekday number gives its name; 2024-01-01 was a Monday.
    name = padded_weekday_name(F.date_add(F.lit(dt.date(2023, 12, 31)), F.col("weekday_number")))
    return metrics.select(name.alias("weekday"), "*").orderBy("weekday_number")


def new_user_revenue_share(tables: Tables) -> DataFrame:
    """Daily paid revenue split between users on their first day and others.

    Shares are rounded separately, so they may not add up to exactly 100.
    Both are NULL on a day with no first-day revenue.
    """
    daily = daily_new_user_revenue(tables)
    new = F.col("new_users_revenue")
    total = F.col("revenue")
    return daily.select(
        "date",
        "revenue",
        "new_users_revenue",
        F.when(new.isNotNull(), round_percent(new, total)).alias("new_users_revenue_share"),
        F.when(new.isNotNull(), round_percent(total - new, total)).alias("old_users_revenue_share"),
    ).orderBy("date")


def product_revenue_share(
    tables: Tables, threshold: float | Decimal = Decimal("0.5"), label: str = OTHER_LABEL
) -> DataFrame:
    """Revenue and share per product name; names below ``threshold`` merged.

    The share test uses the rounded share, and the merged row sums rounded
    shares. Sorted by revenue descending, ties by name.
    """
    shares = share_of_total(product_revenue(tables).select("name", "revenue"), "revenue", "share")
    merged = bucket_long_tail(
        shares,
        key="name",
        value="revenue",
        share="share",
        threshold=threshold,
        label=label,
        out_key="product_name",
        out_share="share_in_revenue",
    )
    return merged.select("product_name", "revenue", "share_in_revenue").orderBy(
        F.desc_nulls_first("revenue"), F.asc_nulls_last("product_name")
    )


def gross_profit(
    tables: Tables, vat: VatRule = DEFAULT_VAT, tariffs: CostTariffs = DEFAULT_TARIFFS
) -> DataFrame:
    """Daily and cumulative revenue, VAT, costs, gross profit and margins.

    Only dates with both sales and paid deliveries are reported.
    ``total_revenue`` and ``total_tax`` run over every sales date, including
    dropped ones; ``total_costs`` and ``total_gross_profit`` only over
    reported dates.
    """
    sales = with_site_costs(daily_sales(tables, vat), tariffs)
    couriers = daily_courier_costs(tables, tariffs).select("date", "courier_costs")
    days = sales.join(couriers, on="date", how="inner")
    profit = days.select(
        "date",
        "revenue",
        money(F.col("site_costs") + F.col("courier_costs")).alias("costs"),
        "tax",
        "total_revenue",
        "total_tax",
    ).withColumn("gross_profit", money(F.col("revenue") - F.col("tax") - F.col("costs")))
    totals = profit.select(
        "*",
        money(running_total("costs", "date")).alias("total_costs"),
        money(running_total("gross_profit", "date")).alias("total_gross_profit"),
    )
    return totals.select(
        "date",
        "revenue",
        "costs",
        "tax",
        "gross_profit",
        "total_revenue",
        "total_costs",
        "total_tax",
        "total_gross_profit",
        round_percent(F.col("gross_profit"), F.col("revenue")).alias("gross_profit_ratio"),
        round_percent(F.col("total_gross_profit"), F.col("total_revenue")).alias(
            "total_gross_profit_ratio"
        ),
    ).orderBy("date")
