"""Publishing the seven reports as tables for a dashboard.

All seven are computed from one ``Tables`` bundle. Reading it fixes the list of
input files, so appends arriving mid-run cannot make two reports disagree.
Orders are valued and matched with their events once, for all reports.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitecon.operators.orders import share_valued_events
from unitecon.plans import reports
from unitecon.sources.sinks import write_report
from unitecon.sources.tables import Tables
from unitecon.sources.versions import make_current, new_version

PUBLISHED_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "revenue_dynamics": reports.revenue_dynamics,
    "daily_unit_metrics": reports.daily_unit_metrics,
    "running_unit_metrics": reports.running_unit_metrics,
    "weekday_unit_metrics": reports.weekday_unit_metrics,
    "new_user_revenue_share": reports.new_user_revenue_share,
    "product_revenue_share": reports.product_revenue_share,
    "gross_profit": reports.gross_profit,
}
"""The dashboard's reports, by table name, with default parameters."""


def report_order(name: str) -> list[Column]:
    """The sort order of a published report."""
    if name == "product_revenue_share":
        return [F.desc_nulls_first("revenue"), F.asc_nulls_last("product_name")]
    if name == "weekday_unit_metrics":
        return [F.asc("weekday_number")]
    if name == "daily_unit_metrics":
        return [F.asc_nulls_last("date")]
    return [F.asc("date")]


def publish(tables: Tables, target_root: str) -> DataFrame:
    """Replace the table ``target_root/<report>`` of every report.

    Returns ``report, rows`` with the row counts of the written tables.
    """
    spark = tables.user_actions.sparkSession
    tables = share_valued_events(tables, new_version(f"{target_root}/valued_events"))
    counts = []
    for name, build in PUBLISHED_REPORTS.items():
        table = f"{target_root}/{name}"
        folder = new_version(table)
        written = write_report(build(tables), folder, report_order(name))
        make_current(spark, table, folder)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, counts)
