"""Keeping the published reports current as new rows are appended.

Every refresh writes to a folder of its own: the appended raw rows under
``inputs/<table>``, the valued events that the reports share under
``valued_events`` and the new reports under ``reports/<report>``. Once all of it
is written, one log row makes that refresh the current one, so a stop at any
point leaves the earlier reports live. Running a batch again replaces its rows
instead of adding them twice, and reports the same changes.

Every report depends on history (paid status needs all events of an order;
first days need all of a user's events; running totals need all earlier
dates), so each is computed from all batches, and compared by report key with
the one it replaces. Reports are one row per date, weekday or product name,
so that comparison is small whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from unitecon.operators.orders import share_valued_events
from unitecon.plans.publish import PUBLISHED_REPORTS, report_order
from unitecon.sources.schemas import TABLE_SCHEMAS
from unitecon.sources.sinks import write_report
from unitecon.sources.tables import Tables
from unitecon.sources.versions import finished_versions, make_current, new_version

REPORT_KEYS = {
    "revenue_dynamics": ["date"],
    "daily_unit_metrics": ["date"],
    "running_unit_metrics": ["date"],
    "weekday_unit_metrics": ["weekday_number"],
    "new_user_revenue_share": ["date"],
    "product_revenue_share": ["product_name"],
    "gross_profit": ["date"],
}
"""Key column of each published report."""

SUMMARY = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("changed_keys", T.LongType()),
    ]
)


def changed_keys(new: DataFrame, old: DataFrame | None, keys: list[str]) -> int:
    """Number of keys whose row differs between ``old`` and ``new``."""
    if old is None:
        return new.count()
    differing = new.exceptAll(old).unionByName(old.exceptAll(new))
    return differing.select(*keys).distinct().count()


def refresh(appended: Tables, root: str, batch_id: str) -> DataFrame:
    """Add ``appended`` as batch ``batch_id`` and bring every report current.

    Returns one row per report: live version, rows and changed keys.
    """
    spark = appended.user_actions.sparkSession
    others = [row for row in finished_versions(spark, root) if row.label != batch_id]
    folder = new_version(root)
    for name in TABLE_SCHEMAS:
        getattr(appended, name).write.parquet(f"{folder}/inputs/{name}")
    batches = {row.label: row.folder for row in others} | {batch_id: folder}
    tables = Tables(
        **{
            name: spark.read.schema(schema).parquet(*[f"{batch}/inputs/{name}" for batch in batches.values()])
            for name, schema in TABLE_SCHEMAS.items()
        }
    )
    tables = share_valued_events(tables, f"{folder}/valued_events")
    summary = []
    for name, build in PUBLISHED_REPORTS.items():
        written = write_report(build(tables), f"{folder}/reports/{name}", report_order(name))
        old = spark.read.schema(written.schema).parquet(f"{others[-1].folder}/reports/{name}") if others else None
        summary.append((name, batch_id, written.count(), changed_keys(written, old, REPORT_KEYS[name])))
    make_current(spark, root, folder, batch_id)
    return spark.createDataFrame(summary, SUMMARY)


def published(spark: SparkSession, root: str, report: str) -> DataFrame:
    """The live version of a published report."""
    found = finished_versions(spark, root)
    if not found:
        raise FileNotFoundError(f"{report} has not been published under {root}")
    return spark.read.parquet(f"{found[-1].folder}/reports/{report}")
