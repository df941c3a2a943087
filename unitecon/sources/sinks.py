"""Writing report tables for a dashboard.

Reports are small (one row per date, weekday or product name), so each is
written sorted into a single file, which a BI tool can read in order. An
empty report still writes a table with its full schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_report(report: DataFrame, path: str, order: list[Column]) -> DataFrame:
    """Write a report to the new folder ``path``, sorted by ``order``; return it read back."""
    report.repartition(1).sortWithinPartitions(*order).write.parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)
