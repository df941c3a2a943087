"""Load jobs: raw export -> checked table for the reports.

A load reads one raw table with its declared schema (failing before anything
is written if a column is missing or retyped), keeps every row exactly as it
arrived (repeats, NULLs, odd spellings and late rows are all meaningful to
the reports), verifies the written row count against the input's, and only
then replaces the target table (see ``sources.versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitecon.sources.schemas import TABLE_SCHEMAS
from unitecon.sources.tables import check_schema, read_table, table_path
from unitecon.sources.versions import make_current, new_version
from unitecon.sources.workspace import job_folder


class RowCountMismatch(RuntimeError):
    """The written table does not hold exactly the input rows."""


def load_table(spark: SparkSession, source: str, table: str, target: str) -> DataFrame:
    """Copy raw ``table`` at ``source`` to the table ``target``, replacing it.

    Returns the written table, read back with its declared schema.
    """
    df = read_table(spark, source, table)
    expected = df.count()
    folder = new_version(target)
    df.write.parquet(folder)
    written = check_schema(spark.read.parquet(folder), TABLE_SCHEMAS[table], table)
    actual = written.count()
    if actual != expected:
        raise RowCountMismatch(f"{table}: wrote {actual} rows, read {expected}")
    make_current(spark, target, folder)
    return written


def _load_job(spark: SparkSession, source_root: str, table: str, target_root: str | None) -> DataFrame:
    target = f"{job_folder(spark, 'tables', source_root, target_root)}/{table}"
    return load_table(spark, table_path(source_root, table), table, target)


def load_shop_orders(spark: SparkSession, source_root: str, target_root: str | None = None) -> DataFrame:
    """Load the orders export (baskets kept element for element)."""
    return _load_job(spark, source_root, "shop_orders", target_root)


def load_products(spark: SparkSession, source_root: str, target_root: str | None = None) -> DataFrame:
    """Load the product catalogue (names kept byte for byte)."""
    return _load_job(spark, source_root, "products", target_root)


def load_user_actions(spark: SparkSession, source_root: str, target_root: str | None = None) -> DataFrame:
    """Load the customer event log (microsecond, zone-less times)."""
    return _load_job(spark, source_root, "user_actions", target_root)


def load_courier_actions(spark: SparkSession, source_root: str, target_root: str | None = None) -> DataFrame:
    """Load the courier event log."""
    return _load_job(spark, source_root, "courier_actions", target_root)
