"""Scans and sinks: declared schemas, checked reads, loads and report tables."""

from unitecon.sources.loads import (
    RowCountMismatch,
    load_courier_actions,
    load_products,
    load_shop_orders,
    load_table,
    load_user_actions,
)
from unitecon.sources.schemas import TABLE_SCHEMAS
from unitecon.sources.sinks import write_report
from unitecon.sources.tables import SchemaMismatch, Tables, check_schema, read_table, table_path
from unitecon.sources.versions import current_table

__all__ = [
    "TABLE_SCHEMAS",
    "Tables",
    "SchemaMismatch",
    "RowCountMismatch",
    "check_schema",
    "read_table",
    "table_path",
    "load_table",
    "load_shop_orders",
    "load_products",
    "load_user_actions",
    "load_courier_actions",
    "write_report",
    "current_table",
]
