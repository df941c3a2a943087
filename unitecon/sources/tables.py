"""Reading the raw tables with their declared schemas.

A table is a folder or file of Parquet named ``<root>/<table>.parquet`` (the
export layout), or any DataFrame a caller already has (``spark.table``,
``spark.read.jdbc``...). Reads check the file schema against the declared one
before any job runs: a missing column or a column of another type raises
``SchemaMismatch``; extra columns are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from unitecon.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored schema of a table differs from its declared schema."""


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under an export root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Return ``df`` reduced to the declared columns, in declared order.

    Raises ``SchemaMismatch`` naming every missing or retyped column.
    Nullability is not compared: any column may hold NULLs.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name].simpleString() != field.dataType.simpleString():
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw table from Parquet and check it against its declared schema."""
    declared = TABLE_SCHEMAS[table]
    return check_schema(spark.read.parquet(path), declared, table)


@dataclass(frozen=True)
class Tables:
    """The four inputs of every report, read from one snapshot.

    ``valued_events`` may hold what ``operators.orders.valued_events`` finds in
    them, for the reports to share; without it each report works it out.
    """

    shop_orders: DataFrame
    products: DataFrame
    user_actions: DataFrame
    courier_actions: DataFrame
    valued_events: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Tables:
        """Read ``<root>/<table>.parquet`` for all four tables, schema-checked."""
        return cls(**{name: read_table(spark, table_path(root, name), name) for name in TABLE_SCHEMAS})

    @classmethod
    def of(
        cls,
        shop_orders: DataFrame,
        products: DataFrame,
        user_actions: DataFrame,
        courier_actions: DataFrame,
    ) -> Tables:
        """Wrap DataFrames the caller already has, checking their schemas."""
        frames = {
            "shop_orders": shop_orders,
            "products": products,
            "user_actions": user_actions,
            "courier_actions": courier_actions,
        }
        return cls(**{name: check_schema(df, TABLE_SCHEMAS[name], name) for name, df in frames.items()})
