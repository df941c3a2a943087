"""Tables that are replaced without deleting anything.

A table's folder holds a folder for each version and a log with a row for each
finished one; the version logged last is the table's content. A run that stops
before its log row leaves the earlier version in place. Old versions stay until
their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

LOG = "number bigint, label string, folder string"


def new_version(path: str) -> str:
    """An unused folder for the next version of the table at ``path``."""
    return f"{path}/version-{uuid.uuid4().hex[:12]}"


def finished_versions(spark: SparkSession, path: str) -> list[Row]:
    """Log rows ``number, label, folder`` of the table at ``path``, oldest first."""
    try:
        return spark.read.schema(LOG).parquet(f"{path}/log").orderBy("number").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def make_current(spark: SparkSession, path: str, folder: str, label: str = "") -> None:
    """Let the finished version in ``folder`` be the content of the table at ``path``."""
    number = 1 + max([row.number for row in finished_versions(spark, path)], default=0)
    spark.createDataFrame([(number, label, folder)], LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


def current_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The content of the table at ``path``."""
    found = finished_versions(spark, path)
    if not found:
        raise FileNotFoundError(f"no finished version of a table under {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(found[-1].folder)
