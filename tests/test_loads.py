"""Loads keep every row, reject a wrong schema before writing, and replace."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from unitecon.sources.loads import load_table
from unitecon.sources.tables import SchemaMismatch, table_path
from unitecon.sources.versions import current_table
from tests.conftest import data_dir


def test_load_keeps_rows_and_replaces(spark, scratch_dir):
    source = table_path(str(data_dir() / "odd"), "shop_orders")
    target = f"{scratch_dir}/load/shop_orders"
    first_count = load_table(spark, source, "shop_orders", target).count()
    again = load_table(spark, source, "shop_orders", target)
    raw = spark.read.parquet(source)
    assert first_count == again.count() == raw.count() == current_table(spark, target).count()
    assert again.exceptAll(raw.select(*again.columns)).count() == 0
    empties = again.where(F.size("product_ids") == 0).count()
    nulls = again.where(F.col("product_ids").isNull()).count()
    assert empties == raw.where(F.size("product_ids") == 0).count()
    assert nulls == raw.where(F.col("product_ids").isNull()).count()


def test_wrong_schema_fails_before_writing(spark, scratch_dir):
    bad = f"{scratch_dir}/bad_products"
    # Made-up export whose price column has the wrong type.
    spark.createDataFrame([(1, "x", 1.5)], "product_id bigint, name string, price double").write.mode(
        "overwrite"
    ).parquet(bad)
    target = f"{scratch_dir}/load/bad_products_out"
    with pytest.raises(SchemaMismatch, match="price"):
        load_table(spark, bad, "products", target)
    assert not os.path.exists(target)


def test_missing_column_fails(spark, scratch_dir):
    bad = f"{scratch_dir}/bad_actions"
    spark.createDataFrame([(1, 2, "create_order")], "user_id bigint, order_id bigint, action string").write.mode(
        "overwrite"
    ).parquet(bad)
    with pytest.raises(SchemaMismatch, match="missing column time"):
        load_table(spark, bad, "user_actions", f"{scratch_dir}/load/bad_actions_out")
