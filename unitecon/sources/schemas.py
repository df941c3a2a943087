"""Declared schemas of the four raw tables.

Every column may be NULL; the reports' rules decide what a NULL means.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("creation_time", T.TimestampNTZType()),
        T.StructField("product_ids", T.ArrayType(T.LongType())),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
    ]
)

USER_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
    ]
)

COURIER_ACTIONS = T.StructType(
    [
        T.StructField("courier_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "products": PRODUCTS,
    "user_actions": USER_ACTIONS,
    "courier_actions": COURIER_ACTIONS,
}
"""Declared schema of each raw table, by table name."""

# Event spellings the reports name. Matching is exact: case and blanks matter.
CREATE_ORDER = "create_order"
CANCEL_ORDER = "cancel_order"
ACCEPT_ORDER = "accept_order"
DELIVER_ORDER = "deliver_order"
