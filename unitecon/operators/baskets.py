"""Products that are bought together.

Only products that are frequent by themselves can form a frequent pair, so the
others leave the baskets before any pair is built. That bounds the pairs of
even the longest basket by the number of frequent products, which depends on
``min_share`` and the mean basket size, not on the number of orders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitecon.operators.orders import paid_order_rows
from unitecon.sources.tables import Tables


def paid_baskets(tables: Tables) -> DataFrame:
    """``order_id, items``: the distinct catalogue products of each paid order."""
    units = paid_order_rows(tables).select("order_id", F.explode(F.array_distinct("product_ids")).alias("product_id"))
    known = units.join(tables.products.select("product_id"), on="product_id", how="left_semi")
    return known.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))


def _often_enough(orders: str, baskets: str, min_share: Decimal) -> Column:
    """``100 * orders / baskets >= min_share``, in whole numbers."""
    share, scale = min_share.as_integer_ratio()
    whole = "decimal(38,0)"
    return F.col(orders).cast(whole) * F.lit(100 * scale) >= F.col(baskets).cast(whole) * F.lit(share)


def products_bought_together(tables: Tables, min_share: Decimal | str = "0.1") -> DataFrame:
    """Ordered product pairs found in at least ``min_share`` percent of baskets.

    ``confidence`` is the share of the product's baskets that also hold the
    other one; ``lift`` compares that with the other's share of all baskets.
    """
    min_share = Decimal(min_share)
    if min_share <= 0:
        raise ValueError("min_share must be above 0")
    baskets = paid_baskets(tables)

    # The extra NULL item of every basket counts the baskets themselves.
    item = F.explode(F.concat("items", F.array(F.lit(None).cast("bigint")))).alias("product_id")
    counts = baskets.select(item).groupBy("product_id").agg(F.count(F.lit(1)).alias("holding"))
    total = counts.where(F.col("product_id").isNull()).select(F.col("holding").alias("baskets"))
    frequent = (
        counts.where(F.col("product_id").isNotNull())
        .crossJoin(total)
        .where(_often_enough("holding", "baskets", min_share))
    )

    kept = (
        baskets.select("order_id", F.explode("items").alias("product_id"))
        .join(frequent.select("product_id"), on="product_id", how="left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("items"))
        .select("items", F.posexplode("items").alias("place", "low"))
        .select("low", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("high"))
    )
    pairs = kept.groupBy("low", "high").agg(F.count(F.lit(1)).alias("orders"))

    low = frequent.select(F.col("product_id").alias("low"), F.col("holding").alias("low_holding"), "baskets")
    high = frequent.select(F.col("product_id").alias("high"), F.col("holding").alias("high_holding"))
    counted = pairs.join(low, on="low").join(high, on="high").where(_often_enough("orders", "baskets", min_share))
    both_ways = F.explode(
        F.array(
            F.struct(F.col("low").alias("product_id"), F.col("high").alias("other_product_id"), F.col("low_holding").alias("holding")),
            F.struct(F.col("high").alias("product_id"), F.col("low").alias("other_product_id"), F.col("high_holding").alias("holding")),
        )
    ).alias("pair")
    lift = F.col("baskets").cast("double") * F.col("orders") / (F.col("low_holding").cast("double") * F.col("high_holding"))
    return counted.select(both_ways, "orders", lift.alias("lift")).select(
        "pair.product_id",
        "pair.other_product_id",
        "orders",
        (F.col("orders") / F.col("pair.holding")).alias("confidence"),
        "lift",
    )
