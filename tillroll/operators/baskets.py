"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCTS_TOGETHER = 500


def products_bought_together(raw_order_lines: DataFrame, products_together: int = PRODUCTS_TOGETHER) -> DataFrame:
    """Pairs of products found in the same order, and how much more often than chance (`lift`).

    An order holds a product once, whatever its lines and quantities; lines without an order id or a product id
    don't count. Every pair of different products that shares an order gives one row, product_a before product_b.
    Lift is the number of orders with both, times all orders, over the product of the orders with each.

    An order with many products is split: each of its parts holds about `products_together` products and meets
    all others of the order, so the pairs of one order can be found by many tasks.
    """
    baskets = raw_order_lines.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    large = baskets.groupBy("order_id").agg(F.count("*").alias("products")).where(F.col("products") > products_together)
    parts = large.select("order_id", F.ceil(F.col("products") / products_together).cast("int").alias("parts"))
    dealt = baskets.join(parts, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int")
    left = dealt.select("order_id", part.alias("part"), F.col("product_id").alias("product_a"))
    right = dealt.select(
        "order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b")
    )
    pairs = (
        left.join(right, ["order_id", "part"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    held = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    all_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(held.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(held.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together") * all_orders / by_chance).alias("lift"))
    )
