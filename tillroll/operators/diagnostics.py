"""Diagnostics over the raw layer: orphans, key conflicts, namesakes, bad texts.

Each one explains a way the reports can mislead: lines that lose their
customer or product, dimension keys that multiply lines, names that merge
different customers, and dates or prices that silently become NULL.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import is_day_first_date
from tillroll.functions.money import list_price
from tillroll.schema import ORDER_LINE_COLUMNS


def _known_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))


def orphan_order_lines(raw_order_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Raw lines whose customer or product id matches no dimension row.

    Dimension keys are made distinct first, so a repeated key cannot repeat a
    line. NULL ids are not orphans. Adds unknown_customer and unknown_product.
    """
    known_customers = _known_keys(customers, "customer_id", "_customer_known")
    known_products = _known_keys(products, "product_id", "_product_known")
    flagged = (
        raw_order_lines.join(known_customers, "customer_id", "left")
        .join(known_products, "product_id", "left")
        .select(
            *ORDER_LINE_COLUMNS,
            (F.col("customer_id").isNotNull() & F.col("_customer_known").isNull()).alias("unknown_customer"),
            (F.col("product_id").isNotNull() & F.col("_product_known").isNull()).alias("unknown_product"),
        )
    )
    return flagged.where(F.col("unknown_customer") | F.col("unknown_product"))


def dimension_key_conflicts(raw_customers: DataFrame, raw_products: DataFrame, raw_order_lines: DataFrame) -> DataFrame:
    """Dimension keys held by several raw rows and the extra enriched rows they cause.

    Columns: dimension, key_value, dimension_rows, order_lines (raw lines
    with that key) and extra_rows = order_lines * (dimension_rows - 1).
    Lines are counted per key before joining, so the hot customer is one row.
    """
    parts = []
    for dimension, df, key in (("customers", raw_customers, "customer_id"), ("products", raw_products, "product_id")):
        repeated = (
            df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("dimension_rows")).where(F.col("dimension_rows") > 1)
        )
        line_counts = raw_order_lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("order_lines"))
        parts.append(
            repeated.join(line_counts, key, "left").select(
                F.lit(dimension).alias("dimension"),
                F.col(key).cast("bigint").alias("key_value"),
                "dimension_rows",
                F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines"),
                (F.coalesce("order_lines", F.lit(0)) * (F.col("dimension_rows") - 1)).cast("bigint").alias("extra_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def warn_key_conflicts(conflicts: DataFrame) -> int:
    """Warn when any dimension key repeats; returns how many keys do."""
    counts = conflicts.groupBy("dimension").count().collect()
    total = 0
    for row in counts:
        total += row["count"]
        warnings.warn(f"{row.dimension}: {row['count']} keys are held by several rows and multiply order lines", stacklevel=2)
    return total


def customer_namesakes(raw_customers: DataFrame) -> DataFrame:
    """Cleaned names shared by two or more distinct non-NULL customer ids."""
    return (
        raw_customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_name")
        .agg(F.count_distinct("customer_id").alias("distinct_ids"))
        .where(F.col("distinct_ids") > 1)
    )


def unparsable_order_dates(raw_order_lines: DataFrame) -> DataFrame:
    """Distinct non-NULL order-date texts that are not valid ``d/M/yyyy`` dates, with line counts."""
    date = F.col("order_date")
    return (
        raw_order_lines.where(date.isNotNull() & ~is_day_first_date(date))
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def unparsable_list_prices(raw_products: DataFrame) -> DataFrame:
    """Distinct non-NULL list-price texts that give no ``decimal(18,2)`` value, with row counts."""
    price = F.col("price_per_product")
    return (
        raw_products.where(price.isNotNull() & list_price(price).isNull())
        .groupBy("price_per_product")
        .agg(F.count(F.lit(1)).alias("products"))
    )
