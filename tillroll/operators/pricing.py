"""Revenue at the list prices of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_first_date
from tillroll.functions.money import list_price
from tillroll.operators.enrich import SUM_TYPE
from tillroll.operators.merge import PRODUCT_ORDER, first_stored
from tillroll.schema import PRODUCT_COLUMNS


def product_revenue_as_priced(raw_order_lines: DataFrame, stored_products: DataFrame, price_list_rows: DataFrame) -> DataFrame:
    """Units and revenue per product, at the price in force on each order's day and at the latest price.

    A product's price on a day is that of its last price-list row uploaded by the end of the day, among files that
    carry prices. Before any such row it is the price of the product's first stored row. A missing or unusable
    price counts as 0. Lines without a product, a quantity or a valid date are left out.

    No line meets a price in a join. Lines are summed per product and day, price rows are reduced to the last one
    per product and day, and both are laid out on one time line, where each day takes the last price before it.
    A product's time line has one row per day at most for each, however many lines it sells.
    """
    days = (
        raw_order_lines.select("product_id", day_first_date(F.col("order_date")).alias("day"), "quantity")
        .where("product_id IS NOT NULL AND day IS NOT NULL AND quantity IS NOT NULL")
        .groupBy("product_id", "day")
        .agg(F.sum("quantity").alias("units"))
    )
    money = F.coalesce(list_price(F.col("price_per_product")), F.lit(0).cast("decimal(18,2)"))
    prices = (
        price_list_rows.where(F.array_contains("header", "price_per_product"))
        .groupBy("product_id", F.to_date("uploaded_at").alias("day"))
        .agg(F.max_by(money, F.struct(*PRODUCT_ORDER)).alias("price"))
    )
    listed = first_stored(stored_products, "product_id", PRODUCT_COLUMNS).select(
        "product_id", F.coalesce(list_price(F.col("_first.price_per_product")), F.lit(0)).alias("listed")
    )
    # A price of a day comes before the sales of that day.
    time_line = Window.partitionBy("product_id").orderBy("day", F.col("units").isNotNull())
    whole = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dated = days.unionByName(prices, allowMissingColumns=True).select(
        "product_id",
        "units",
        F.last("price", ignorenulls=True).over(time_line).alias("price"),
        F.last("price", ignorenulls=True).over(whole).alias("latest"),
    )
    # Sums by price are what is left to join with the stored prices.
    sold = dated.where("units IS NOT NULL").groupBy("product_id", "price", "latest").agg(F.sum("units").alias("units"))
    return (
        sold.join(listed, "product_id", "left")
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units_sold"),
            F.sum(F.col("units") * F.coalesce("price", "listed", F.lit(0))).cast(SUM_TYPE).alias("revenue_as_priced"),
            F.sum(F.col("units") * F.coalesce("latest", "listed", F.lit(0))).cast(SUM_TYPE).alias("revenue_latest"),
        )
    )
