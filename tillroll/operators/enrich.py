"""The enriched layer: customers, products and order lines joined and summed.

Two rules shape every plan here:

* Dimension keys may repeat. Every join is a left outer equi-join in which a
  repeated dimension key repeats the matching fact rows, exactly as a plain
  join-then-aggregate would. NULL keys never match.
* The fact table is the big one. Where the output is per dimension row
  (customers, products), the order lines are aggregated by that row's key
  *before* the join, so the join sees one row per key instead of every line,
  and the skew of a hot customer or product is absorbed by map-side partial
  aggregation.
  Repeated dimension rows are then accounted for by a multiplicity.

Money is ``decimal``: list prices are ``decimal(18,2)`` and every sum is
exact, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_first_date
from tillroll.functions.money import list_price, order_price
from tillroll.schema import CUSTOMER_COLUMNS

SUM_TYPE = "decimal(38,2)"
UNKNOWN_CATEGORY = "Unknown"
UNKNOWN_SUB_CATEGORY = "Unknown-sub-category"


def enriched_customers(raw_customers: DataFrame, raw_order_lines: DataFrame, raw_products: DataFrame) -> DataFrame:
    """One row per distinct customer record with its order figures.

    * total_orders: distinct non-NULL order ids among the customer's lines (0 if none).
    * total_spent: quantity times list price over every (customer row, line,
      product row) combination, so identical customer rows and repeated
      product keys multiply spend; NULL terms are skipped, NULL if none remain.
    * last_order_date: latest valid ``d/M/yyyy`` order date among the lines.
    """
    lines = raw_order_lines.where(F.col("customer_id").isNotNull())

    # Sum of list prices per product id: a line's spend over all matching
    # product rows is quantity times this sum.
    price_by_product = (
        raw_products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(list_price(F.col("price_per_product"))).alias("price_sum"))
    )
    # Customers seldom buy a product twice, so summing units per customer and
    # product before this join would move all lines once more for nothing.
    spend = (
        lines.join(price_by_product, "product_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum(F.col("quantity") * F.col("price_sum")).alias("spent"))
    )
    orders = lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.max(day_first_date(F.col("order_date"))).alias("last_order_date"),
    )
    records = raw_customers.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("multiplicity"))
    return (
        records.join(orders, "customer_id", "left")
        .join(spend, "customer_id", "left")
        .select(
            *CUSTOMER_COLUMNS,
            F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
            (F.col("spent") * F.col("multiplicity")).cast(SUM_TYPE).alias("total_spent"),
            F.col("last_order_date"),
        )
    )


def enriched_products(raw_products: DataFrame, raw_order_lines: DataFrame) -> DataFrame:
    """One row per raw product row with units sold and revenue at list price.

    total_units_sold sums quantity over the matching lines; total_revenue is
    units times the list price, a bad list price counting as 0. Both are NULL
    for an unsold product. Lines are summed per product id before the join.
    """
    units = (
        raw_order_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    price = F.coalesce(list_price(F.col("price_per_product")), F.lit(0).cast("decimal(18,2)"))
    return raw_products.join(units, "product_id", "left").select(
        "product_id",
        "category",
        "sub_category",
        "product_name",
        "state",
        "price_per_product",
        F.col("units").cast("bigint").alias("total_units_sold"),
        (F.col("units") * price).cast(SUM_TYPE).alias("total_revenue"),
    )


def enrich_order_lines(lines: DataFrame, raw_customers: DataFrame, raw_products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Attach customer and product attributes to order lines, and price them.

    One row per line and matching customer row and matching product row (one
    unmatched row when nothing matches). ``keep`` names extra line columns to
    carry through in front, such as a record's file and position.

    * order_date: the text as a date when it is exactly ``d/M/yyyy``.
    * price: the double rounded half up to two places.
    * profit: price times quantity. This is gross sales; no cost is involved.
    * category / sub_category default to 'Unknown' / 'Unknown-sub-category'.

    Only the three customer columns and three product columns needed are
    joined, so a small dimension is broadcast by adaptive execution and a
    large one is joined by key with skewed keys split at run time. Such joins
    move every line, so dates and prices are converted before them, which
    makes lines smaller, and names, the longest texts, are joined last.
    """
    customers = raw_customers.select("customer_id", "customer_name", "country").where(F.col("customer_id").isNotNull())
    products = raw_products.select("product_id", "category", "sub_category").where(F.col("product_id").isNotNull())
    typed = lines.select(
        *keep,
        "order_id",
        "customer_id",
        "product_id",
        day_first_date(F.col("order_date")).alias("order_date"),
        "quantity",
        order_price(F.col("price")).alias("price"),
    )
    return (
        typed.join(products, "product_id", "left")
        .join(customers, "customer_id", "left")
        .select(
            *keep,
            "order_id",
            "order_date",
            "quantity",
            "price",
            "customer_name",
            "country",
            F.coalesce(F.col("category"), F.lit(UNKNOWN_CATEGORY)).alias("category"),
            F.coalesce(F.col("sub_category"), F.lit(UNKNOWN_SUB_CATEGORY)).alias("sub_category"),
            (F.col("price") * F.col("quantity")).cast(SUM_TYPE).alias("profit"),
        )
    )


def enriched_orders(raw_order_lines: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Each raw order line with customer name and country, categories, price and profit."""
    return enrich_order_lines(raw_order_lines, raw_customers, raw_products)


def profit_summary(enriched: DataFrame) -> DataFrame:
    """Total profit by order year, category, sub-category and customer name.

    Grouping is by cleaned name, not id, so namesakes merge and all customers
    whose name was missing merge under 'Unknown'; lines with no matching
    customer form the NULL name group. A NULL order date forms the NULL year.
    """
    return enriched.groupBy(
        F.year("order_date").alias("year"), "category", "sub_category", "customer_name"
    ).agg(F.sum("profit").cast(SUM_TYPE).alias("total_profit"))


def profit_totals(lines: DataFrame, *more_keys: str) -> DataFrame:
    """Total profit of order lines by order year, customer id, product id and any further columns."""
    profit = (order_price(F.col("price")) * F.col("quantity")).cast(SUM_TYPE)
    return lines.groupBy(F.year(day_first_date(F.col("order_date"))).alias("year"), "customer_id", "product_id", *more_keys).agg(
        F.sum(profit).cast(SUM_TYPE).alias("profit")
    )


def attributed_totals(totals: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Totals by id with customer name, category and sub-category, repeated as the lines themselves would be."""
    return (
        totals.join(raw_customers.select("customer_id", "customer_name").where("customer_id IS NOT NULL"), "customer_id", "left")
        .join(raw_products.select("product_id", "category", "sub_category").where("product_id IS NOT NULL"), "product_id", "left")
        .withColumn("category", F.coalesce("category", F.lit(UNKNOWN_CATEGORY)))
        .withColumn("sub_category", F.coalesce("sub_category", F.lit(UNKNOWN_SUB_CATEGORY)))
    )


def summary_of_totals(totals: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """The profit summary from totals by id; the same rows as from the lines themselves."""
    named = attributed_totals(totals, raw_customers, raw_products)
    return named.groupBy("year", "category", "sub_category", "customer_name").agg(F.sum("profit").cast(SUM_TYPE).alias("total_profit"))
