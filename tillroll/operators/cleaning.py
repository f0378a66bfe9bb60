"""The raw layer: the sources with names cleaned and exact repeats removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import clean_name
from tillroll.schema import CUSTOMER_TYPES, ORDER_LINE_COLUMNS, ORDER_LINE_TYPES, PRODUCT_TYPES, conform

UNKNOWN_NAME = "Unknown"


def raw_customers(customers: DataFrame) -> DataFrame:
    """Every customer row, with a missing name filled as 'Unknown' and then cleaned.

    Filling comes first, so a name made only of digits or punctuation ends as
    the empty string rather than 'Unknown'. Repeated rows and keys are kept:
    nothing says which copy is right, and the audit reports them.
    """
    df = conform(customers, CUSTOMER_TYPES)
    name = clean_name(F.coalesce(F.col("customer_name"), F.lit(UNKNOWN_NAME)))
    return df.withColumn("customer_name", name)


def raw_products(products: DataFrame) -> DataFrame:
    """Distinct product rows, values unchanged; the price stays text.

    Rows are equal when all six columns are equal, NULL equal to NULL. Rows
    sharing a product_id but differing elsewhere are all kept.
    """
    return conform(products, PRODUCT_TYPES).dropDuplicates()


def raw_order_lines(order_lines: DataFrame) -> DataFrame:
    """Distinct order lines over the six business columns.

    Exact re-deliveries and re-sent copies (same values, later load time)
    collapse to one line; the loader's source_file and loaded_at are dropped.
    """
    return first_of_equal_lines(conform(order_lines, {c: ORDER_LINE_TYPES[c] for c in ORDER_LINE_COLUMNS}), F.lit(0))


def first_of_equal_lines(order_lines: DataFrame, order: Column) -> DataFrame:
    """Of lines with equal business columns, NULL equal to NULL, the first one in the given order.

    Lines are dealt out by order id, customer and date, so an order's lines stay side by side. That compresses them
    better, here and in whatever is saved, and later sums by order or customer find most of their lines in one task.
    Equal lines are then found by sorting, which needs less memory than a hash table of all lines.
    """
    place = F.row_number().over(Window.partitionBy(*ORDER_LINE_COLUMNS).orderBy(order))
    dealt = order_lines.repartition("order_id", "customer_id", "order_date")
    return dealt.withColumn("_place", place).where("_place = 1").drop("_place")


def unknown_name_customers(raw_customer_rows: DataFrame) -> DataFrame:
    """Raw customer rows whose cleaned name is exactly 'Unknown', repeats kept."""
    return raw_customer_rows.where(F.col("customer_name") == F.lit(UNKNOWN_NAME))
