"""Questions about customers, late deliveries and catalog texts, answered from the sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_first_date
from tillroll.functions.money import order_price
from tillroll.functions.text import trim_whitespace
from tillroll.operators.enrich import SUM_TYPE
from tillroll.schema import ORDER_LINE_COLUMNS


def customer_lifetime_value(raw_order_lines: DataFrame) -> DataFrame:
    """First and last order date, orders and gross sales per customer id, best customers first.

    Namesakes stay apart, since only the id counts. Lines without a valid date count in orders and sales.
    """
    day = day_first_date(F.col("order_date"))
    sales = (order_price(F.col("price")) * F.col("quantity")).cast(SUM_TYPE)
    return (
        raw_order_lines.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.min(day).alias("first_order_date"),
            F.max(day).alias("last_order_date"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum(sales).cast(SUM_TYPE).alias("gross_sales"),
        )
        .orderBy(F.desc_nulls_last("gross_sales"), "customer_id")
    )


def late_order_lines(order_lines: DataFrame, late_days: int = 30) -> DataFrame:
    """Share of lines loaded at least `late_days` days after their order date, per source file and order month.

    Every stored row counts. Lines without a valid order date form the NULL month, whose lateness is NULL.
    """
    day = day_first_date(F.col("order_date"))
    late = F.coalesce(F.datediff(F.to_date("loaded_at"), day) >= late_days, F.lit(False))
    return (
        order_lines.groupBy("source_file", F.trunc(day, "month").alias("order_month"))
        .agg(F.count("*").alias("lines"), F.sum(F.when(day.isNotNull(), late.cast("bigint"))).alias("late_lines"))
        .withColumn("late_share", F.col("late_lines") / F.col("lines"))
    )


def category_spelling_variants(raw_products: DataFrame, raw_order_lines: DataFrame) -> DataFrame:
    """Category and sub-category texts that differ only by case or surrounding white space.

    Reports group by exact text, so each variant splits a group. `products` and `lines` tell how much is affected.
    """
    fields = [F.struct(F.lit(name).alias("field"), F.col(name).alias("text")) for name in ("category", "sub_category")]
    texts = raw_products.select("product_id", F.inline(F.array(*fields))).where("text IS NOT NULL").distinct()
    sold = raw_order_lines.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count("*").alias("sold"))
    return (
        texts.join(sold, "product_id", "left")
        .groupBy("field", "text")
        .agg(F.count("product_id").alias("products"), F.coalesce(F.sum("sold"), F.lit(0)).alias("lines"))
        .withColumn("normalized", F.lower(trim_whitespace(F.col("text"))))
        .withColumn("spellings", F.count("*").over(Window.partitionBy("field", "normalized")))
        .where("spellings > 1")
        .select("field", "text", "normalized", "products", "lines")
    )


def unusual_quantities(raw_order_lines: DataFrame, times_usual: int = 20) -> DataFrame:
    """Order lines with at least `times_usual` times the product's median quantity, which may inflate its profit.

    The median is exact and covers all lines of the product with a quantity. It is found from how often each
    quantity occurs, so the lines of a popular product are never gathered. Lines without a product or a quantity,
    and products whose median is 0 or less, give no row.
    """
    counts = raw_order_lines.where("product_id IS NOT NULL AND quantity IS NOT NULL").groupBy("product_id", "quantity").agg(F.count("*").alias("n"))
    upward = Window.partitionBy("product_id").orderBy("quantity")
    lines_up_to, lines = F.sum("n").over(upward), F.sum("n").over(Window.partitionBy("product_id"))
    # The two middle places, counted from 1; they are the same for an odd number of lines.
    ranked = counts.select("product_id", "quantity", lines_up_to.alias("up_to"), lines.alias("lines"))
    lower = F.min(F.when(F.col("up_to") >= F.floor((F.col("lines") + 1) / 2), F.col("quantity")))
    upper = F.min(F.when(F.col("up_to") >= F.floor(F.col("lines") / 2) + 1, F.col("quantity")))
    usual = ranked.groupBy("product_id").agg(((lower.cast("double") + upper) / 2).alias("usual_quantity")).where("usual_quantity > 0")
    return (
        raw_order_lines.join(usual, "product_id")
        .where(F.col("quantity") >= times_usual * F.col("usual_quantity"))
        .select(*ORDER_LINE_COLUMNS, "usual_quantity", (order_price(F.col("price")) * F.col("quantity")).cast(SUM_TYPE).alias("profit"))
    )


def customer_retention(raw_order_lines: DataFrame) -> DataFrame:
    """Share of customers who order again, by the month of their first order and the months since then.

    A customer counts once a month, whatever they order. Lines without a customer or a valid date are left out. A
    month in which nobody of a cohort ordered has no row.
    """
    month = F.trunc(day_first_date(F.col("order_date")), "month")
    # A customer's months number at most twelve a year, so they fit one row and need a single shuffle.
    active = (
        raw_order_lines.select("customer_id", month.alias("month"))
        .where("customer_id IS NOT NULL AND month IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
        .select("cohort_month", F.explode("months").alias("month"))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    )


def reused_order_ids(order_lines: DataFrame) -> DataFrame:
    """Order ids whose lines name several customers or several order dates, so they stand for more than one order.

    Lines without a customer or a valid date differ from nothing. `lines` counts distinct lines, and `source_files`
    lists every file that holds the id. Least and greatest values find the ids in one pass; only their lines are
    then counted.
    """
    dated = order_lines.withColumn("day", day_first_date(F.col("order_date"))).where("order_id IS NOT NULL")
    spread = dated.groupBy("order_id").agg(
        F.min("customer_id").alias("c1"), F.max("customer_id").alias("c2"), F.min("day").alias("d1"), F.max("day").alias("d2")
    )
    reused = spread.where("c1 < c2 OR d1 < d2").select("order_id")
    return dated.join(reused, "order_id", "left_semi").groupBy("order_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("day").alias("order_dates"),
        F.count_distinct(F.struct(*ORDER_LINE_COLUMNS)).alias("lines"),
        F.sort_array(F.collect_set("source_file")).alias("source_files"),
    )


def profit_as_known(order_lines: DataFrame) -> DataFrame:
    """How each order month's profit grew as its lines were loaded, to judge how final the latest months are.

    A line counts once, from the month in which its first copy was loaded. `known_profit` is the order month's profit
    by the end of that month, and `share_of_latest` compares it with the profit known last. Lines without a valid
    date share the NULL month.
    """
    first = order_lines.groupBy(*ORDER_LINE_COLUMNS).agg(F.min("loaded_at").alias("known"))
    months = first.groupBy(
        F.trunc(day_first_date(F.col("order_date")), "month").alias("order_month"), F.trunc(F.to_date("known"), "month").alias("known_month")
    ).agg(F.count("*").alias("new_lines"), F.sum((order_price(F.col("price")) * F.col("quantity")).cast(SUM_TYPE)).alias("profit"))
    in_time = Window.partitionBy("order_month").orderBy("known_month")
    known = months.withColumn("known_profit", F.sum("profit").over(in_time).cast(SUM_TYPE))
    latest = F.last("known_profit").over(in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).cast("double")
    share = F.col("known_profit").cast("double") / F.nullif(latest, F.lit(0.0))
    return known.select("order_month", "known_month", "new_lines", "known_profit", share.alias("share_of_latest"))
