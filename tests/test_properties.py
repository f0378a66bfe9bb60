"""Properties: cleaning is idempotent, and results do not depend on partitioning or skew."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.functions import clean_name
from tillroll.operators import cleaning, enrich, reports

NAME_CHARS = st.sampled_from(list("abcXYZ019 _-!'\t\n\x0b\x0c\ré​  "))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(NAME_CHARS, max_size=12)), min_size=1, max_size=20))
def test_clean_name_is_a_fixed_point(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    once = df.select(clean_name(F.col("name")).alias("name"))
    twice = once.select(clean_name(F.col("name")).alias("name"))
    assert [r.name for r in once.collect()] == [r.name for r in twice.collect()]
    for r in once.collect():
        assert r.name is None or (r.name == r.name.strip() and "  " not in r.name)


def _skewed_lines(spark, folder):
    """The order lines with most customer ids replaced by one hot customer (a third of all rows or more)."""
    lines = spark.read.parquet(f"{folder}/order_lines.parquet")
    hot = F.when(F.pmod(F.hash("order_id", "product_id"), F.lit(3)) != 0, F.lit(1000000)).otherwise(F.col("customer_id"))
    return lines.withColumn("customer_id", hot)


def _all_outputs(spark, folder):
    customers = cleaning.raw_customers(spark.read.parquet(f"{folder}/customers.parquet"))
    products = cleaning.raw_products(spark.read.parquet(f"{folder}/products.parquet"))
    lines = cleaning.raw_order_lines(_skewed_lines(spark, folder))
    summary = enrich.profit_summary(enrich.enriched_orders(lines, customers, products))
    return {
        "customers": Counter(enrich.enriched_customers(customers, lines, products).collect()),
        "products": Counter(enrich.enriched_products(products, lines).collect()),
        "summary": Counter(summary.collect()),
        "by_customer": reports.profit_by_customer(summary).collect(),
    }


def test_results_do_not_depend_on_partition_count_under_skew(spark):
    folder = f"{data_dir()}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _all_outputs(spark, folder)
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = _all_outputs(spark, folder)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_reports_share_one_grand_total(spark):
    folder = f"{data_dir()}/sf0.001"
    customers = cleaning.raw_customers(spark.read.parquet(f"{folder}/customers.parquet"))
    products = cleaning.raw_products(spark.read.parquet(f"{folder}/products.parquet"))
    lines = cleaning.raw_order_lines(spark.read.parquet(f"{folder}/order_lines.parquet"))
    enriched = enrich.enriched_orders(lines, customers, products)
    summary = enrich.profit_summary(enriched)
    outputs = {
        "enriched_orders": enriched,
        "profit_summary": summary,
        "profit_by_year": reports.profit_by_year(summary),
        "profit_by_year_category": reports.profit_by_year_category(summary),
        "profit_by_customer": reports.profit_by_customer(summary),
        "profit_by_customer_year": reports.profit_by_customer_year(summary),
    }
    rows = reports.report_reconciliation(outputs).collect()
    assert len(rows) == 6 and all(r.matches for r in rows)


def test_sorted_reports_are_in_order(spark):
    folder = f"{data_dir()}/sf0.001"
    customers = cleaning.raw_customers(spark.read.parquet(f"{folder}/customers.parquet"))
    products = cleaning.raw_products(spark.read.parquet(f"{folder}/products.parquet"))
    lines = cleaning.raw_order_lines(spark.read.parquet(f"{folder}/order_lines.parquet"))
    summary = enrich.profit_summary(enrich.enriched_orders(lines, customers, products))
    years = [r.year for r in reports.profit_by_year(summary).collect()]
    assert years[0] is None and years[1:] == sorted(years[1:])
    profits = [r.total_profit for r in reports.profit_by_customer(summary).collect()]
    present = [p for p in profits if p is not None]
    assert present == sorted(present, reverse=True) and profits[: len(present)] == present
    top = reports.top_customers_by_profit(reports.profit_by_customer(summary)).collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert [r.total_profit for r in top] == profits[:10]


def test_raw_lines_of_an_order_stay_together_without_repeats(spark):
    """Made-up lines: five of each order, two of them equal, some without ids or price."""
    rows = [(k % 40 or None, k % 7 or None, place, "1/2/2024", 1, None if k % 5 else 0.5) for k in range(120) for place in (1, 2, 3, None, None)]
    ddl = "order_id long, customer_id long, product_id long, order_date string, quantity long, price double"
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = cleaning.raw_order_lines(spark.createDataFrame(rows, ddl).repartition(5)).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert Counter(tuple(row)[:-1] for row in found) == Counter(set(rows))
    parts = {(row.order_id, row.customer_id, row.part) for row in found}
    assert len(parts) == len({row[:2] for row in rows}) and len({part for *_, part in parts}) > 1
