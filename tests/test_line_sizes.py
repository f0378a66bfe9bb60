"""What keeps order lines and their sums small while they are joined, moved and saved."""

from __future__ import annotations

import re
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tillroll.operators import enrich, reports
from tillroll.plans import batch
from tillroll.sources.store import TableStore


def test_order_lines_are_typed_before_they_are_joined(spark):
    lines = spark.createDataFrame([(1, 7, 8, "3/2/2024", 2, 1.5)], "order_id long, customer_id long, product_id long, order_date string, quantity long, price double")
    customers = spark.createDataFrame([(7, "Ann", "Peru")], "customer_id long, customer_name string, country string")
    products = spark.createDataFrame([(8, "Toys", "Kites")], "product_id long, category string, sub_category string")
    found = enrich.enriched_orders(lines, customers, products)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("d/M/yyyy")
    assert [tuple(map(str, row)) for row in found.collect()] == [("1", "2024-02-03", "2", "1.50", "Ann", "Peru", "Toys", "Kites", "3.00")]


def test_saved_tables_are_compressed_with_zstd(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.range(10), "numbers")
    parts = list(Path(store.version_path("numbers", 0)).glob("*.parquet"))
    assert parts and all(part.name.endswith(".zstd.parquet") for part in parts)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_spend_moves_order_lines_once_before_prices(spark):
    lines = spark.createDataFrame([(1, 7, 8, "3/2/2024", 2, 1.5), (2, 7, 8, "4/2/2024", 3, 1.5)], "order_id long, customer_id long, product_id long, order_date string, quantity long, price double")
    customers = spark.createDataFrame([(7, *["x"] * 10)], ", ".join(["customer_id long", *(f"{c} string" for c in enrich.CUSTOMER_COLUMNS[1:])]))
    products = spark.createDataFrame([(8, "2.50")], "product_id long, price_per_product string")
    found = enrich.enriched_customers(customers, lines, products)
    assert "hashpartitioning(customer_id, product_id" not in re.sub(r"#\d+L?", "", _plan(found))
    assert [(r.total_orders, str(r.total_spent), str(r.last_order_date)) for r in found.collect()] == [(2, "12.50", "2024-02-04")]


def test_saved_summary_keeps_names_together(spark, scratch):
    names = [f"Customer {letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    raw = {
        "raw_customers": spark.createDataFrame([(k, name, *["x"] * 9) for k, name in enumerate(names)], ", ".join(["customer_id long", *(f"{c} string" for c in enrich.CUSTOMER_COLUMNS[1:])])),
        "raw_products": spark.createDataFrame([(k, "p", "Toys", f"Kind {k}", "1", "x") for k in range(9)], "product_id long, product_name string, category string, sub_category string, price_per_product string, state string"),
        "raw_order_lines": spark.createDataFrame([(k, k % 26, k % 9, f"1/1/{2015 + k % 5}", 1, 1.0) for k in range(26 * 45)], "order_id long, customer_id long, product_id long, order_date string, quantity long, price double"),
    }
    with_ranges = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "4"}
    before = {key: spark.conf.get(key) for key in with_ranges}
    try:
        for key, value in with_ranges.items():
            spark.conf.set(key, value)
        tables = {name: name for name in ("enriched_customers", "enriched_products", "enriched_orders", "profit_summary")}
        summary = batch.write_enriched_layer(TableStore(spark, scratch), tables, raw)["profit_summary"]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    files = summary.select("customer_name", F.input_file_name().alias("file")).distinct()
    assert summary.count() == 26 * 45
    assert files.count() <= 26 + 3  # only a name at the border of two ranges is in two files


def test_report_by_customer_moves_one_row_for_each_name(spark):
    rows = [(2024, "Toys", kind, "Ann", Decimal(1)) for kind in ("Kites", "Balls", "Unknown-sub-category")] + [(2023, "Toys", "Kites", "Ann", Decimal(1)), (2024, "Toys", None, None, None)]
    summary = spark.createDataFrame(rows, "year int, category string, sub_category string, customer_name string, total_profit decimal(38,2)")
    found = reports.profit_by_customer(summary)
    assert "hashpartitioning(customer_name, sub_category" not in re.sub(r"#\d+L?", "", _plan(found))
    assert [tuple(row) for row in found.collect()] == [("Ann", 3, Decimal("4.00")), (None, 0, None)]
