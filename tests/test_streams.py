"""Streaming jobs: results equal the batch rules, and a restart resumes without loss or repeats."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.functions import day_first_date, order_price
from tillroll.operators import cleaning, enrich
from tillroll.schema import ORDER_LINE_COLUMNS
from tillroll.sources import order_files as orders_json
from tillroll.sources.store import TableStore
from tillroll.streaming import jobs as streams


def _landing_folder(spark, folder, target, parts):
    """Copy the order-file rows into ``target`` as several Parquet files, in arrival order."""
    files = spark.read.parquet(f"{folder}/order_files.parquet")
    names = [r.file_name for r in files.select("file_name").orderBy("arrived_at", "file_name").collect()]
    chunk = (len(names) + parts - 1) // parts
    groups = [names[i : i + chunk] for i in range(0, len(names), chunk)]

    def arrive(index):
        files.where(F.col("file_name").isin(groups[index])).coalesce(1).write.mode("append").parquet(target)

    return len(groups), arrive


def test_order_stream_resumes_exactly_once(spark, scratch):
    folder = f"{data_dir()}/sf0.001"
    landing_dir = f"{scratch}/landing"
    count, arrive = _landing_folder(spark, folder, landing_dir, 3)
    store = TableStore(spark, f"{scratch}/out")
    arrive(0)
    first = streams.order_files_stream(spark, landing_dir, store)
    assert first.count() > 0
    for index in range(1, count):
        arrive(index)
    streams.order_files_stream(spark, landing_dir, store)
    final = streams.order_files_stream(spark, landing_dir, store)
    expected = orders_json.order_json_load(spark.read.parquet(f"{folder}/order_files.parquet"))
    assert Counter(tuple(r) for r in final.collect()) == Counter(tuple(r) for r in expected.collect())
    rejects = store.read_all_versions("order_rejects", orders_json.order_json_rejects(spark.read.parquet(landing_dir)).schema)
    assert rejects.count() == orders_json.order_json_rejects(spark.read.parquet(landing_dir)).count()


def test_stream_profit_by_year_counts_resent_records_once(spark, scratch):
    folder = f"{data_dir()}/sf0.001"
    landing_dir = f"{scratch}/landing"
    count, arrive = _landing_folder(spark, folder, landing_dir, 2)
    store = TableStore(spark, f"{scratch}/out")
    arrive(0)
    streams.order_stream_profit_by_year(spark, landing_dir, store)
    arrive(1)
    result = streams.order_stream_profit_by_year(spark, landing_dir, store)
    records = orders_json.order_json_load(spark.read.parquet(f"{folder}/order_files.parquet")).select(*ORDER_LINE_COLUMNS).distinct()
    expected = records.groupBy(F.year(day_first_date(F.col("order_date"))).alias("year")).agg(
        F.sum(order_price(F.col("price")) * F.col("quantity")).cast("decimal(38,2)").alias("total_profit"),
        F.count(F.lit(1)).alias("lines"),
    )
    assert Counter(tuple(r) for r in result.collect()) == Counter(tuple(r) for r in expected.collect())


def test_stream_enrichment_matches_batch_rules(spark, scratch):
    folder = f"{data_dir()}/sf0.001"
    store = TableStore(spark, f"{scratch}/out")
    customers = spark.read.parquet(f"{folder}/customers.parquet")
    products = spark.read.parquet(f"{folder}/products.parquet")
    result = streams.stream_enriched_orders(spark, f"{folder}/order_files.parquet", customers, products, store)
    records = orders_json.order_json_load(spark.read.parquet(f"{folder}/order_files.parquet"))
    expected = enrich.enrich_order_lines(records, cleaning.raw_customers(customers), cleaning.raw_products(products), keep=("file_name", "record_index"))
    assert Counter(tuple(r) for r in result.collect()) == Counter(tuple(r) for r in expected.collect())


def test_stream_upserts_equal_batch_upserts(spark):
    folder = f"{data_dir()}/sf0.001"
    assert Counter(jobs.workbook_stream_upsert(spark, folder).collect()) == Counter(jobs.customer_upsert(spark, folder).collect())
    assert Counter(jobs.price_list_stream_upsert(spark, folder).collect()) == Counter(jobs.product_upsert(spark, folder).collect())


def test_incremental_summary_equals_full_recompute(spark):
    folder = f"{data_dir()}/sf0.001"
    incremental = jobs.profit_summary_incremental(spark, folder)
    again = jobs.profit_summary_incremental(spark, folder)
    lines = jobs.order_lines_append(spark, folder)
    full = enrich.profit_summary(
        enrich.enriched_orders(
            cleaning.raw_order_lines(lines),
            cleaning.raw_customers(spark.read.parquet(f"{folder}/customers.parquet")),
            cleaning.raw_products(spark.read.parquet(f"{folder}/products.parquet")),
        )
    )
    expected = Counter(tuple(r) for r in full.collect())
    assert Counter(tuple(r) for r in incremental.collect()) == expected
    assert Counter(tuple(r) for r in again.collect()) == expected


def _split_landing(spark, source, target, time_column):
    files = spark.read.parquet(source)
    names = [r.file_name for r in files.select("file_name").orderBy(time_column, "file_name").collect()]
    half = max(1, len(names) // 2)

    def arrive(group):
        files.where(F.col("file_name").isin(group)).coalesce(1).write.mode("append").parquet(target)

    return names[:half], names[half:], arrive


def test_stream_upserts_over_several_batches_equal_batch_upserts(spark, scratch):
    folder = f"{data_dir()}/sf0.01"
    store = TableStore(spark, f"{scratch}/out")
    first, rest, arrive = _split_landing(spark, f"{folder}/customer_workbooks.parquet", f"{scratch}/wb", "uploaded_at")
    # The later uploads arrive first, so folding must not depend on arrival order.
    arrive(rest)
    streams.workbook_stream_upsert(spark, f"{folder}/customers.parquet", f"{scratch}/wb", store)
    arrive(first)
    merged = streams.workbook_stream_upsert(spark, f"{folder}/customers.parquet", f"{scratch}/wb", store)
    assert Counter(merged.collect()) == Counter(jobs.customer_upsert(spark, folder).collect())

    first, rest, arrive = _split_landing(spark, f"{folder}/product_files.parquet", f"{scratch}/pl", "uploaded_at")
    arrive(rest)
    streams.price_list_stream_upsert(spark, f"{folder}/products.parquet", f"{scratch}/pl", store)
    arrive(first)
    catalog = streams.price_list_stream_upsert(spark, f"{folder}/products.parquet", f"{scratch}/pl", store)
    assert Counter(catalog.collect()) == Counter(jobs.product_upsert(spark, folder).collect())
