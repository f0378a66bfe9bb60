"""Upserts and the incremental order-line append on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import merge
from tillroll.plans import landing
from tillroll.settings import Settings
from tillroll.schema import CUSTOMER_COLUMNS
from tillroll.sources.store import TableStore

CUSTOMER_DDL = ", ".join(f"{c} {'bigint' if c == 'customer_id' else 'string'}" for c in CUSTOMER_COLUMNS)
ROW_DDL = (
    "file_name string, uploaded_at timestamp_ntz, sheet_row int, norm_header array<string>, "
    + ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS)
)
FULL = list(CUSTOMER_COLUMNS)
NO_EMAIL = [c for c in CUSTOMER_COLUMNS if c != "email"]


def _customer(cid, name, email, city):
    return (cid, name, email, "555", "1 Road", "Consumer", "Estmark", city, "EST-1", "01001", "North")


def _wb_row(file_name, day, row, header, cid, name, email, city):
    values = dict(zip(CUSTOMER_COLUMNS, [cid, name, email, "555", "1 Road", "Consumer", "Estmark", city, "EST-1", "01001", "North"]))
    return (file_name, dt.datetime(2025, 1, day), row, header, *[values[c] if c in header else None for c in CUSTOMER_COLUMNS])


@pytest.fixture()
def stored(spark):
    # Made-up customers for the test.
    rows = [
        _customer(1, "Ann", "first@example.com", "Oldtown"),
        _customer(1, "Ann", "second@example.com", "Newtown"),
        _customer(2, "Bob", "bob@example.com", "Bay"),
        _customer(None, "Nobody", None, "Nowhere"),
        _customer(None, "Nobody", None, "Nowhere"),
    ]
    df = spark.createDataFrame(rows, CUSTOMER_DDL)
    return df.withColumn("_file", F.lit("f")).withColumn("_row", F.monotonically_increasing_id())


@pytest.fixture()
def uploads(spark):
    # Made-up workbook rows for the test.
    rows = [
        _wb_row("a.xlsx", 1, 2, FULL, "1", "Ann Early", "early@example.com", "A"),
        _wb_row("b.xlsx", 5, 2, NO_EMAIL, " 1 ", "Ann Late", None, "B"),
        _wb_row("b.xlsx", 5, 3, NO_EMAIL, "3", "Cid New", None, "C"),
        _wb_row("c.xlsx", 5, 9, FULL, "3", "Cid Newer", "", "D"),
        _wb_row("c.xlsx", 5, 4, FULL, "x3", "Bad Id", "bad@example.com", "E"),
    ]
    return spark.createDataFrame(rows, ROW_DDL)


def test_customer_upsert(spark, stored, uploads):
    out = merge.customer_upsert(stored, uploads)
    rows = Counter((r.customer_id, r.customer_name, r.email, r.city) for r in out.collect())
    assert rows == Counter(
        {
            (1, "Ann Late", "first@example.com", "B"): 1,
            (3, "Cid Newer", "", "D"): 1,
            (2, "Bob", "bob@example.com", "Bay"): 1,
            (None, "Nobody", None, "Nowhere"): 2,
        }
    )


def test_customer_upsert_is_idempotent(spark, stored, uploads):
    once = merge.customer_upsert(stored, uploads)
    again_input = once.withColumn("_file", F.lit("g")).withColumn("_row", F.monotonically_increasing_id())
    twice = merge.customer_upsert(again_input, uploads)
    assert Counter(once.collect()) == Counter(twice.collect())


LINE_DDL = "order_id bigint, customer_id bigint, product_id bigint, order_date string, quantity bigint, price double, source_file string, loaded_at timestamp_ntz"


def _order_file(name, day, body):
    return (name, dt.datetime(2025, 2, day), body)


def test_append_skips_present_records_and_resumes(spark, scratch):
    # Made-up order lines and order files for the test.
    base = spark.createDataFrame(
        [(1, 10, 100, "1/1/2024", 2, 1.5, "old.json", dt.datetime(2024, 1, 2)), (None, 10, 100, "1/1/2024", 2, 1.5, "old.json", dt.datetime(2024, 1, 2))],
        LINE_DDL,
    )
    files_a = [
        _order_file("a.json", 1, '[{"Order ID": 1, "Customer ID": 10, "Product ID": 100, "Order_Date": "1/1/2024", "Quantity": 2, "Price": 1.5},'
                                  ' {"Order ID": 2, "Customer ID": 11, "Product ID": 101, "Order_Date": "2/1/2024", "Quantity": 1, "Price": 2.25},'
                                  ' {"Order ID": null, "Customer ID": 10, "Product ID": 100, "Order_Date": "1/1/2024", "Quantity": 2, "Price": 1.5}]'),
        _order_file("b.json", 2, '[{"Order ID": 2, "Customer ID": 11, "Product ID": 101, "Order Date": "2/1/2024", "Quantity": 1, "Price": 2.25},'
                                  ' {"Order ID": 3, "Quantity": "4"}]'),
    ]
    schema = "file_name string, arrived_at timestamp_ntz, body string"
    store = TableStore(spark, scratch)
    out = landing.append_order_files(spark, store, base, spark.createDataFrame(files_a, schema))
    rows = Counter((r.order_id, r.source_file) for r in out.collect())
    assert rows == Counter({(1, "old.json"): 1, (None, "old.json"): 1, (2, "a.json"): 1})

    # A second file set arrives; the run is stopped after writing lines but before the ledger.
    files_b = files_a + [_order_file("c.json", 3, '[{"Order ID": 4, "Customer ID": 12, "Product ID": 102, "Order_Date": "3/1/2024", "Quantity": 3, "Price": 9.99}]')]
    real_commit = store.commit_version

    def stop_before_ledger(df, name):
        if name == landing.LEDGER:
            raise RuntimeError("stopped")
        return real_commit(df, name)

    store.commit_version = stop_before_ledger
    with pytest.raises(RuntimeError):
        landing.append_order_files(spark, store, base, spark.createDataFrame(files_b, schema))
    store.commit_version = real_commit
    resumed = landing.append_order_files(spark, store, base, spark.createDataFrame(files_b, schema))
    again = landing.append_order_files(spark, store, base, spark.createDataFrame(files_b, schema))
    expected = Counter({(1, "old.json"): 1, (None, "old.json"): 1, (2, "a.json"): 1, (4, "c.json"): 1})
    assert Counter((r.order_id, r.source_file) for r in resumed.collect()) == expected
    assert Counter((r.order_id, r.source_file) for r in again.collect()) == expected
    rejects = Counter((r.file_name, r.record_index) for r in landing.order_rejects(store).collect())
    assert rejects == Counter({("b.json", 1): 1})


def test_profit_summary_follows_new_files_and_renamed_customers(spark, scratch):
    # Made-up sales: product 100 is in the catalog twice, and customer 12 is unknown.
    lines = spark.createDataFrame(
        [(1, 10, 100, "1/1/2024", 2, 1.5, "old.json", None), (1, 10, 100, "1/1/2024", 2, 1.5, "again.json", None), (2, 12, None, "bad", 1, 4.0, "old.json", None)],
        LINE_DDL,
    )
    products = spark.createDataFrame(
        [(100, "Pen", "Office", "Writing", "1.5", "Ohio"), (100, "Pen", "Office", None, "1.5", "Ohio")],
        "product_id bigint, product_name string, category string, sub_category string, price_per_product string, state string",
    )
    files = [_order_file("a.json", 1, '[{"Order ID": 3, "Customer ID": 10, "Product ID": 100, "Order_Date": "5/6/2024", "Quantity": 3, "Price": 2.0}]')]
    more = files + [_order_file("b.json", 2, '[{"Order ID": 4, "Customer ID": 10, "Product ID": 7, "Order_Date": "5/6/2025", "Quantity": 1, "Price": 9.0}]')]
    store = TableStore(spark, scratch)

    def summary(name, arrived):
        customer = ", ".join(f"'x' AS {c}" for c in CUSTOMER_COLUMNS if c not in ("customer_id", "customer_name"))
        customers = spark.sql(f"SELECT 10L AS customer_id, '{name}' AS customer_name, {customer}")
        order_files = spark.createDataFrame(arrived, "file_name string, arrived_at timestamp_ntz, body string")
        return Counter(tuple(r) for r in landing.update_profit_summary(spark, store, lines, customers, products, order_files).collect())

    unknown = (None, "Unknown", "Unknown-sub-category", None, Decimal("4.00"))
    sold = [(2024, "Office", "Writing", Decimal("9.00")), (2024, "Office", "Unknown-sub-category", Decimal("9.00"))]
    before = Counter([unknown, *((y, c, s, "Ann Ray", total) for y, c, s, total in sold)])
    assert summary("Ann Ray", files) == before
    assert summary("Ann Ray", files) == before
    sold.append((2025, "Unknown", "Unknown-sub-category", Decimal("9.00")))
    assert summary("Ann Moor", more) == Counter([unknown, *((y, c, s, "Ann Moor", total) for y, c, s, total in sold)])
    # A stored line changes behind the saved totals: one comes in, equal to an appended one, and one is new.
    lines = lines.union(
        spark.createDataFrame([(4, 10, 7, "5/6/2025", 1, 9.0, "c.json", None), (5, 10, 7, "5/6/2025", 1, 1.0, "c.json", None)], LINE_DDL)
    )
    sold[-1] = (2025, "Unknown", "Unknown-sub-category", Decimal("10.00"))
    assert summary("Ann Moor", more) == Counter([unknown, *((y, c, s, "Ann Moor", total) for y, c, s, total in sold)])


def test_files_are_decoded_once_even_after_a_stop(spark, scratch):
    store = TableStore(spark, scratch)
    asked = []

    def decode(files):
        asked.append(files)
        return files.select("file_name", F.length("body").alias("size"))

    def run(rows):
        found = landing.decoded_once(store, spark.createDataFrame(rows, "file_name string, body string"), decode, "sizes")
        return Counter(tuple(r) for r in found.collect())

    real_commit = store.commit_version

    def stop_before_record(df, name, version=None):
        if name == "sizes_files":
            raise RuntimeError("stopped")
        return real_commit(df, name, version)

    store.commit_version = stop_before_record
    with pytest.raises(RuntimeError):
        run([("a", "xx"), (None, "x")])
    store.commit_version = real_commit
    assert run([("a", "xx"), (None, "x")]) == Counter({("a", 2): 1, (None, 1): 1})
    assert run([("a", "changed"), (None, "x"), ("b", "xxx")]) == Counter({("a", 2): 1, (None, 1): 1, ("b", 3): 1})


def test_landing_run_reports_what_it_saved(spark, scratch):
    settings = Settings.for_folder(f"{data_dir()}/sf0.001", warehouse=scratch)
    first = {r.table_name: r.row_count for r in landing.landing_to_reports_run(spark, settings).collect()}
    assert set(first) == set(settings.tables.values())
    assert first == {name: spark.read.parquet(f"{scratch}/{name}").count() for name in first}
    assert first["order_lines_loaded"] > spark.read.parquet(settings.sources["order_lines"]).count()
    assert {r.table_name: r.row_count for r in landing.landing_to_reports_run(spark, settings).collect()} == first
