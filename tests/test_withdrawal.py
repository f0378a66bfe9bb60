"""Withdrawal of landing files: everything ends as if the files had never arrived."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.conftest import data_dir
from tillroll import jobs
from tillroll.plans import landing
from tillroll.schema import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from tillroll.settings import LANDING_SOURCE_NAMES, Settings
from tillroll.sources.store import TableStore

LINE_DDL = "order_id bigint, customer_id bigint, product_id bigint, order_date string, quantity bigint, price double, source_file string, loaded_at timestamp_ntz"


def _file(name, day, *orders):
    records = [f'{{"Order ID": {order}, "Customer ID": 1, "Product ID": null, "Order_Date": "1/1/2025", "Quantity": 1, "Price": 2.5}}' for order in orders]
    return (name, dt.datetime(2025, 2, day), f"[{', '.join([*records, '7'])}]")


@pytest.fixture()
def order_files(spark):
    # Made-up order files: order 2 comes in three of them, order 1 is stored already.
    files = [_file("a", 1, 1, 2, 3), _file("b", 2, 2, 4), _file("c", 3, 2, 5)]
    return spark.createDataFrame(files, "file_name string, arrived_at timestamp_ntz, body string")


def test_lines_that_another_file_brings_stay(spark, scratch, order_files):
    stored = spark.createDataFrame([(1, 1, None, "1/1/2025", 1, 2.5, "old", dt.datetime(2025, 1, 2))], LINE_DDL)

    def run(name, *steps):
        store = TableStore(spark, f"{scratch}/{name}")
        landing.append_order_files(spark, store, stored, order_files.where("file_name <> 'c'"))
        for step in steps:
            landing.withdraw_files(store, stored, {"order_files": order_files.where(F.col("file_name").isin(step))})
        lines = landing.append_order_files(spark, store, stored, order_files)
        rejects = {row.file_name for row in landing.order_rejects(store).collect()}
        return Counter((row.order_id, row.source_file) for row in lines.collect()), rejects

    assert run("first", ["a"]) == (Counter([(1, "old"), (2, "b"), (4, "b"), (5, "c")]), {"b", "c"})
    both = (Counter([(1, "old"), (2, "c"), (5, "c")]), {"c"})
    assert run("together", ["a", "b"]) == run("apart", ["a"], ["b"], ["a"]) == run("back", ["b"], ["a"]) == both
    assert run("all", ["a", "b", "c"]) == (Counter([(1, "old")]), set())


def test_stored_lines_are_compared_only_if_other_files_bring_lost_ones(spark, scratch, order_files, monkeypatch):
    store = TableStore(spark, scratch)
    stored = spark.createDataFrame([], landing.LINE_SCHEMA)
    landing.append_order_files(spark, store, stored, order_files)
    monkeypatch.setattr(landing.merge, "new_order_lines", lambda *_: pytest.fail("all order lines were compared"))
    landing.withdraw_files(store, stored, {"order_files": order_files})
    assert landing.appended_lines(store).isEmpty()


def test_withdrawal_that_stopped_is_completed_by_the_next(spark, scratch, order_files):
    stored, store = spark.createDataFrame([], LINE_DDL), TableStore(spark, scratch)
    landing.append_order_files(spark, store, stored, order_files)
    real_commit = store.commit_version

    def stop_before_lines(df, name):
        if name == landing.APPENDED:
            raise RuntimeError("stopped")
        return real_commit(df, name)

    store.commit_version = stop_before_lines
    faulty = {"order_files": order_files.where("file_name = 'a'")}
    with pytest.raises(RuntimeError):
        landing.withdraw_files(store, stored, faulty)
    store.commit_version = real_commit
    landing.withdraw_files(store, stored, faulty)
    assert Counter((row.order_id, row.source_file) for row in landing.order_line_table(store, stored).collect()) == Counter([(2, "b"), (4, "b"), (5, "c")])


def test_incremental_summary_follows_a_withdrawal(spark, scratch, order_files):
    # Made-up customer; the catalog is empty.
    customer = ", ".join(f"'x' AS {c}" for c in CUSTOMER_COLUMNS if c != "customer_id")
    customers = spark.sql(f"SELECT 1L AS customer_id, {customer}")
    products = spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c == 'product_id' else 'string'}" for c in PRODUCT_COLUMNS))
    stored, store = spark.createDataFrame([], LINE_DDL), TableStore(spark, scratch)

    def profit():
        return [row.total_profit for row in landing.update_profit_summary(spark, store, stored, customers, products, order_files).collect()]

    assert profit() == [Decimal("12.50")]
    landing.withdraw_files(store, stored, {"order_files": order_files.where("file_name = 'a'")})
    assert profit() == [Decimal("7.50")]
    plan = landing.appended_lines(store)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_tables_equal_those_of_a_run_without_the_files(spark, scratch):
    folder, kept = f"{data_dir()}/sf0.001", "hash(file_name) % 2 = 0"
    settings = Settings.for_folder(folder, warehouse=f"{scratch}/withdrawn")
    files = {name: spark.read.parquet(settings.landing[name]) for name in LANDING_SOURCE_NAMES}
    for name, table in files.items():
        table.where(kept).write.parquet(f"{scratch}/kept/{name}")
    without = replace(settings, warehouse=f"{scratch}/without", landing={name: f"{scratch}/kept/{name}" for name in files})
    landing.landing_to_reports_run(spark, without)

    landing.landing_to_reports_run(spark, settings)
    landing.landing_files_withdrawal(spark, settings, {name: table.where(f"NOT ({kept})") for name, table in files.items()})
    found, expected = (TableStore(spark, f"{scratch}/{name}") for name in ("withdrawn", "without"))
    for table in settings.tables.values():
        assert Counter(rows_of_spark(found.read(table))) == Counter(rows_of_spark(expected.read(table))), table

    # Without any landing file, the summary is that of the stored tables.
    summary = landing.landing_files_withdrawal(spark, settings, files)
    assert Counter(rows_of_spark(summary)) == Counter(rows_of_spark(jobs.profit_summary(spark, folder)))
