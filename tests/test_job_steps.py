"""Steps that jobs take besides returning their rows: reject tables, warnings and failing on a mismatch."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import reports


@pytest.fixture()
def folder():
    return f"{data_dir()}/sf0.001"


@pytest.mark.parametrize(
    ("load", "reject", "table"),
    [
        (jobs.order_json_load, jobs.order_json_rejects, "order_json_rejects"),
        (jobs.product_csv_load, jobs.product_csv_rejects, "product_csv_rejects"),
        (jobs.customer_workbook_load, jobs.customer_workbook_rejects, "customer_workbook_rejects"),
    ],
)
def test_loads_write_their_rejects(spark, folder, load, reject, table):
    load(spark, folder)
    written = jobs._store(spark, folder, "loads").read(table)
    assert sorted(map(repr, written.collect())) == sorted(map(repr, reject(spark, folder).collect()))


def test_audit_and_key_conflicts_warn(spark, folder):
    with pytest.warns(UserWarning, match="NULL values found"):
        jobs.quality_audit(spark, folder)
    if jobs.dimension_key_conflicts(spark, folder).count():
        with pytest.warns(UserWarning, match="held by several rows"):
            jobs.dimension_key_conflicts(spark, folder)


def test_reconciliation_raises_on_a_mismatch(spark, folder):
    reports.require_matches(jobs.report_reconciliation(spark, folder))
    with pytest.raises(ValueError, match="profit_by_year"):
        reports.require_matches(spark.createDataFrame([("profit_by_year", False), ("profit_summary", True)], "report string, matches boolean"))


def test_preview_shows_five_rows_of_the_saved_table(spark, folder):
    saved = Counter(jobs.enriched_orders(spark, folder).collect())
    shown = Counter(jobs.enriched_orders_preview(spark, folder).collect())
    assert shown.total() == 5 and shown <= saved


def test_profile_reads_all_saved_tables_from_the_catalog(spark, folder):
    first, second = ({(r.table_name, r.column_name): (r.row_count, r.null_count) for r in jobs.saved_table_profile(spark, folder).collect()} for _ in range(2))
    assert first == second and len({table for table, _ in first}) == 7
    assert first["raw_customers", "customer_id"][0] == jobs.raw_customers(spark, folder).count()


def test_strict_load_lists_refused_files(spark, folder):
    loaded = {r.file_name for r in jobs.strict_order_file_load(spark, folder).select("file_name").distinct().collect()}
    refused = {r.file_name for r in jobs._store(spark, folder, "loads").read("refused_order_files").collect()}
    assert not loaded & refused
    assert loaded | refused == {r.file_name for r in jobs.order_json_load(spark, folder).select("file_name").distinct().collect()}
