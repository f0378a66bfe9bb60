"""The batch run: settings validation, tables written, and reruns giving the same tables."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import data_dir
from tillroll.plans.batch import sales_batch_run
from tillroll.settings import BATCH_TABLES, Settings, SettingsError
from tillroll.sources.store import TableStore
from tillroll.sources.tables import read_source


def test_missing_setting_is_reported_before_work():
    raw = {"sources": {"customers": "a", "products": "b"}, "tables": {t: t for t in BATCH_TABLES if t != "profit_by_year"}}
    with pytest.raises(SettingsError) as err:
        Settings.from_mapping(raw)
    assert "sources.order_lines" in str(err.value) and "tables.profit_by_year" in str(err.value)


def test_settings_from_yaml(tmp_path):
    path = tmp_path / "sales.yaml"
    tables = "\n".join(f"  {t}: db_{t}" for t in BATCH_TABLES)
    path.write_text(f"sources:\n  customers: /c\n  products: /p\n  order_lines: /o\ntables:\n{tables}\n")
    settings = Settings.from_yaml(str(path))
    assert settings.tables["raw_customers"] == "db_raw_customers" and settings.sources["order_lines"] == "/o"


def test_run_twice_gives_same_tables(spark, scratch):
    folder = f"{data_dir()}/sf0.001"
    settings, store = Settings.for_folder(folder, warehouse=scratch), TableStore(spark, scratch)
    with pytest.warns(UserWarning):
        first = {r.table_name: r.row_count for r in sales_batch_run(spark, settings).collect()}
    assert set(first) == set(BATCH_TABLES)
    summary_before = Counter(store.read("profit_summary").collect())
    with pytest.warns(UserWarning):
        second = {r.table_name: r.row_count for r in sales_batch_run(spark, settings).collect()}
    assert first == second
    assert Counter(store.read("profit_summary").collect()) == summary_before
    totals = {
        name: store.read(name).agg({"total_profit": "sum"}).collect()[0][0]
        for name in ("profit_summary", "profit_by_year", "profit_by_year_category", "profit_by_customer", "profit_by_customer_year")
    }
    assert len(set(totals.values())) == 1


@pytest.mark.parametrize("name", ["numbers", "default.saved_numbers"])
def test_replaced_table_leaves_earlier_result_readable(spark, scratch, name):
    store = TableStore(spark, scratch)
    assert not store.exists(name)
    first = store.replace(spark.range(3), name)
    second = store.replace(spark.range(5, 7), name)
    renamed = store.replace(spark.range(1).withColumnRenamed("id", "number"), name)
    assert [sorted(r[0] for r in df.collect()) for df in (first, second, renamed)] == [[0, 1, 2], [5, 6], [0]]
    assert store.exists(name) and store.read(name).columns == ["number"]
    if "." in name:
        assert read_source(spark, name).count() == 1
        spark.sql(f"DROP TABLE {name}")


def test_managed_catalog_table_is_not_replaced(spark, scratch):
    spark.range(2).write.saveAsTable("default.other_numbers")
    with pytest.raises(ValueError, match="managed"):
        TableStore(spark, scratch).replace(spark.range(3), "default.other_numbers")
    assert spark.read.table("default.other_numbers").count() == 2
    spark.sql("DROP TABLE default.other_numbers")
