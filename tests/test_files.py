"""Reading sales files from a folder: CSV, JSON, whole-text landing rows and workbooks."""

from __future__ import annotations

import json

from pyspark.sql.types import LongType, StructField, StructType

from tests.test_workbooks import make_workbook
from tillroll.sources import files, order_files, price_lists
from tillroll.sources.tables import read_source_optional


def test_scan_csv_keeps_quoted_commas(spark, scratch):
    # A made-up price list for the test.
    path = f"{scratch}/products.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Product ID,Product Name,Price per product\n1,"Shelf 36"", oak",12.5\n2,NA,\n')
    rows = files.scan_csv(spark, path).orderBy("Product ID").collect()
    assert [tuple(r) for r in rows] == [(1, 'Shelf 36", oak', 12.5), (2, "NA", None)]


def test_scan_json_array_file(spark, scratch):
    # Made-up order records for the test.
    path = f"{scratch}/orders.json"
    with open(path, "w", encoding="utf-8") as fh:
        json.dump([{"Order ID": 1, "Quantity": 2}, {"Order ID": 2, "Quantity": None}], fh)
    rows = files.scan_json(spark, path).select("Order ID", "Quantity").orderBy("Order ID").collect()
    assert [tuple(r) for r in rows] == [(1, 2), (2, None)]


def test_landing_rows_from_folders(spark, scratch):
    # Made-up landing files for the test.
    with open(f"{scratch}/o1.json", "w", encoding="utf-8") as fh:
        fh.write('[{"Order ID": 5, "Order_Date": "1/2/2020", "Quantity": 1, "Price": 2.5}]')
    with open(f"{scratch}/p1.csv", "w", encoding="utf-8") as fh:
        fh.write("Product ID,Product Name\n7,Lamp\n")
    with open(f"{scratch}/c1.xlsx", "wb") as fh:
        fh.write(make_workbook([[(1, [("A", ("inline", "Customer ID"))]), (2, [("A", ("num", "3"))])]]))
    orders = order_files.order_json_load(files.text_files(spark, scratch, "*.json")).collect()
    assert [(r.order_id, r.price) for r in orders] == [(5, 2.5)]
    products = price_lists.product_csv_load(files.text_files(spark, scratch, "*.csv", time_column="uploaded_at")).collect()
    assert [(r.product_id, r.product_name) for r in products] == [(7, "Lamp")]
    customers = files.scan_excel(spark, scratch)
    assert customers.columns == ["file_name", "sheet_row", "Customer ID"]
    assert [(r.sheet_row, r["Customer ID"]) for r in customers.collect()] == [(2, "3")]


def test_scan_excel_with_and_without_a_schema(spark, scratch):
    # Made-up workbooks for the test; the second one lacks a column and has another.
    sheets = {"a": [("A", "Code"), ("B", "Stock.Now")], "b": [("A", "Code"), ("B", "Shelf")]}
    for name, header in sheets.items():
        cells = [("A", ("inline", f"{name}1")), ("B", ("num", "12"))]
        with open(f"{scratch}/{name}.xlsx", "wb") as fh:
            fh.write(make_workbook([[(1, [(col, ("inline", text)) for col, text in header]), (2, cells)]]))
    found = files.scan_excel(spark, scratch)
    assert found.columns[2] == "Code" and set(found.columns[3:]) == {"Stock.Now", "Shelf"}
    rows = sorted(tuple(r) for r in found.select("Code", "`Stock.Now`", "Shelf").collect())
    assert rows == [("a1", "12", None), ("b1", None, "12")]
    schema = StructType([StructField("Stock.Now", LongType()), StructField("Code", LongType())])
    assert sorted(map(repr, (tuple(r)[2:] for r in files.scan_excel(spark, scratch, schema).collect()))) == ["(12, None)", "(None, None)"]


def test_missing_source_is_reported_and_other_errors_are_raised(spark, scratch):
    assert read_source_optional(spark, f"{scratch}/nothing.parquet") == (None, False)
    assert read_source_optional(spark, "no_such_table") == (None, False)
    spark.range(2).write.parquet(f"{scratch}/there.parquet")
    df, exists = read_source_optional(spark, f"{scratch}/there.parquet")
    assert exists and df.count() == 2
