"""JSON order files and CSV price lists, checked against brute-force Python parsers."""

from __future__ import annotations

import csv
import io
import json
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.sources import order_files as orders_json
from tillroll.sources import price_lists
from tillroll.sources.price_lists import split_csv_records


def _folders():
    base = os.environ.get("TEST_DATA_DIR", "").rstrip("/")
    out = [f"{base}/sf0.01"]
    if base and os.path.isdir(f"{base}/odd"):
        out.append(f"{base}/odd")
    return out


def _norm(key: str) -> str:
    return key.lower().replace(" ", "_").replace("-", "_")


def _is_int(v) -> bool:
    return v is None or (isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63)


def _brute_force_orders(folder: str):
    loaded, rejected = Counter(), Counter()
    rows = duckdb.sql(f"select file_name, body from read_parquet('{folder}/order_files.parquet')").fetchall()
    for file_name, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        if not isinstance(doc, list):
            rejected[(file_name, None, "unreadable_file")] += 1
            continue
        for index, element in enumerate(doc):
            ok = isinstance(element, dict)
            values = {}
            if ok:
                for key, value in element.items():
                    values.setdefault(_norm(key), value)
                ints = all(_is_int(values.get(k)) for k in ("order_id", "customer_id", "product_id", "quantity"))
                price = values.get("price")
                price_ok = price is None or (isinstance(price, (int, float)) and not isinstance(price, bool))
                date = values.get("order_date")
                ok = ints and price_ok and (date is None or isinstance(date, str))
            if ok:
                price = values.get("price")
                loaded[(file_name, index, values.get("order_id"), values.get("customer_id"), values.get("product_id"),
                        values.get("order_date"), values.get("quantity"), None if price is None else float(price))] += 1
            else:
                rejected[(file_name, index, "bad_record")] += 1
    return loaded, rejected


@pytest.mark.parametrize("folder", _folders())
def test_order_files_match_python_json(spark, folder):
    data_dir()
    files = spark.read.parquet(f"{folder}/order_files.parquet")
    expected_loaded, expected_rejected = _brute_force_orders(folder)
    loaded = Counter(tuple(r) for r in orders_json.order_json_load(files).collect())
    rejected = Counter((r.file_name, r.record_index, r.reason) for r in orders_json.order_json_rejects(files).collect())
    assert loaded == expected_loaded
    assert rejected == expected_rejected


@pytest.mark.parametrize("folder", _folders())
def test_order_file_audit_counts(spark, folder):
    data_dir()
    files = spark.read.parquet(f"{folder}/order_files.parquet")
    expected_loaded, expected_rejected = _brute_force_orders(folder)
    audit = {r.file_name: r for r in orders_json.order_file_audit(files).collect()}
    assert len(audit) == files.count()
    per_file = Counter(k[0] for k in expected_loaded.elements())
    bad = Counter(k[0] for k in expected_rejected.elements() if k[2] == "bad_record")
    unreadable = {k[0] for k in expected_rejected if k[2] == "unreadable_file"}
    for name, row in audit.items():
        assert row.readable == (name not in unreadable)
        assert row.total_rows == per_file.get(name, 0) and row.rejected_rows == bad.get(name, 0)
        ids = Counter(k[2] for k in expected_loaded.elements() if k[0] == name and k[2] is not None)
        assert row.unique_ids == len(ids)
        assert row.duplicate_ids == sorted(str(i) for i, n in ids.items() if n > 1)


def test_unreadable_and_odd_json_bodies(spark):
    # Made-up order files for the test: truncated, trailing junk, not an array, mixed elements.
    bodies = [
        ("ok.json", '[{"Order ID": 1, "Order Date": "1/2/2020", "Quantity": 2, "Price": 3, "Extra": "x"}, 5, {"Order ID": "7"}, {"Quantity": 2.0}, {}]'),
        ("cut.json", '[{"Order ID": 1, "Customer'),
        ("junk.json", '[{"Order ID": 1}] trailing'),
        ("object.json", '{"Order ID": 1}'),
        ("empty.json", "[]"),
    ]
    files = spark.createDataFrame([(n, None, b) for n, b in bodies], "file_name string, arrived_at timestamp_ntz, body string")
    loaded = sorted((r.file_name, r.record_index, r.order_id, r.order_date, r.quantity, r.price) for r in orders_json.order_json_load(files).collect())
    assert loaded == [("ok.json", 0, 1, "1/2/2020", 2, 3.0), ("ok.json", 4, None, None, None, None)]
    rejects = sorted((r.file_name, r.record_index if r.record_index is not None else -1, r.reason) for r in orders_json.order_json_rejects(files).collect())
    assert rejects == [
        ("cut.json", -1, "unreadable_file"),
        ("junk.json", -1, "unreadable_file"),
        ("object.json", -1, "unreadable_file"),
        ("ok.json", 1, "bad_record"),
        ("ok.json", 2, "bad_record"),
        ("ok.json", 3, "bad_record"),
    ]


def test_no_valid_order_file_is_lost(spark):
    # Made-up order files for the test: line breaks around the array, a repeated key, two arrays, a very long body.
    long_text = "x" * 100_000
    bodies = {
        "breaks.json": '\r\n\t[\n{"Order ID": 1, "Price": 1.50}\n]\n',
        "repeated.json": '[{"Order ID": 1, "Order ID": 2}, {"Order ID": 3}]',
        "two.json": '[{"Order ID": 1}] [{"Order ID": 2}]',
        "nan.json": '[{"Price": NaN}]',
        "comma.json": '[{"Order ID": 1},]',
        "long.json": "[" + ",".join(f'{{"Order ID": {k}, "Note": "{long_text}"}}' for k in range(100)) + "]",
    }
    files = spark.createDataFrame([(*row, None) for row in bodies.items()], "file_name string, body string, arrived_at timestamp_ntz")
    loaded = Counter(row.file_name for row in orders_json.order_json_load(files).collect())
    assert loaded == {"breaks.json": 1, "repeated.json": 2, "long.json": 100}
    rejects = {row.file_name: row.reason for row in orders_json.order_json_rejects(files).collect()}
    assert rejects == dict.fromkeys(("two.json", "nan.json", "comma.json"), "unreadable_file")


def test_rejected_record_is_the_text_as_written(spark):
    files = spark.createDataFrame([("a.json", None, '[ {"b": 1.50,  "Order ID": "7"} ]')], "file_name string, arrived_at timestamp_ntz, body string")
    assert [row.record for row in orders_json.order_json_rejects(files).collect()] == ['{"b": 1.50,  "Order ID": "7"}']


def test_files_of_one_block_are_decoded_by_several_tasks(spark):
    files = spark.createDataFrame([(f"{k}.json", None, "[{}]") for k in range(40)], "file_name string, arrived_at timestamp_ntz, body string")
    parsed = orders_json.parse_order_files(files.coalesce(1))
    assert len({row.task for row in parsed.select(F.spark_partition_id().alias("task")).collect()}) > 3


def _brute_force_csv(folder: str):
    loaded, rejected = Counter(), Counter()
    rows = duckdb.sql(f"select file_name, body from read_parquet('{folder}/product_files.parquet')").fetchall()
    for file_name, body in rows:
        text = body[1:] if body.startswith("﻿") else body
        records = list(csv.reader(io.StringIO(text, newline="")))
        if not records:
            continue
        header = [_norm(h) for h in records[0]]
        for number, fields in enumerate(records[1:], start=2):
            if len(fields) != len(header):
                rejected[(file_name, number, "field_count")] += 1
                continue
            values = dict(zip(header, fields))
            pid = values.get("product_id", "")
            if not pid.lstrip("+-").isdigit() or not pid.strip() == pid:
                rejected[(file_name, number, "bad_id")] += 1
                continue
            cols = ("product_name", "category", "sub_category", "price_per_product", "state")
            loaded[(file_name, number, int(pid), *[(values.get(c) or None) for c in cols])] += 1
    return loaded, rejected


@pytest.mark.parametrize("folder", _folders())
def test_price_lists_match_python_csv(spark, folder):
    data_dir()
    files = spark.read.parquet(f"{folder}/product_files.parquet")
    expected_loaded, expected_rejected = _brute_force_csv(folder)
    loaded = Counter(tuple(r) for r in price_lists.product_csv_load(files).collect())
    rejected = Counter((r.file_name, r.line_number, r.reason) for r in price_lists.product_csv_rejects(files).collect())
    assert loaded == expected_loaded
    assert rejected == expected_rejected


def test_csv_scanner_edge_cases():
    text = '﻿Product ID,Product Name\r\n1,"Shelf 36"", oak"\r\n2,"two\nlines"\n,\n3,a,b\n4,NA'
    records = split_csv_records(text)
    assert [f for _, f in records] == [
        ["Product ID", "Product Name"],
        ["1", 'Shelf 36", oak'],
        ["2", "two\nlines"],
        ["", ""],
        ["3", "a", "b"],
        ["4", "NA"],
    ]
    assert records[2][0] == '2,"two\nlines"'
    assert split_csv_records("a,b\n") == [("a,b", ["a", "b"])]
    assert split_csv_records("") == []


def test_price_list_rules(spark):
    # A made-up price list for the test: missing price column, Sub Category spelling, bad rows.
    body = "Product ID,Product Name,Category,Sub Category,State\n5,Lamp,,Lamps,EST-1\nx,Bad,A,B,C\n6,Short,A\n7,NA,Home,Rugs,QUE-2\n"
    files = spark.createDataFrame([("p.csv", None, body)], "file_name string, uploaded_at timestamp_ntz, body string")
    loaded = sorted(tuple(r) for r in price_lists.product_csv_load(files).collect())
    assert loaded == [
        ("p.csv", 2, 5, "Lamp", None, "Lamps", None, "EST-1"),
        ("p.csv", 5, 7, "NA", "Home", "Rugs", None, "QUE-2"),
    ]
    rejects = sorted((r.line_number, r.reason, r.record) for r in price_lists.product_csv_rejects(files).collect())
    assert rejects == [(3, "bad_id", "x,Bad,A,B,C"), (4, "field_count", "6,Short,A")]
    audit = price_lists.price_list_audit(files, price_lists.all_csv_records(files)).collect()[0]
    assert audit.missing_columns == ["price_per_product"] and audit.total_rows == 2 and audit.rejected_rows == 2
    assert audit.null_columns == ["product_id", "product_name", "category", "sub_category", "price_per_product"]


def test_an_integer_of_any_length_leaves_the_other_records_readable():
    body = '[{"order_id": 1}, {"order_id": %s}]' % ("9" * 5000)
    assert [body[start:end][:14] for start, end in orders_json.array_elements(body)] == ['{"order_id": 1', '{"order_id": 9']
