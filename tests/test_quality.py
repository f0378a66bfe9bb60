"""The quality audit on small hand-built sources with known answers."""

from __future__ import annotations

import pytest

from tillroll.operators import quality
from tillroll.schema import CUSTOMERS, ORDER_LINES, PRODUCTS

# Made-up sources for the test, with known NULLs and repeated keys.
CUSTOMER_ROWS = [
    (41, "Oona Peltier", None, "555 0134", "9 Quay Row"),
    (41, "Oona Peltier", "oona@mail.test", "555 0134", "9 Quay Row"),
    (42, "Teo Brandt", "teo@mail.test", None, "1 Mill End"),
    (43, "Iva Lund", "iva@mail.test", "555 0177", "3 Fen Way"),
    (None, None, "nobody@mail.test", "555 0100", None),
]
PRODUCT_ROWS = [
    (7, "Desk lamp", "Home", "Lighting", "19.90"),
    (8, "Stapler", None, "Office", None),
    (8, "Stapler", "Supplies", "Office", "4.25"),
    (9, None, "Supplies", None, "1.10"),
    (None, "Cable", "Tech", "Wiring", "3.00"),
]
ORDER_ROWS = [
    (9001, 41, 7, "14/2/2021", 3),
    (9002, 42, 8, None, 1),
    (9002, 42, 9, "2/11/2022", None),
    (9002, 43, 7, "2/11/2022", 6),
    (None, 41, None, "30/6/2023", 2),
]


@pytest.fixture()
def inputs(spark):
    customers = spark.createDataFrame(CUSTOMER_ROWS, "customer_id bigint, customer_name string, email string, phone string, address string")
    products = spark.createDataFrame(
        PRODUCT_ROWS, "product_id bigint, product_name string, category string, sub_category string, price_per_product string"
    )
    orders = spark.createDataFrame(ORDER_ROWS, "order_id bigint, customer_id bigint, product_id bigint, order_date string, quantity bigint")
    return [quality.AuditInput(CUSTOMERS, customers), quality.AuditInput(PRODUCTS, products), quality.AuditInput(ORDER_LINES, orders)]


def test_report_values(spark, inputs):
    rows = {r.source: r for r in quality.quality_report(spark, inputs).collect()}
    c = rows["customers"]
    assert c.file_exists and c.missing_columns == [] and c.total_rows == 5 and c.unique_ids == 3
    assert c.missing_values == {"customer_id": 1, "customer_name": 1, "email": 1, "phone": 1, "address": 1}
    assert c.null_columns == ["customer_id", "customer_name", "email", "phone", "address"]
    assert c.ids_with_missing_values == ["41", "42"] and c.duplicate_ids == ["41"]
    p = rows["products"]
    assert p.ids_with_missing_values == ["8", "9"] and p.duplicate_ids == ["8"] and p.unique_ids == 3
    o = rows["order_lines"]
    assert o.missing_values["customer_id"] == 0 and o.missing_values["order_id"] == 1
    assert o.null_columns == ["order_id", "product_id", "order_date", "quantity"]
    assert o.ids_with_missing_values == ["9002"] and o.duplicate_ids == ["9002"]


def test_missing_source_and_missing_column(spark, inputs):
    no_email = inputs[0].df.drop("email")
    report = quality.quality_report(
        spark, [quality.AuditInput(CUSTOMERS, no_email), quality.AuditInput(PRODUCTS, None)]
    )
    rows = {r.source: r for r in report.collect()}
    c = rows["customers"]
    assert c.file_exists and c.missing_columns == ["email"] and c.total_rows == 5 and c.unique_ids == 3
    assert c.null_columns == list(CUSTOMERS.required) and set(c.missing_values.values()) == {None}
    assert c.ids_with_missing_values == [] and c.duplicate_ids == ["41"]
    p = rows["products"]
    assert not p.file_exists and p.missing_columns == list(PRODUCTS.required) and p.total_rows == 0
    assert p.unique_ids == 0 and p.duplicate_ids == [] and p.ids_with_missing_values == []


def test_empty_text_is_not_null(spark):
    df = spark.createDataFrame([(1, "", "", "", "")], "customer_id bigint, customer_name string, email string, phone string, address string")
    row = quality.quality_report(spark, [quality.AuditInput(CUSTOMERS, df)]).collect()[0]
    assert row.null_columns == [] and set(row.missing_values.values()) == {0}


def test_warning_lists_null_columns(spark, inputs):
    report = quality.quality_report(spark, inputs)
    with pytest.warns(UserWarning, match="customers"):
        found = quality.warn_null_columns(report)
    assert ("products", ["product_id", "product_name", "category", "sub_category", "price_per_product"]) in found


def test_companions_agree_with_report(spark, inputs):
    dup = {(r.source, r.key_value): r.rows for r in quality.duplicate_keys(inputs).collect()}
    assert dup == {("customers", 41): 2, ("products", 8): 2, ("order_lines", 9002): 3}
    bad = {(r.source, r.key_value): r.bad_rows for r in quality.keys_with_nulls(inputs).collect()}
    assert bad == {("customers", 41): 1, ("customers", 42): 1, ("products", 8): 1, ("products", 9): 1, ("order_lines", 9002): 2}
    counts = {(r.source, r.column_name): (r.position, r.null_count) for r in quality.null_counts(inputs).collect()}
    assert counts[("order_lines", "quantity")] == (5, 1) and counts[("customers", "customer_id")] == (1, 1)
    approx = {r.source: r.approx_unique_ids for r in quality.approx_quality_report(inputs).collect()}
    assert approx == {"customers": 3.0, "products": 3.0, "order_lines": 2.0}


def test_keys_are_gathered_before_they_become_text(spark, inputs):
    plan = quality.quality_report(spark, inputs)._jdf.queryExecution().optimizedPlan().toString()
    gathered = [line for line in plan.splitlines() if "collect_list(" in line]
    assert gathered
    assert not any("collect_list(CASE WHEN" in line and "THEN cast(" in line for line in gathered)
