"""Scalar rules: name cleaning, list prices, order prices and day-first dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import clean_name, day_first_date, list_price, normalize_header, order_price


def _one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.orderBy("i").select(expr(F.col("v")).alias("out")).collect()]


def test_clean_name(spark):
    values = ["Ada42 King", "  Ada _ King! ", "O'Neil-Ray", "José", "123", None, "a\tb\x0bc\x0cd\re\nf", "Zoë​ Jr.", "  "]
    expected = ["Ada King", "Ada King", "ONeilRay", "Jos", "", None, "a b c d e f", "Zo Jr", ""]
    assert _one_column(spark, values, "string", clean_name) == expected


def test_clean_name_is_idempotent(spark):
    values = ["  Mirbentis _ Wenrojer!! ", "Belur Rivador\xa0​Jr.", "x  y", "Ab1 2Cd"]
    once = _one_column(spark, values, "string", clean_name)
    assert _one_column(spark, once, "string", clean_name) == once


def test_list_price(spark):
    values = ["1.005", " 7.5 ", "1e2", "$5", "1e17", "tbd", "", "14.585", "8.3e+01", None, "\t3\n", "2.675"]
    expected = [Decimal("1.01"), Decimal("7.50"), Decimal("100.00"), None, None, None, None, Decimal("14.59"),
                Decimal("83.00"), None, Decimal("3.00"), Decimal("2.68")]
    assert _one_column(spark, values, "string", list_price) == expected


def test_order_price_rounds_shortest_decimal_half_up(spark):
    values = [1.005, 2.675, 0.285, 24.6002, -1.005, 1e20, None]
    expected = [Decimal("1.01"), Decimal("2.68"), Decimal("0.29"), Decimal("24.60"), Decimal("-1.01"), None, None]
    assert _one_column(spark, values, "double", order_price) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("3/4/2016", dt.date(2016, 4, 3)),
        ("03/04/2016", dt.date(2016, 4, 3)),
        ("29/2/2024", dt.date(2024, 2, 29)),
        ("31/2/2016", None),
        ("29/2/2023", None),
        ("2025-08-01", None),
        ("3/4/16", None),
        (" 3/4/2016", None),
        ("003/4/2016", None),
        ("", None),
        (None, None),
    ],
)
def test_day_first_date(spark, text, expected):
    assert _one_column(spark, [text], "string", day_first_date) == [expected]


def test_normalize_header(spark):
    values = ["Customer ID", "Sub-Category", "Order_Date", "Order Date", "Price per product"]
    expected = ["customer_id", "sub_category", "order_date", "order_date", "price_per_product"]
    assert _one_column(spark, values, "string", normalize_header) == expected


def test_strict_dates_fail_on_malformed_text(spark):
    def strict(c):
        return day_first_date(c, strict=True)

    assert _one_column(spark, ["3/4/2016", None], "string", strict) == [dt.date(2016, 4, 3), None]
    for bad in ("31/2/2016", "2016-04-03", ""):
        with pytest.raises(Exception, match="Not a d/M/yyyy date"):
            _one_column(spark, [bad], "string", strict)
