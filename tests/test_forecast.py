"""Demand forecasts: hand-worked products, the forecast's independence of later sales, and its accuracy."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.functions.dates import day_first_date
from tillroll.operators.forecast import HALF_LIFE, demand_forecast

LINE_DDL = "order_id bigint, customer_id bigint, product_id bigint, order_date string, quantity bigint, price double"
START = date(2024, 10, 1)


def test_forecast_of_small_histories(spark):
    # Made-up sales: 1 sold in two of three months, 2 only returned, 3 first sold after the start, 4 without valid lines.
    rows = [
        (1, "3/7/2024", 4), (1, "31/07/2024", 3), (1, "30/9/2024", 2), (1, "1/10/2024", 5), (1, "31/12/2024", 6), (1, "1/1/2025", 50),
        (2, "1/9/2024", -3), (3, "1/10/2024", 9), (4, "2024-09-01", 9), (4, "1/9/2024", None), (None, "1/9/2024", 9),
    ]
    lines = spark.createDataFrame([(1, 1, product, day, quantity, 1.0) for product, day, quantity in rows], LINE_DDL)
    found = {(row.product_id, row.month): (row.forecast_units, row.actual_units) for row in demand_forecast(lines, START).collect()}
    weights = [0.5 ** (age / HALF_LIFE) for age in range(3)]
    expected = math.expm1((weights[0] * math.log(3) + weights[2] * math.log(8)) / sum(weights))
    months = [date(2024, 10, 1), date(2024, 11, 1), date(2024, 12, 1)]
    assert set(found) == {(product, month) for product in (1, 2) for month in months}
    assert [found[1, month][1] for month in months] == [5, 0, 6]
    assert all(abs(found[1, month][0] - expected) < 1e-9 for month in months)
    assert [found[2, month] for month in months] == [(0.0, 0)] * 3


def test_later_sales_change_no_forecast(spark):
    lines = jobs.raw_order_line_rows(spark, f"{data_dir()}/sf0.001")
    earlier = lines.where(day_first_date(F.col("order_date")) < F.lit(START)).repartition(5)
    before, after = ({(r.product_id, r.month): r.forecast_units for r in demand_forecast(table, START).collect()} for table in (earlier, lines))
    assert before and before == after


def test_forecast_beats_the_mean_of_the_last_year(spark):
    folder = f"{data_dir()}/sf0.1"
    day = day_first_date(F.col("order_date"))
    last_year = jobs.raw_order_line_rows(spark, folder).where((day >= "2023-10-01") & (day < F.lit(START)))
    mean = defaultdict(float, {r.product_id: r.units / 12 for r in last_year.groupBy("product_id").agg(F.sum("quantity").alias("units")).collect() if r.units})
    rows = jobs.demand_forecast(spark, folder).collect()

    def error(expected):
        return math.sqrt(sum((math.log1p(max(expected(r), 0)) - math.log1p(max(r.actual_units, 0))) ** 2 for r in rows) / len(rows))

    assert error(lambda r: r.forecast_units) < 0.9 * error(lambda r: mean[r.product_id])
