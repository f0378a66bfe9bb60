"""Forecasts of demand from the order history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_first_date

#: After so many months a month counts half as much.
HALF_LIFE = 24


def demand_forecast(raw_order_lines: DataFrame, start: date, months: int = 3) -> DataFrame:
    """Expected units per product for each of the months from `start` (a first of month), beside what was sold.

    The forecast is a weighted geometric mean of one plus the product's monthly units, less one, so a single bulk
    order hardly raises it. It covers all months from the product's first sale up to the start; months without
    sales count as 0, and recent ones weigh more. All months ahead get the same forecast. Lines without a product,
    quantity or valid date don't count, and a negative monthly sum counts as 0. Products first sold after the start
    have no row.

    Lines are summed by product and month first, so a product with very many lines is a few rows from then on. The
    logarithms are added as decimals: the result doesn't depend on the order of rows.
    """
    first = F.lit(start)
    month = F.trunc(day_first_date(F.col("order_date")), "month")
    monthly = (
        raw_order_lines.where("product_id IS NOT NULL AND quantity IS NOT NULL")
        .groupBy("product_id", month.alias("month"))
        .agg(F.sum("quantity").alias("units"))
        .where("month IS NOT NULL")
        .withColumn("age", F.months_between(first, "month").cast("int"))
    )
    fade = 0.5 ** (1 / HALF_LIFE)
    learned = F.pow(F.lit(fade), F.col("age") - 1) * F.log1p(F.greatest("units", F.lit(0)))
    sold = [F.coalesce(F.sum(F.when(F.col("age") == -k, F.col("units"))), F.lit(0)) for k in range(months)]
    ahead = [F.struct(F.add_months(first, k).alias("month"), units.alias("actual_units")) for k, units in enumerate(sold)]
    products = monthly.groupBy("product_id").agg(
        F.max("age").alias("history"),
        F.sum(F.when(F.col("age") > 0, learned.cast("decimal(28,18)"))).cast("double").alias("learned"),
        F.array(*ahead).alias("ahead"),
    )
    weights = (1 - F.pow(F.lit(fade), "history")) / (1 - fade)
    forecast = F.expm1(F.col("learned") / weights).alias("forecast_units")
    return products.where("history > 0").select("product_id", forecast, F.inline("ahead")).select("product_id", "month", "forecast_units", "actual_units")
