"""The profit reports, each a re-aggregation of the profit summary.

The summary is small compared with the order lines (one row per year,
category, sub-category and name), so each report is one cheap aggregate plus
a sort of its own output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,2)"

# Sort keys of each report as (column, descending), so a saved report can be
# read back in order. Ascending keys put NULL first, descending keys last.
REPORT_SORT_KEYS = {
    "profit_by_year": [("year", False)],
    "profit_by_year_category": [("year", False), ("category", False)],
    "profit_by_customer": [("total_profit", True), ("customer_name", False)],
    "profit_by_customer_year": [("customer_name", False), ("year", False)],
}


def report_order(name: str) -> list:
    """Sort columns of report ``name``."""
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in REPORT_SORT_KEYS[name]]


def profit_by_year(summary: DataFrame) -> DataFrame:
    """Total profit per order year, NULL year first, not rounded further."""
    return (
        summary.groupBy("year")
        .agg(F.sum("total_profit").cast(SUM_TYPE).alias("total_profit"))
        .orderBy(F.col("year").asc_nulls_first())
    )


def profit_by_year_category(summary: DataFrame) -> DataFrame:
    """Total profit per order year and category, sorted by both, NULL first."""
    return (
        summary.groupBy("year", "category")
        .agg(F.sum("total_profit").cast(SUM_TYPE).alias("total_profit"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("category").asc_nulls_first())
    )


def _by_customer_order():
    return [F.col("total_profit").desc_nulls_last(), F.col("customer_name").asc_nulls_first()]


def profit_by_customer(summary: DataFrame) -> DataFrame:
    """Per customer name: distinct sub-categories bought and rounded total profit.

    Sorted by profit, highest first and NULL last, ties by name. The default
    sub-category label counts as one sub-category. Labels are gathered as one
    short set per name, so a name's rows are joined up before they are moved.
    """
    return (
        summary.groupBy("customer_name")
        .agg(
            F.size(F.collect_set("sub_category")).cast("bigint").alias("total_sub_categories"),
            F.round(F.sum("total_profit"), 2).cast(SUM_TYPE).alias("total_profit"),
        )
        .orderBy(*_by_customer_order())
    )


def profit_by_customer_year(summary: DataFrame) -> DataFrame:
    """Rounded total profit per customer name and year, sorted by name then year."""
    return (
        summary.groupBy("customer_name", "year")
        .agg(F.round(F.sum("total_profit"), 2).cast(SUM_TYPE).alias("total_profit"))
        .orderBy(F.col("customer_name").asc_nulls_first(), F.col("year").asc_nulls_first())
    )


def top_customers_by_profit(by_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable customer names, ranked 1 to ``k``.

    ``orderBy(...).limit(k)`` plans as a top-k (each partition keeps its best
    ``k``), so no full sort of the customer list happens; the rank is then
    numbered over those ``k`` rows only.
    """
    top = by_customer.orderBy(*_by_customer_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*_by_customer_order()))
    return top.select(
        rank.cast("int").alias("rank"), "customer_name", "total_sub_categories", "total_profit"
    ).orderBy("rank")


def preview(df: DataFrame, n: int = 5, order_by: list | None = None) -> DataFrame:
    """``n`` rows for a quick look.

    Without ``order_by`` any ``n`` rows are returned and only as many
    partitions as needed are read. With it, the first ``n`` in that order
    are returned through a top-k (each partition keeps its best ``n``), not a
    full sort.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def report_reconciliation(outputs: dict[str, DataFrame], base: str = "enriched_orders") -> DataFrame:
    """Grand total of each output's money column, and whether it equals the base's.

    ``outputs`` maps an output name to its rows; the base output's column is
    ``profit`` and every other output's is ``total_profit``. With two-place
    decimal money the totals are exact, so any mismatch is a real defect.
    """
    totals = []
    for name, df in outputs.items():
        column = "profit" if name == base else "total_profit"
        totals.append(df.agg(F.sum(column).cast(SUM_TYPE).alias("grand_total")).select(F.lit(name).alias("report"), "grand_total"))
    stacked = reduce(DataFrame.unionByName, totals)
    # One row per output, so a single-partition window over them is free.
    base_total = F.max(F.when(F.col("report") == base, F.col("grand_total"))).over(Window.partitionBy(F.lit(0)))
    return stacked.select("report", "grand_total", F.col("grand_total").eqNullSafe(base_total).alias("matches"))


def require_matches(reconciliation: DataFrame) -> None:
    """Raise when a grand total of :func:`report_reconciliation` differs from that of the lines."""
    wrong = [row.report for row in reconciliation.where("NOT matches").collect()]
    if wrong:
        raise ValueError(f"Totals differ from those of the enriched order lines: {', '.join(wrong)}")
