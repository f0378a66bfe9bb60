"""Audits that span the three kinds of landing file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_header
from tillroll.schema import CUSTOMER_COLUMNS, ORDER_LINE_COLUMNS, PRODUCT_COLUMNS

KNOWN_COLUMNS = {
    "customer_workbooks": CUSTOMER_COLUMNS,
    "product_files": PRODUCT_COLUMNS,
    "order_files": ORDER_LINE_COLUMNS,
}


def header_drift(workbook_headers: DataFrame, price_list_headers: DataFrame, order_file_headers: DataFrame) -> DataFrame:
    """Header names seen per source, exactly as written, with the number of files showing each.

    Each input has one row per (file_name, header). Columns: source, header,
    normalized, files and known (the normalized name is a column of the
    source's target table).
    """
    parts = []
    for source, headers in (
        ("customer_workbooks", workbook_headers),
        ("product_files", price_list_headers),
        ("order_files", order_file_headers),
    ):
        known = F.array(*[F.lit(c) for c in KNOWN_COLUMNS[source]])
        parts.append(
            headers.groupBy("header")
            .agg(F.count_distinct("file_name").alias("files"))
            .select(
                F.lit(source).alias("source"),
                "header",
                normalize_header(F.col("header")).alias("normalized"),
                F.col("files").cast("bigint"),
                F.array_contains(known, normalize_header(F.col("header"))).alias("known"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
