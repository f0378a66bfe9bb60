"""Merging landing data into the stored tables.

* Upserts: rows from uploaded files replace the stored rows of the same key,
  the latest upload winning. A column the winning file does not carry keeps
  the value of the key's first stored row. The merge is idempotent: merging
  the same files into its own output changes nothing.
* Append: new order records are added once, skipping any whose six business
  values are already present.

All of these are joins and aggregates keyed by id; the winner per id is a
``max_by`` aggregate (partial on the map side), so a hot id is no problem.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schema import CUSTOMER_COLUMNS, ORDER_LINE_COLUMNS, PRODUCT_COLUMNS

INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Ordering of upload candidates: the greatest tuple wins.
CUSTOMER_ORDER = ("uploaded_at", "file_name", "sheet_row")
PRODUCT_ORDER = ("uploaded_at", "file_name", "line_number")


def integer_key(text: Column) -> Column:
    """Key text as bigint when it is an integer after trimming, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


def winners(updates: DataFrame, key: str, columns: tuple[str, ...], order_cols: tuple[str, ...]) -> DataFrame:
    """The winning candidate per key: greatest ``order_cols`` tuple.

    ``updates`` holds a bigint ``key``, the value columns, ``header`` (names
    the file carries) and the ordering columns. Returns key, ``_rank`` (the
    winning ordering tuple) and ``_win`` (its values and header). ``max_by``
    is partially aggregated on the map side, so a hot key is cheap.
    """
    value_cols = [c for c in columns if c != key]
    rank = F.struct(*[F.col(c) for c in order_cols])
    return updates.groupBy(key).agg(
        F.max(rank).alias("_rank"),
        F.max_by(F.struct(*[F.col(c) for c in value_cols], F.col("header")), rank).alias("_win"),
    )


def fold_winners(previous: DataFrame | None, new: DataFrame, key: str) -> DataFrame:
    """Combine two winner tables; the result is the winner over both sets of candidates.

    Taking a maximum is associative and commutative, so folding uploads in
    any grouping or order gives the same winners as one pass over all of them.
    """
    both = new if previous is None else previous.unionByName(new)
    return both.groupBy(key).agg(F.max("_rank").alias("_rank"), F.max_by("_win", "_rank").alias("_win"))


def first_stored(base: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Per key, `_first`: the values of its first row by the stored position in ``_file`` and ``_row``."""
    values = F.struct(*[F.col(c) for c in columns if c != key])
    return base.groupBy(key).agg(F.min_by(values, F.struct("_file", "_row")).alias("_first"))


def _carried_or_first(column: str) -> Column:
    """The winner's value of a column that its file carries, else that of the first stored row."""
    carried = F.array_contains(F.col("_win.header"), F.lit(column))
    return F.when(carried, F.col(f"_win.{column}")).otherwise(F.col(f"_first.{column}")).alias(column)


def apply_winners(base: DataFrame, best: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Replace the stored rows of every winning key by one row built from its winner.

    ``base`` holds the stored rows with ``_file`` and ``_row`` giving their
    stored position. A column the winner's file does not carry keeps the
    value of the key's first stored row (NULL for a new key). Rows with a
    NULL key or a key no file mentions are kept unchanged, repeats included.
    """
    touched = best.select(key)
    first = first_stored(base.join(touched, key, "left_semi"), key, columns)
    rebuilt = best.join(first, key, "left").select(*[F.col(key) if c == key else _carried_or_first(c) for c in columns])
    kept = base.join(touched, key, "left_anti").select(*columns)
    return kept.unionByName(rebuilt)


def customer_candidates(workbook_rows: DataFrame) -> DataFrame:
    """Workbook rows as upsert candidates: integer ids only, ordered by upload, file and row."""
    return workbook_rows.select(
        integer_key(F.col("customer_id")).alias("customer_id"),
        *[F.col(c) for c in CUSTOMER_COLUMNS if c != "customer_id"],
        F.col("norm_header").alias("header"),
        "uploaded_at",
        "file_name",
        "sheet_row",
    ).where(F.col("customer_id").isNotNull())


def customer_winners(workbook_rows: DataFrame) -> DataFrame:
    """Winning workbook row per customer id."""
    return winners(customer_candidates(workbook_rows), "customer_id", CUSTOMER_COLUMNS, CUSTOMER_ORDER)


def product_winners(price_list_rows: DataFrame) -> DataFrame:
    """Winning price-list row per product id."""
    updates = price_list_rows.select(*PRODUCT_COLUMNS, "header", "uploaded_at", "file_name", "line_number").where(
        F.col("product_id").isNotNull()
    )
    return winners(updates, "product_id", PRODUCT_COLUMNS, PRODUCT_ORDER)


def customer_upsert(stored: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Merge workbook rows into the customer table, latest upload winning per id.

    ``stored`` is the customer table with stored-position columns ``_file``
    and ``_row``; ``workbook_rows`` are decoded rows with file_name,
    uploaded_at, sheet_row and norm_header. Rows whose id text is not an
    integer are ignored; ties break on file name, then sheet row.
    """
    return apply_winners(stored, customer_winners(workbook_rows), "customer_id", CUSTOMER_COLUMNS)


def product_upsert(stored: DataFrame, price_list_rows: DataFrame) -> DataFrame:
    """Merge price-list rows into the product catalog, latest upload winning per id.

    ``price_list_rows`` are loaded CSV rows with file_name, uploaded_at,
    line_number and header; the price stays text.
    """
    return apply_winners(stored, product_winners(price_list_rows), "product_id", PRODUCT_COLUMNS)


def customer_history(stored: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Every version of each customer's record, with the time in which it held.

    The first version is the id's first stored row, or else the row of the first workbook that names it. Each
    workbook's row for an id, merged as :func:`customer_upsert` does it, starts a further version if it changes
    any column. `valid_from` is that workbook's upload time (NULL for a stored row), `valid_to` the start of the
    next version. Rows without an id have no history.

    An id's rows are compared in one task, one for each workbook that names it.
    """
    values = tuple(c for c in CUSTOMER_COLUMNS if c != "customer_id")
    first = first_stored(stored.where("customer_id IS NOT NULL"), "customer_id", CUSTOMER_COLUMNS)
    per_file = (
        customer_candidates(workbook_rows)
        .groupBy("customer_id", "uploaded_at", "file_name")
        .agg(F.max_by(F.struct(*values, "header"), "sheet_row").alias("_win"))
    )
    uploads = per_file.join(first, "customer_id", "left").select(
        "customer_id", "uploaded_at", "file_name", F.struct(*[_carried_or_first(c) for c in values]).alias("record")
    )
    no_file = [F.lit(None).cast("timestamp_ntz").alias("uploaded_at"), F.lit(None).cast("string").alias("file_name")]
    states = uploads.unionByName(first.select("customer_id", *no_file, F.col("_first").alias("record")))
    in_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("uploaded_at"), F.asc_nulls_first("file_name"))
    changed = F.lag("record").over(in_time).isNull() | ~F.lag("record").over(in_time).eqNullSafe(F.col("record"))
    return (
        states.withColumn("changed", changed)
        .where("changed")
        .select(
            "customer_id",
            F.row_number().over(in_time).alias("version"),
            F.col("uploaded_at").alias("valid_from"),
            F.lead("uploaded_at").over(in_time).alias("valid_to"),
            "record.*",
        )
    )


def new_order_lines(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Records to append: first occurrence of each new six-value tuple.

    ``records`` carry file_name, arrived_at and record_index. A tuple already
    in ``existing`` (NULL equal to NULL) is skipped; among the records the
    earliest by (arrived_at, file_name, record_index) is kept and stamped
    with source_file and loaded_at.

    The check against ``existing`` first narrows the stored lines to the
    order ids the new records mention (a semi-join on a small key set, which
    adaptive execution broadcasts), so an append does not shuffle the whole
    order-line table.
    """
    first = records.groupBy(*ORDER_LINE_COLUMNS).agg(
        F.min_by(F.struct("file_name", "arrived_at"), F.struct("arrived_at", "file_name", "record_index")).alias("_first")
    )
    ids = first.select("order_id").distinct()
    candidates = existing.select(*ORDER_LINE_COLUMNS).join(
        ids, existing["order_id"].eqNullSafe(ids["order_id"]), "left_semi"
    )
    condition = reduce(lambda a, b: a & b, [first[c].eqNullSafe(candidates[c]) for c in ORDER_LINE_COLUMNS])
    fresh = first.join(candidates, condition, "left_anti")
    return fresh.select(
        *ORDER_LINE_COLUMNS,
        F.col("_first.file_name").alias("source_file"),
        F.col("_first.arrived_at").cast("timestamp_ntz").alias("loaded_at"),
    )
