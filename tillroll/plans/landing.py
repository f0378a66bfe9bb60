"""Loading landing files into the stored tables, and the run from landing files to reports.

Customer workbooks and price lists are merged into the customer and product
tables (latest upload wins per id). Order files are appended to the
order-line table incrementally: a ledger of loaded files makes a second run
add nothing, and a run stopped anywhere can simply be started again.

Append bookkeeping lives in versioned tables (see
:meth:`tillroll.sources.store.TableStore.commit_version`): each append writes
its new lines as one new version, then records its files in the ledger as one
new version. A stop between the two is harmless: the next run finds the files
unrecorded, parses them again, and every record is then skipped as already
present.

A loaded file that turns out to be faulty can be withdrawn. Nothing saved is
edited for that: the file is listed as withdrawn, and whatever came from a
listed file is left out when the saved progress is read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import cleaning, enrich, merge, quality
from tillroll.plans import batch
from tillroll.schema import ORDER_LINE_COLUMNS, ORDER_LINE_TYPES, SALES_SOURCES, conform
from tillroll.settings import BATCH_TABLES, LANDING_SOURCE_NAMES, LANDING_TABLES, Settings
from tillroll.sources import order_files as orders_json
from tillroll.sources import price_lists, workbooks
from tillroll.sources.store import TableStore
from tillroll.sources.tables import read_in_stored_order, read_source, rows_state

LINE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("arrived_at", T.TimestampNTZType())])
WITHDRAWN_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("file_name", T.StringType())])
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("record_index", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("record", T.StringType()),
    ]
)

APPENDED = "order_lines_appended"
BROUGHT_AGAIN = "withdrawn_lines_in_other_files"
KEPT_LINES = "withdrawn_lines_kept"
LEDGER = "loaded_order_files"
ORDER_REJECTS = "order_json_rejects"
PARSED = "parsed_order_files"
PROFIT_TOTALS = "profit_totals"
WITHDRAWN = "withdrawn_files"


def merged_customers(spark: SparkSession, customers_location: str, workbook_files: DataFrame) -> DataFrame:
    """The customer table with every readable workbook merged in."""
    return merge.customer_upsert(read_in_stored_order(spark, customers_location), workbooks.workbook_rows(workbook_files))


def merged_products(spark: SparkSession, products_location: str, price_list_files: DataFrame) -> DataFrame:
    """The product catalog with every price list merged in."""
    return merge.product_upsert(read_in_stored_order(spark, products_location), price_lists.price_list_rows(price_list_files))


def _withdrawn(store: TableStore, source: str, column: str) -> DataFrame:
    """The names of a landing source's withdrawn files, as `column`."""
    return store.read_all_versions(WITHDRAWN, WITHDRAWN_SCHEMA).where(F.col("source") == source).select(F.col("file_name").alias(column))


def not_withdrawn(store: TableStore, rows: DataFrame, source: str, column: str = "file_name") -> DataFrame:
    """The rows whose file, named in `column`, has not been withdrawn from that landing source."""
    if store.latest_version(WITHDRAWN) is None:
        return rows  # spares a join that would shuffle all rows
    return rows.join(_withdrawn(store, source, column), column, "left_anti").select(*rows.columns)


def decoded_once(store: TableStore, files: DataFrame, decode: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """What `decode` makes of all files so far; only files not seen under `name` are decoded.

    The files of a version are recorded after its rows. Rows without such a record come from a run that
    stopped in between; the next run writes over them.
    """
    record = f"{name}_files"
    seen = store.read_all_versions(record, "seen string")
    new_files = files.join(seen, F.col("file_name").eqNullSafe(F.col("seen")), "left_anti")
    if not new_files.isEmpty():
        store.commit_version(decode(new_files), name, version=len(store.versions(record)))
        store.commit_version(new_files.select(F.col("file_name").alias("seen")), record)
    return store.read_all_versions(name, decode(files).schema)


def _base_lines(order_lines: DataFrame) -> DataFrame:
    return conform(order_lines, ORDER_LINE_TYPES)


def order_line_table(store: TableStore, order_lines: DataFrame) -> DataFrame:
    """The whole order-line table: stored lines plus every appended version."""
    return _base_lines(order_lines).unionByName(appended_lines(store))


def appended_lines(store: TableStore) -> DataFrame:
    """The order lines that landed files have added so far, without those of withdrawn files."""
    return not_withdrawn(store, store.read_all_versions(APPENDED, LINE_SCHEMA), "order_files", "source_file")


def append_order_files(spark: SparkSession, store: TableStore, order_lines: DataFrame, order_files: DataFrame) -> DataFrame:
    """Append the valid records of not-yet-loaded order files; return the whole table.

    Records are taken in order of arrival, file name and position; a record
    whose six business values match a stored line or an earlier record is
    skipped. Appended lines carry source_file and loaded_at from their file.
    Rejects of the new files are written beside them.
    """
    ledger = store.read_all_versions(LEDGER, LEDGER_SCHEMA)
    new_files = not_withdrawn(store, order_files.join(ledger.select("file_name"), "file_name", "left_anti"), "order_files")
    if not new_files.isEmpty():
        parsed = store.commit_version(orders_json.parse_order_files(new_files), PARSED)
        records = orders_json.order_elements(parsed).where("valid").select("file_name", "arrived_at", "record_index", *ORDER_LINE_COLUMNS)
        existing = order_line_table(store, order_lines)
        store.commit_version(merge.new_order_lines(existing, records), APPENDED)
        store.commit_version(orders_json.rejected(parsed), ORDER_REJECTS)
        store.commit_version(new_files.select("file_name", F.col("arrived_at").cast("timestamp_ntz")), LEDGER)
    return order_line_table(store, order_lines)


def order_rejects(store: TableStore) -> DataFrame:
    """All order-file rejects written so far, each once even if a file was parsed twice."""
    rejects = not_withdrawn(store, store.read_all_versions(ORDER_REJECTS, REJECT_SCHEMA), "order_files")
    return rejects.dropDuplicates(["file_name", "record_index", "reason"])


def withdraw_files(store: TableStore, order_lines: DataFrame, faulty: Mapping[str, DataFrame]) -> None:
    """List files as withdrawn, by landing source, and keep the order lines that other files bring too.

    ``faulty`` maps a landing source to a table with the `file_name` of each faulty file; they need not have been
    loaded yet. An order line is saved under the first file that brings it. If that file is withdrawn, the line is
    taken again from the saved records of the remaining files. Withdrawing a file twice changes nothing, and a
    withdrawal that stopped partway is completed by running it again.
    """
    named = [files.select(F.lit(source).alias("source"), "file_name") for source, files in faulty.items()]
    listed = store.read_all_versions(WITHDRAWN, WITHDRAWN_SCHEMA)
    new = reduce(DataFrame.union, named).distinct().join(listed, ["source", "file_name"], "left_anti")
    if not new.isEmpty():
        store.commit_version(new, WITHDRAWN)

    if store.latest_version(PARSED) is None:
        return
    appended = store.read_all_versions(APPENDED, LINE_SCHEMA)
    lost = appended.join(_withdrawn(store, "order_files", "source_file"), "source_file", "left_semi").select(*ORDER_LINE_COLUMNS)
    parsed = not_withdrawn(store, store.read_all_versions(PARSED, orders_json.PARSED_SCHEMA), "order_files")
    records = orders_json.order_elements(parsed).where("valid").select("file_name", "arrived_at", "record_index", *ORDER_LINE_COLUMNS)
    same = reduce(lambda a, b: a & b, [records[c].eqNullSafe(lost[c]) for c in ORDER_LINE_COLUMNS])
    # Few lines come from several files. They are saved, so that the large table is read only if there are any, and once.
    brought_again = store.replace(records.join(lost, same, "left_semi"), BROUGHT_AGAIN)
    if brought_again.isEmpty():
        return
    found = store.replace(merge.new_order_lines(order_line_table(store, order_lines), brought_again), KEPT_LINES)
    if not found.isEmpty():
        store.commit_version(found, APPENDED)


def update_profit_summary(
    spark: SparkSession,
    store: TableStore,
    order_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    order_files: DataFrame,
    summary_name: str = "profit_summary_incremental",
) -> DataFrame:
    """Append new order files, then bring the saved profit summary up to date.

    Order lines are summed once, per year, customer id and product id. Version
    ``v`` of the totals covers the first ``v`` appended versions; the first one
    saved covers the stored lines too. A run resumes where the last one
    stopped, and no line counts twice. The totals belong to one state of the
    stored lines: when these change or files are withdrawn, new totals are
    built from all lines.
    Names and categories are joined to the totals on each run, so changes of
    customers and products show in the summary.
    """
    lines = append_order_files(spark, store, order_lines, order_files)
    name = f"{PROFIT_TOTALS}_{rows_state(order_lines.select(*ORDER_LINE_COLUMNS))}_{len(store.versions(WITHDRAWN))}"
    appended = store.versions(APPENDED)
    if store.latest_version(name) is None:
        store.commit_version(enrich.profit_totals(cleaning.raw_order_lines(lines)), name, version=len(appended))
    for version in appended[store.latest_version(name):]:
        added = spark.read.schema(LINE_SCHEMA).parquet(store.version_path(APPENDED, version))
        store.commit_version(enrich.profit_totals(added), name)
    totals = store.read_all_versions(name, enrich.profit_totals(order_lines).schema)
    summary = enrich.summary_of_totals(totals, cleaning.raw_customers(customers), cleaning.raw_products(products))
    return store.replace(summary, summary_name)


def _progress(store: TableStore) -> TableStore:
    """Where the landing run keeps what it has read from files."""
    return TableStore(store.spark, f"{store.root}/progress")


def landing_to_reports_run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Merge landing files into the stored tables, then audit, build both layers and the reports.

    Returns (table_name, row_count) for every table written. Running again
    with no new files gives the same tables and decodes no file again: what
    was read from each file is kept in the folder ``progress`` beside the tables.
    Files withdrawn by :func:`landing_files_withdrawal` have no part in any table.
    """
    store = batch.store_for(spark, settings)
    progress = _progress(store)
    tables = dict(settings.tables)
    books, lists, order_files = (read_source(spark, settings.landing[name]) for name in LANDING_SOURCE_NAMES)

    grid = not_withdrawn(progress, decoded_once(progress, books, workbooks.workbook_grid, "workbook_grid"), "customer_workbooks")
    stored = read_in_stored_order(spark, settings.sources["customers"])
    customers = store.replace(merge.customer_upsert(stored, workbooks.grid_rows(grid)), tables["customers_merged"])
    store.replace(workbooks.grid_rejects(grid), tables["customer_workbook_rejects"])

    def classified(files: DataFrame) -> DataFrame:
        return price_lists.classified(price_lists.all_csv_records(files))

    rows = not_withdrawn(progress, decoded_once(progress, lists, classified, "price_list_records"), "product_files")
    stored = read_in_stored_order(spark, settings.sources["products"])
    products = store.replace(merge.product_upsert(stored, price_lists.product_rows(rows)), tables["products_merged"])
    store.replace(price_lists.rejected_records(rows), tables["product_csv_rejects"])

    lines = append_order_files(spark, progress, read_source(spark, settings.sources["order_lines"]), order_files)
    lines = store.replace(lines, tables["order_lines_loaded"])
    store.replace(order_rejects(progress), tables["order_json_rejects"])
    loaded = not_withdrawn(progress, progress.read_all_versions(LEDGER, LEDGER_SCHEMA), "order_files")
    store.replace(loaded, tables["loaded_order_files"])

    frames = {"customers": customers, "products": products, "order_lines": lines}
    report = quality.quality_report(spark, [quality.AuditInput(rules, frames[rules.name]) for rules in SALES_SOURCES])
    quality.warn_null_columns(report)
    batch.run_layers(spark, store, tables, customers, products, lines)
    return batch.row_counts(spark, store, tables, BATCH_TABLES + LANDING_TABLES)


def landing_files_withdrawal(spark: SparkSession, settings: Settings, faulty: Mapping[str, DataFrame]) -> DataFrame:
    """Take loaded files back and bring every table and report up to date; returns the profit summary.

    ``faulty`` is as in :func:`withdraw_files`. Afterwards all tables of :func:`landing_to_reports_run` hold what they
    would hold had these files never arrived: customers and products have the values of the latest remaining file,
    or else the stored ones, and lines that a remaining file also brings stay. Later runs pass over the files.
    """
    store = batch.store_for(spark, settings)
    withdraw_files(_progress(store), read_source(spark, settings.sources["order_lines"]), faulty)
    landing_to_reports_run(spark, settings)
    return store.read(settings.tables["profit_summary"])


def profit_restatement(
    store: TableStore,
    order_lines: DataFrame,
    new_lines: DataFrame,
    stored: tuple[DataFrame, DataFrame],
    merged: tuple[DataFrame, DataFrame],
) -> DataFrame:
    """How landed files change the published profit per year and category, and why.

    ``new_lines`` are the order lines that landed files add to ``order_lines``;
    ``stored`` and ``merged`` hold customers and products before and after
    their files. The published profit is that of the stored tables. The new
    lines come first, the changed customers and products second, so the two
    changes always add up to the whole.

    The lines are summed once, per year, customer and product, with the stored
    ones apart. These totals are joined once to the stored and once to the
    merged tables. The results are grouped rather than joined: a missing year or
    category matches itself.
    """
    lines = order_lines.select(*ORDER_LINE_COLUMNS, F.lit(True).alias("published"))
    lines = lines.unionByName(new_lines.select(*ORDER_LINE_COLUMNS, F.lit(False).alias("published")))
    once = cleaning.first_of_equal_lines(lines, F.desc("published"))
    totals = store.replace(enrich.profit_totals(once, "published"), "restated_totals")

    def report(dimensions: tuple[DataFrame, DataFrame], **profits: Column) -> DataFrame:
        customers, products = dimensions
        named = enrich.attributed_totals(totals, cleaning.raw_customers(customers), cleaning.raw_products(products))
        return named.groupBy("year", "category").agg(*(F.sum(profit).alias(name) for name, profit in profits.items()))

    before = report(stored, published=F.when(F.col("published"), F.col("profit")), with_lines=F.col("profit"))
    states = before.unionByName(report(merged, current=F.col("profit")), allowMissingColumns=True)
    profit = {name: F.sum(name) for name in ("published", "with_lines", "current")}
    known = {name: F.coalesce(column, F.lit(0)) for name, column in profit.items()}
    return states.groupBy("year", "category").agg(
        profit["published"].cast(enrich.SUM_TYPE).alias("published_profit"),
        (known["with_lines"] - known["published"]).cast(enrich.SUM_TYPE).alias("from_new_lines"),
        (known["current"] - known["with_lines"]).cast(enrich.SUM_TYPE).alias("from_master_data"),
        profit["current"].cast(enrich.SUM_TYPE).alias("current_profit"),
    )
