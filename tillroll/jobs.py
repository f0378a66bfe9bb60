"""Ready-to-run jobs, one per question the library answers.

Each job takes a Spark session and a folder holding the source tables as
``<folder>/<table>.parquet`` and returns a DataFrame. Jobs that build a
layer table also save it, under the shared work folder (see
:func:`tillroll.sources.store.work_root`), and return the saved table.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets, cleaning, diagnostics, enrich, forecast, insights, merge, people, pricing, quality, reports
from tillroll.operators.landing_audit import header_drift
from tillroll.plans import batch, landing
from tillroll.schema import SALES_SOURCES
from tillroll.settings import Settings
from tillroll.sources import order_files as orders_json
from tillroll.sources import price_lists, workbooks
from tillroll.sources.store import TableStore, work_root
from tillroll.sources.tables import read_in_stored_order, read_source
from tillroll.streaming import jobs as streams


def _folder(source_dir: str) -> str:
    return source_dir.rstrip("/")


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_source(spark, f"{_folder(source_dir)}/{table}.parquet")


def _store(spark: SparkSession, source_dir: str, job: str) -> TableStore:
    """Output folder of a job: the shared work folder, per source folder and job."""
    tag = hashlib.sha1(_folder(source_dir).encode()).hexdigest()[:12]
    return TableStore(spark, f"{work_root(spark)}/tillroll/{tag}/{job}")


def _settings(spark: SparkSession, source_dir: str, job: str) -> Settings:
    return Settings.for_folder(_folder(source_dir), warehouse=_store(spark, source_dir, job).root)


def _catalog_settings(spark: SparkSession, source_dir: str, job: str) -> Settings:
    """Settings that save every table in the catalog, under names of its own for each job and source folder."""
    settings = _settings(spark, source_dir, job)
    prefix = f"default.{job}_{hashlib.sha1(_folder(source_dir).encode()).hexdigest()[:12]}"
    return replace(settings, tables={name: f"{prefix}_{table}" for name, table in settings.tables.items()})


def _audit_inputs(spark: SparkSession, source_dir: str) -> list[quality.AuditInput]:
    return quality.load_audit_inputs(spark, dict(Settings.for_folder(_folder(source_dir)).sources))


# -- raw layer, computed from the sources ----------------------------------


def raw_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.raw_customers(_read(spark, source_dir, "customers"))


def raw_product_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.raw_products(_read(spark, source_dir, "products"))


def raw_order_line_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.raw_order_lines(_read(spark, source_dir, "order_lines"))


def _enriched_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.enriched_orders(
        raw_order_line_rows(spark, source_dir), raw_customer_rows(spark, source_dir), raw_product_rows(spark, source_dir)
    )


def _summary_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.profit_summary(_enriched_order_rows(spark, source_dir))


# -- the batch run and its steps -------------------------------------------


def sales_batch_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit, raw layer, enriched layer and reports; (table_name, row_count) per table."""
    return batch.sales_batch_run(spark, _settings(spark, source_dir, "sales_batch_run"))


def quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One quality report row per sales source, as stored."""
    report = _store(spark, source_dir, "audit").replace(quality.quality_report(spark, _audit_inputs(spark, source_dir)), "quality_audit")
    quality.warn_null_columns(report)
    return report


def raw_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the raw customer table."""
    return _store(spark, source_dir, "raw").replace(raw_customer_rows(spark, source_dir), "raw_customers")


def raw_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the raw product table."""
    return _store(spark, source_dir, "raw").replace(raw_product_rows(spark, source_dir), "raw_products")


def raw_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the raw order-line table."""
    return _store(spark, source_dir, "raw").replace(raw_order_line_rows(spark, source_dir), "raw_order_lines")


def enriched_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the enriched customer table; it reads the order lines twice, so their raw table is saved first."""
    df = enrich.enriched_customers(
        raw_customer_rows(spark, source_dir), raw_order_lines(spark, source_dir), raw_product_rows(spark, source_dir)
    )
    return _store(spark, source_dir, "enriched").replace(df, "enriched_customers")


def enriched_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the enriched product table."""
    df = enrich.enriched_products(raw_product_rows(spark, source_dir), raw_order_line_rows(spark, source_dir))
    return _store(spark, source_dir, "enriched").replace(df, "enriched_products")


def enriched_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the enriched order-line table."""
    return _store(spark, source_dir, "enriched").replace(_enriched_order_rows(spark, source_dir), "enriched_orders")


def profit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the profit summary."""
    return _store(spark, source_dir, "enriched").replace(_summary_rows(spark, source_dir), "profit_summary")


def _report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    saved = _store(spark, source_dir, "reports").replace(batch.REPORT_BUILDERS[name](_summary_rows(spark, source_dir)), name)
    return saved.orderBy(*reports.report_order(name))


def profit_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total profit per order year, sorted by year."""
    return _report(spark, source_dir, "profit_by_year")


def profit_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total profit per order year and category, sorted by both."""
    return _report(spark, source_dir, "profit_by_year_category")


def profit_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sub-categories and total profit per customer name, most profitable first."""
    return _report(spark, source_dir, "profit_by_customer")


def profit_by_customer_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total profit per customer name and year, sorted by name then year."""
    return _report(spark, source_dir, "profit_by_customer_year")


def top_customers_by_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most profitable customer names, ranked."""
    return reports.top_customers_by_profit(reports.profit_by_customer(_summary_rows(spark, source_dir)))


def enriched_orders_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five lines of the saved enriched order table for a quick look; the table is built if there is none yet."""
    store = _store(spark, source_dir, "enriched")
    saved = store.read("enriched_orders") if store.exists("enriched_orders") else enriched_orders(spark, source_dir)
    return reports.preview(saved)


def saved_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the raw and enriched layers as catalog tables and profile every column of them."""
    return batch.saved_table_profile(spark, _catalog_settings(spark, source_dir, "saved_table_profile"))


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grand totals of the summary and the four reports against the enriched lines."""
    lines = _enriched_order_rows(spark, source_dir)
    summary = enrich.profit_summary(lines)
    outputs = {"enriched_orders": lines, "profit_summary": summary}
    for name, build in batch.REPORT_BUILDERS.items():
        outputs[name] = build(summary)
    found = _store(spark, source_dir, "reports").replace(reports.report_reconciliation(outputs), "report_reconciliation")
    reports.require_matches(found)
    return found


# -- audit companions -------------------------------------------------------


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count per source and required column."""
    return quality.null_counts(_audit_inputs(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repeated key per source with its row count."""
    return quality.duplicate_keys(_audit_inputs(spark, source_dir))


def keys_with_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key per source with rows holding a NULL in a required column."""
    return quality.keys_with_nulls(_audit_inputs(spark, source_dir))


def duplicate_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, distinct and repeated rows per source before dedup."""
    return quality.duplicate_row_counts(_audit_inputs(spark, source_dir))


def approx_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-source row and NULL counts with an estimated distinct-key count."""
    return quality.approx_quality_report(_audit_inputs(spark, source_dir))


def raw_layer_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality report applied to the raw layer."""
    frames = {
        "customers": raw_customer_rows(spark, source_dir),
        "products": raw_product_rows(spark, source_dir),
        "order_lines": raw_order_line_rows(spark, source_dir),
    }
    inputs = [quality.AuditInput(rules, frames[rules.name]) for rules in SALES_SOURCES]
    return quality.quality_report(spark, inputs)


# -- diagnostics --------------------------------------------------------------


def unknown_name_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer rows named 'Unknown' after filling and cleaning."""
    return cleaning.unknown_name_customers(raw_customer_rows(spark, source_dir))


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines whose customer or product is unknown."""
    return diagnostics.orphan_order_lines(
        raw_order_line_rows(spark, source_dir), _read(spark, source_dir, "customers"), _read(spark, source_dir, "products")
    )


def dimension_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated dimension keys and the order lines they multiply."""
    conflicts = diagnostics.dimension_key_conflicts(
        raw_customer_rows(spark, source_dir), raw_product_rows(spark, source_dir), raw_order_line_rows(spark, source_dir)
    )
    conflicts = _store(spark, source_dir, "audit").replace(conflicts, "dimension_key_conflicts")
    diagnostics.warn_key_conflicts(conflicts)
    return conflicts


def customer_namesakes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned names shared by several customer ids."""
    return diagnostics.customer_namesakes(raw_customer_rows(spark, source_dir))


def unparsable_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-date texts that are not valid day-first dates."""
    return diagnostics.unparsable_order_dates(raw_order_line_rows(spark, source_dir))


def unparsable_list_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """List-price texts that give no money value."""
    return diagnostics.unparsable_list_prices(raw_product_rows(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dates, orders and gross sales per customer id, best customers first."""
    return insights.customer_lifetime_value(raw_order_line_rows(spark, source_dir))


def late_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of order lines loaded 30 or more days after their order date, per source file and month."""
    return insights.late_order_lines(_read(spark, source_dir, "order_lines"))


def category_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category texts that differ only by case or surrounding white space."""
    return insights.category_spelling_variants(raw_product_rows(spark, source_dir), raw_order_line_rows(spark, source_dir))


def unusual_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with a quantity of at least 20 times the product's median."""
    return insights.unusual_quantities(raw_order_line_rows(spark, source_dir))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers who order again, by month of first order and months since."""
    return insights.customer_retention(raw_order_line_rows(spark, source_dir))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected units of each product from October to December 2024, beside what was then sold."""
    return forecast.demand_forecast(raw_order_line_rows(spark, source_dir), date(2024, 10, 1))


def profit_by_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total profit per real customer, whose ids share contact data."""
    work_root(spark)  # gives a session on one machine a checkpoint folder
    return people.profit_by_person(raw_customer_rows(spark, source_dir), raw_order_line_rows(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products found in the same order, with their lift."""
    return baskets.products_bought_together(raw_order_line_rows(spark, source_dir))


# -- landing files ---------------------------------------------------------------


def _parsed_order_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The decoded order files, saved; what is rejected goes to the table order_json_rejects."""
    store = _store(spark, source_dir, "loads")
    parsed = store.replace(orders_json.parse_order_files(_read(spark, source_dir, "order_files")), "parsed_order_files")
    store.replace(orders_json.rejected(parsed), "order_json_rejects")
    return parsed


def order_json_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid typed records of every arrived JSON order file; the rest goes to the table order_json_rejects."""
    return orders_json.loaded(_parsed_order_files(spark, source_dir))


def strict_order_file_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of the order files without a malformed date; the others are listed in the table refused_order_files."""
    records = orders_json.loaded(_parsed_order_files(spark, source_dir))
    refused = _store(spark, source_dir, "loads").replace(orders_json.refused_files(records), "refused_order_files")
    return orders_json.strict_order_file_load(records, refused)


def order_json_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unreadable order files and ill-typed order records."""
    return orders_json.order_json_rejects(_read(spark, source_dir, "order_files"))


def order_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality report per arrived order file."""
    return orders_json.order_file_audit(_read(spark, source_dir, "order_files"))


def product_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows of every uploaded price list; malformed records go to the table product_csv_rejects."""
    store = _store(spark, source_dir, "loads")
    records = price_lists.all_csv_records(_read(spark, source_dir, "product_files"))
    rows = store.replace(price_lists.classified(records), "price_list_records")
    store.replace(price_lists.rejected_records(rows), "product_csv_rejects")
    return price_lists.product_rows(rows).drop("uploaded_at", "header")


def product_csv_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price-list records that cannot become product rows."""
    return price_lists.product_csv_rejects(_read(spark, source_dir, "product_files"))


def product_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality report per uploaded price list."""
    files = _read(spark, source_dir, "product_files")
    records = _store(spark, source_dir, "audit").replace(price_lists.all_csv_records(files), "all_price_list_records")
    return price_lists.price_list_audit(files, records)


def _decoded_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cells of all customer workbooks, saved; unreadable ones go to the table customer_workbook_rejects."""
    store = _store(spark, source_dir, "loads")
    grid = store.replace(workbooks.workbook_grid(_read(spark, source_dir, "customer_workbooks")), "decoded_workbooks")
    store.replace(workbooks.grid_rejects(grid), "customer_workbook_rejects")
    return grid


def customer_workbook_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every readable customer workbook, as text; the others go to the table customer_workbook_rejects."""
    return workbooks.grid_rows(_decoded_workbooks(spark, source_dir)).drop("uploaded_at", "norm_header")


def workbook_sheet_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every readable workbook with whatever columns its first sheet has."""
    return workbooks.workbook_sheet_load(_read(spark, source_dir, "customer_workbooks"))


def customer_workbook_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer workbooks that cannot be opened."""
    return workbooks.customer_workbook_rejects(_read(spark, source_dir, "customer_workbooks"))


def customer_workbook_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality report per uploaded customer workbook."""
    return workbooks.workbook_audit(_decoded_workbooks(spark, source_dir))


def landing_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header names seen per landing source, normalized, with file counts and whether known."""
    return header_drift(
        workbooks.workbook_headers(_read(spark, source_dir, "customer_workbooks")),
        price_lists.price_list_headers(_read(spark, source_dir, "product_files")),
        orders_json.order_file_headers(_read(spark, source_dir, "order_files")),
    )


def customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the customer table with its merge with every readable workbook."""
    merged = landing.merged_customers(spark, f"{_folder(source_dir)}/customers.parquet", _read(spark, source_dir, "customer_workbooks"))
    return _store(spark, source_dir, "landing").replace(merged, "customers_merged")


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer's record with its validity period."""
    stored = read_in_stored_order(spark, f"{_folder(source_dir)}/customers.parquet")
    return merge.customer_history(stored, workbooks.workbook_rows(_read(spark, source_dir, "customer_workbooks")))


def product_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the product catalog with its merge with every price list."""
    merged = landing.merged_products(spark, f"{_folder(source_dir)}/products.parquet", _read(spark, source_dir, "product_files"))
    return _store(spark, source_dir, "landing").replace(merged, "products_merged")


def order_lines_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the new valid order records once each; the whole order-line table after the append."""
    return landing.append_order_files(
        spark, _store(spark, source_dir, "append"), _read(spark, source_dir, "order_lines"), _read(spark, source_dir, "order_files")
    )


def product_revenue_as_priced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product at the list price of each order's day, beside revenue at the latest price."""
    return pricing.product_revenue_as_priced(
        cleaning.raw_order_lines(order_lines_append(spark, source_dir)),
        read_in_stored_order(spark, f"{_folder(source_dir)}/products.parquet"),
        price_lists.price_list_rows(_read(spark, source_dir, "product_files")),
    )


def reused_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids used for more than one order, landed order files included."""
    return insights.reused_order_ids(order_lines_append(spark, source_dir))


def profit_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each order month's profit grew as late order lines came in."""
    return insights.profit_as_known(order_lines_append(spark, source_dir))


def profit_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How landed files change the published profit per year and category, by cause."""
    order_lines_append(spark, source_dir)
    store = _store(spark, source_dir, "append")
    return landing.profit_restatement(
        store,
        _read(spark, source_dir, "order_lines"),
        landing.appended_lines(store),
        (_read(spark, source_dir, "customers"), _read(spark, source_dir, "products")),
        (customer_upsert(spark, source_dir), product_upsert(spark, source_dir)),
    )


def profit_summary_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved profit summary brought up to date with appended order files."""
    return landing.update_profit_summary(
        spark,
        _store(spark, source_dir, "append"),
        _read(spark, source_dir, "order_lines"),
        _read(spark, source_dir, "customers"),
        _read(spark, source_dir, "products"),
        _read(spark, source_dir, "order_files"),
    )


def landing_to_reports_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge landing files, then audit, both layers and the reports; (table_name, row_count) per table."""
    return landing.landing_to_reports_run(spark, _settings(spark, source_dir, "landing_to_reports_run"))


def landing_files_withdrawal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all landing files, then take back those that arrived from March to May 2025; the profit summary after that."""
    settings = _catalog_settings(spark, source_dir, "landing_files_withdrawal")
    landing.landing_to_reports_run(spark, settings)
    times = {"customer_workbooks": "uploaded_at", "product_files": "uploaded_at", "order_files": "arrived_at"}
    faulty = {
        name: _read(spark, source_dir, name).where((F.year(time) == 2025) & F.month(time).between(3, 5))
        for name, time in times.items()
    }
    return landing.landing_files_withdrawal(spark, settings, faulty)


# -- streams ------------------------------------------------------------------------



def order_files_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order records emitted by the order-file stream, each once."""
    return streams.order_files_stream(spark, f"{_folder(source_dir)}/order_files.parquet", _store(spark, source_dir, "streams"))


def order_stream_profit_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running profit per order year over the order-file stream."""
    return streams.order_stream_profit_by_year(
        spark, f"{_folder(source_dir)}/order_files.parquet", _store(spark, source_dir, "streams")
    )


def stream_enriched_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arriving order records enriched with customer and product attributes."""
    return streams.stream_enriched_orders(
        spark,
        f"{_folder(source_dir)}/order_files.parquet",
        _read(spark, source_dir, "customers"),
        _read(spark, source_dir, "products"),
        _store(spark, source_dir, "streams"),
    )


def workbook_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table kept current by the workbook stream."""
    return streams.workbook_stream_upsert(
        spark,
        f"{_folder(source_dir)}/customers.parquet",
        f"{_folder(source_dir)}/customer_workbooks.parquet",
        _store(spark, source_dir, "streams"),
    )


def price_list_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product catalog kept current by the price-list stream."""
    return streams.price_list_stream_upsert(
        spark,
        f"{_folder(source_dir)}/products.parquet",
        f"{_folder(source_dir)}/product_files.parquet",
        _store(spark, source_dir, "streams"),
    )
