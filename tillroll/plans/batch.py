"""The batch run: audit, raw layer, enriched layer and profit reports.

Each layer is written once and the next layer reads the *saved* table, so no
step recomputes the sources, and column pruning applies when reading the
previous layer. Each run saves new versions, so results of an earlier run stay
readable; a run stopped partway is recovered by running it again from the start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.operators import cleaning, diagnostics, enrich, quality, reports
from tillroll.schema import SALES_SOURCES
from tillroll.settings import BATCH_TABLES, ENRICHED_TABLES, RAW_TABLES, REPORT_TABLES, Settings
from tillroll.sources.store import TableStore, work_root
from tillroll.sources.tables import read_source

RUN_RESULT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])

REPORT_BUILDERS = {
    "profit_by_year": reports.profit_by_year,
    "profit_by_year_category": reports.profit_by_year_category,
    "profit_by_customer": reports.profit_by_customer,
    "profit_by_customer_year": reports.profit_by_customer_year,
}


def store_for(spark: SparkSession, settings: Settings) -> TableStore:
    return TableStore(spark, work_root(spark, settings.warehouse))


def audit_sources(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Quality report of the sources as stored; warns about NULL columns, gates nothing."""
    report = quality.quality_report(spark, quality.load_audit_inputs(spark, locations))
    quality.warn_null_columns(report)
    return report


def write_raw_layer(store: TableStore, tables: dict, customers: DataFrame, products: DataFrame, order_lines: DataFrame) -> dict[str, DataFrame]:
    """Write the three raw tables and return them as saved."""
    return {
        "raw_customers": store.replace(cleaning.raw_customers(customers), tables["raw_customers"]),
        "raw_products": store.replace(cleaning.raw_products(products), tables["raw_products"]),
        "raw_order_lines": store.replace(cleaning.raw_order_lines(order_lines), tables["raw_order_lines"]),
    }


def write_enriched_layer(store: TableStore, tables: dict, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the four enriched tables from the saved raw layer; returns them as saved."""
    customers, products, lines = raw["raw_customers"], raw["raw_products"], raw["raw_order_lines"]
    out = {
        "enriched_customers": store.replace(enrich.enriched_customers(customers, lines, products), tables["enriched_customers"]),
        "enriched_products": store.replace(enrich.enriched_products(products, lines), tables["enriched_products"]),
        "enriched_orders": store.replace(enrich.enriched_orders(lines, customers, products), tables["enriched_orders"]),
    }
    # Kept together by name, the summary's rows shrink to few before reports by customer move them. Ranges also go by
    # category, so that a name with very many lines is spread over several tasks.
    by_name = out["enriched_orders"].repartitionByRange("customer_name", "category", "sub_category")
    out["profit_summary"] = store.replace(enrich.profit_summary(by_name), tables["profit_summary"])
    return out


def write_reports(store: TableStore, tables: dict, summary: DataFrame) -> dict[str, DataFrame]:
    """Write the four profit reports from the saved summary; returns them sorted."""
    out = {}
    for name in REPORT_TABLES:
        saved = store.replace(REPORT_BUILDERS[name](summary), tables[name])
        out[name] = saved.orderBy(*reports.report_order(name))
    return out


def row_counts(spark: SparkSession, store: TableStore, tables: dict, names: tuple[str, ...]) -> DataFrame:
    """(table_name, row_count) of each written table, counted from the saved files."""
    rows = [(tables[n], store.read(tables[n]).count()) for n in names]
    return spark.createDataFrame(rows, RUN_RESULT_SCHEMA)


def run_layers(spark: SparkSession, store: TableStore, tables: dict, customers: DataFrame, products: DataFrame, order_lines: DataFrame) -> None:
    """Raw layer, key-conflict warning, enriched layer and reports, each reading the last one saved."""
    raw = write_raw_layer(store, tables, customers, products, order_lines)
    diagnostics.warn_key_conflicts(
        diagnostics.dimension_key_conflicts(raw["raw_customers"], raw["raw_products"], raw["raw_order_lines"])
    )
    enriched = write_enriched_layer(store, tables, raw)
    write_reports(store, tables, enriched["profit_summary"])


def sales_batch_run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run the whole batch and return (table_name, row_count) per written table.

    Order: quality audit of the sources as stored (advisory; warns about NULL
    columns), the raw layer, a warning about repeated dimension keys, the
    enriched layer and the four profit reports. A second run on unchanged
    inputs writes the same tables and returns the same rows.
    """
    store = store_for(spark, settings)
    tables = dict(settings.tables)
    audit_sources(spark, dict(settings.sources))
    sources = {rules.name: read_source(spark, settings.sources[rules.name]) for rules in SALES_SOURCES}
    run_layers(spark, store, tables, sources["customers"], sources["products"], sources["order_lines"])
    return row_counts(spark, store, tables, BATCH_TABLES)


def saved_table_profile(spark: SparkSession, settings: Settings) -> DataFrame:
    """Save the raw and enriched layers, then profile every column of the tables as read back by name.

    ``settings.tables`` gives each table its name; names with a dot are tables of Spark's catalog. The profile
    calls each table by its role, such as ``raw_customers``.
    """
    store, tables = store_for(spark, settings), dict(settings.tables)
    sources = [read_source(spark, settings.sources[rules.name]) for rules in SALES_SOURCES]
    write_enriched_layer(store, tables, write_raw_layer(store, tables, *sources))
    profiles = [quality.column_profile(store.read(tables[name]), name) for name in RAW_TABLES + ENRICHED_TABLES]
    return reduce(DataFrame.unionByName, profiles)
