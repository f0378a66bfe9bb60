"""Settings of the batch jobs: where the sources are and what the outputs are called.

A settings object can be built in code, from a nested mapping or from a YAML
file. Every name a job needs must be present; a missing one is reported,
all at once, before any data is read.

YAML layout::

    sources:
      customers: s3://bucket/sales/customers
      products: s3://bucket/sales/products
      order_lines: s3://bucket/sales/order_lines
    tables:
      raw_customers: raw_customers
      ...                      # all eleven names below
    warehouse: s3://bucket/sales/warehouse   # optional; default spark.checkpoint.dir
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

SALES_SOURCE_NAMES = ("customers", "products", "order_lines")
LANDING_SOURCE_NAMES = ("customer_workbooks", "product_files", "order_files")

RAW_TABLES = ("raw_customers", "raw_products", "raw_order_lines")
ENRICHED_TABLES = ("enriched_customers", "enriched_products", "enriched_orders", "profit_summary")
REPORT_TABLES = ("profit_by_year", "profit_by_year_category", "profit_by_customer", "profit_by_customer_year")
BATCH_TABLES = RAW_TABLES + ENRICHED_TABLES + REPORT_TABLES

# Tables the landing job writes in addition to the batch tables.
LANDING_TABLES = (
    "customers_merged",
    "products_merged",
    "order_lines_loaded",
    "customer_workbook_rejects",
    "product_csv_rejects",
    "order_json_rejects",
    "loaded_order_files",
)


class SettingsError(ValueError):
    """A required setting is missing or malformed."""


def _require(section: Mapping | None, names: tuple[str, ...], where: str, missing: list[str]) -> dict[str, str]:
    section = section or {}
    if not isinstance(section, Mapping):
        missing.append(f"{where} (not a mapping)")
        return {}
    out = {}
    for name in names:
        value = section.get(name)
        if not value:
            missing.append(f"{where}.{name}")
        else:
            out[name] = str(value)
    return out


@dataclass(frozen=True)
class Settings:
    """Source locations, output table names and the folder outputs are written to."""

    sources: Mapping[str, str]
    tables: Mapping[str, str]
    warehouse: str | None = None
    landing: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_mapping(cls, raw: Mapping, with_landing: bool = False) -> Settings:
        missing: list[str] = []
        sources = _require(raw.get("sources"), SALES_SOURCE_NAMES, "sources", missing)
        table_names = BATCH_TABLES + (LANDING_TABLES if with_landing else ())
        tables = _require(raw.get("tables"), table_names, "tables", missing)
        landing = _require(raw.get("landing"), LANDING_SOURCE_NAMES, "landing", missing) if with_landing else {}
        if missing:
            raise SettingsError("missing settings: " + ", ".join(missing))
        return cls(sources=sources, tables=tables, warehouse=raw.get("warehouse"), landing=landing)

    @classmethod
    def from_yaml(cls, path: str, with_landing: bool = False) -> Settings:
        import yaml

        with open(path, encoding="utf-8") as fh:
            raw = yaml.safe_load(fh) or {}
        return cls.from_mapping(raw, with_landing=with_landing)

    @classmethod
    def for_folder(cls, folder: str, warehouse: str | None = None) -> Settings:
        """Sources stored as ``<folder>/<name>.parquet``, tables named as their step."""
        folder = folder.rstrip("/")
        names = SALES_SOURCE_NAMES
        return cls(
            sources={n: f"{folder}/{n}.parquet" for n in names},
            tables={t: t for t in BATCH_TABLES + LANDING_TABLES},
            warehouse=warehouse,
            landing={n: f"{folder}/{n}.parquet" for n in LANDING_SOURCE_NAMES},
        )
