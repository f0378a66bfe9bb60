"""Column layouts of the three sales sources and the rules the audit applies to them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_header_name

# Customer master columns, in table order.
CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "email",
    "phone",
    "address",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
)

# Product catalog columns, in table order.
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "sub_category", "price_per_product", "state")

# Business columns of an order line; the loader's bookkeeping columns are extra.
ORDER_LINE_COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "quantity", "price")
ORDER_LINE_LOAD_COLUMNS = ("source_file", "loaded_at")

CUSTOMER_TYPES = {c: ("bigint" if c == "customer_id" else "string") for c in CUSTOMER_COLUMNS}
PRODUCT_TYPES = {c: ("bigint" if c == "product_id" else "string") for c in PRODUCT_COLUMNS}
ORDER_LINE_TYPES = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "order_date": "string",
    "quantity": "bigint",
    "price": "double",
    "source_file": "string",
    "loaded_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class SourceRules:
    """What the quality audit expects of one source: its key and required columns."""

    name: str
    key: str
    required: tuple[str, ...]
    columns: tuple[str, ...]


CUSTOMERS = SourceRules(
    "customers", "customer_id", ("customer_id", "customer_name", "email", "phone", "address"), CUSTOMER_COLUMNS
)
PRODUCTS = SourceRules(
    "products",
    "product_id",
    ("product_id", "product_name", "category", "sub_category", "price_per_product"),
    PRODUCT_COLUMNS,
)
ORDER_LINES = SourceRules(
    "order_lines", "order_id", ("order_id", "customer_id", "product_id", "order_date", "quantity"), ORDER_LINE_COLUMNS
)

SALES_SOURCES = (CUSTOMERS, PRODUCTS, ORDER_LINES)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower snake case ('Sub-Category' to 'sub_category').

    Raises if two columns would end up with the same name, since silently
    dropping one of them would change the data.
    """
    names = [normalize_header_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"columns {df.columns} collide after normalization: {names}")
    if names == list(df.columns):
        return df
    return df.toDF(*names)


def conform(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Select ``types``' columns in order, cast to their types; absent columns become NULL."""
    df = normalize_columns(df)
    present = set(df.columns)
    cols: list[Column] = []
    for name, dtype in types.items():
        source = F.col(name) if name in present else F.lit(None)
        cols.append(source.cast(dtype).alias(name))
    return df.select(*cols)
