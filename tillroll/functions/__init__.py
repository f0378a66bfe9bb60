"""Column expressions shared by every job: name cleaning, header spelling, money and dates."""

from tillroll.functions.dates import day_first_date, is_day_first_date
from tillroll.functions.money import list_price, money_value_text_ok, order_price
from tillroll.functions.text import (
    clean_name,
    normalize_header,
    normalize_header_name,
    trim_whitespace,
)

__all__ = [
    "clean_name",
    "day_first_date",
    "is_day_first_date",
    "list_price",
    "money_value_text_ok",
    "normalize_header",
    "normalize_header_name",
    "order_price",
    "trim_whitespace",
]
