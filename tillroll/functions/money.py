"""Money expressions.

List prices arrive as text and order prices as doubles. Both end up as
``decimal(18,2)`` so that every sum of money is exact and does not depend on
the order in which partitions are added up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import trim_whitespace

MONEY_TYPE = "decimal(18,2)"

# A plain decimal number: optional sign, digits, optional fraction and
# optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def money_value_text_ok(c: Column) -> Column:
    """True when the trimmed text is a decimal number that fits ``decimal(18,2)``."""
    return list_price(c).isNotNull()


def list_price(c: Column) -> Column:
    """Read list-price text as ``decimal(18,2)``, rounding half up.

    Surrounding whitespace is ignored and exponent forms are accepted
    (``'1e2'`` is 100.00). Anything else (``'tbd'``, ``'$5'``, an empty
    string) and values too large for ``decimal(18,2)`` give NULL.
    """
    text = trim_whitespace(c)
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast(MONEY_TYPE))


def order_price(c: Column) -> Column:
    """Round a stored double price half up to two places as ``decimal(18,2)``.

    The double is read through its shortest decimal form, so 1.005 gives
    1.01. A value too large for the type gives NULL instead of failing.
    """
    return c.try_cast(MONEY_TYPE)
