"""Text expressions: customer-name cleaning and header normalization.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITESPACE_CLASS = " \\t\\n\\x0B\\f\\r"


def clean_name(c: Column) -> Column:
    """Keep ASCII letters and whitespace, squeeze whitespace runs, trim.

    Everything else is deleted rather than replaced, so ``'Ada42 King'``
    becomes ``'Ada King'`` and ``'O'Neil-Ray'`` becomes ``'ONeilRay'``.
    Accented and zero-width characters are deleted too. NULL stays NULL.
    The result is a fixed point: cleaning it again changes nothing.
    """
    letters_and_space = F.regexp_replace(c, f"[^A-Za-z{WHITESPACE_CLASS}]", "")
    single_spaced = F.regexp_replace(letters_and_space, f"[{WHITESPACE_CLASS}]+", " ")
    # After squeezing, the only whitespace left is the plain space.
    return F.trim(single_spaced)


def trim_whitespace(c: Column) -> Column:
    """Strip leading and trailing ASCII whitespace (not only spaces)."""
    return F.regexp_replace(c, f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def normalize_header(c: Column) -> Column:
    """Lower-case a header and turn each space and hyphen into ``_``."""
    return F.lower(F.translate(c, " -", "__"))


def normalize_header_name(name: str) -> str:
    """Python twin of :func:`normalize_header` for column names known on the driver."""
    return re.sub(r"[ -]", "_", name).lower()
