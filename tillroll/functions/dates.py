"""Day-first order dates stored as text (``d/M/yyyy``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit day and month, four-digit year, nothing else.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def day_first_date(c: Column, strict: bool = False) -> Column:
    """Parse ``d/M/yyyy`` text to a date; anything else gives NULL.

    ``'3/4/2016'`` and ``'03/04/2016'`` are 3 April 2016. ISO text, two-digit
    years, surrounding spaces, empty text and impossible days such as
    ``'31/2/2016'`` give NULL. With ``strict`` they fail the query instead, and
    only NULL gives NULL.
    """
    date = F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d/M/yyyy"))
    if not strict:
        return date
    return F.when(c.isNotNull() & date.isNull(), F.raise_error(F.concat(F.lit("Not a d/M/yyyy date: "), c))).otherwise(date)


def is_day_first_date(c: Column) -> Column:
    """True when the text is a valid ``d/M/yyyy`` calendar date; NULL for NULL."""
    return F.when(c.isNotNull(), day_first_date(c).isNotNull())
