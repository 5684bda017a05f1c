"""Date text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_SHAPE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(c: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse ``c`` as a date; impossible dates and other shapes give NULL instead of failing.

    With the default pattern the text must be exactly four digits, dash, two digits, dash,
    two digits, and name a real calendar day (``2019-02-30`` is NULL).
    """
    if pattern == "yyyy-MM-dd":
        return F.when(c.rlike(_ISO_DATE_SHAPE), c.try_cast("date"))  # far cheaper than parsing by a pattern
    return F.try_to_date(c, pattern)
