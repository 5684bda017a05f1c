"""Names as they compare equal across tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_name(c: Column) -> Column:
    """``c`` without leading and trailing white space of any kind (tabs and non-breaking spaces included)."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
