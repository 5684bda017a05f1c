"""Score arithmetic over many columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from roster_analytics.schema import SKILL_COLUMNS


def skill_total(columns: Sequence[str] = SKILL_COLUMNS) -> Column:
    """Sum of ``columns`` as bigint; one NULL makes the total NULL."""
    if not columns:
        raise ValueError("skill_total needs at least one column")
    return reduce(lambda a, b: a + b, (F.col(c).cast("bigint") for c in columns))
