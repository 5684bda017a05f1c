"""Rating resolution agrees with a direct Python reading of the rule on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roster_analytics.functions.ratings import resolve_rating

INT_MAX = 2**31 - 1


def expected(text: str | None) -> int | None:
    """Leading ASCII digits plus an optional directly following signed number; NULL without digits."""
    if text is None:
        return None
    m = re.match(r"([0-9]+)([+-][0-9]+)?", text)
    if not m:
        return None
    base = int(m.group(1))
    if base > INT_MAX:
        return None
    modifier = int(m.group(2)) if m.group(2) else 0
    if abs(modifier) > INT_MAX:
        return None
    total = base + modifier
    return total if -INT_MAX - 1 <= total <= INT_MAX else None


def test_modifier_too_large_for_an_int_gives_null(spark):
    row = spark.createDataFrame([("70+9999999999",)], "x string").select(resolve_rating(F.col("x")).alias("r")).first()
    assert row["r"] is None


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+- .a７", max_size=8),
    st.from_regex(r"\A[0-9]{1,3}([+-][0-9]{1,2})?\Z"),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=200, max_size=200))
def test_matches_python_reading(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    got = {r.i: r.r for r in df.select("i", resolve_rating(F.col("x")).alias("r")).collect()}
    assert [got[i] for i in range(len(values))] == [expected(v) for v in values]
