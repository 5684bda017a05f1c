"""Rating text such as ``70``, ``70+2`` or ``82-1`` resolved to integers.

The leading ASCII digits are the base. A sign directly after them followed by digits is the
modifier (absent means 0). Anything later is ignored, and text without a leading ASCII digit
(empty, `` 71``, ``n/a``, ``+3``, full-width digits) resolves to NULL, and so does a base or
modifier too large for an int.

Regular expressions are the costly part of resolving tens of columns per row. So the texts that make up
nearly all cells (``70`` and ``70+2``) are looked up in small sets, and only the odd remainder goes through
``regexp_extract``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = r"^([0-9]+)"
_USUAL = [str(n) for n in range(101)]
_USUAL_MODIFIERS = [f"{sign}{n}" for sign in "+-" for n in range(10)]


def _modifier_pattern(modifier_digits: int | None) -> str:
    digits = "[0-9]+" if modifier_digits is None else "[0-9]{1,%d}" % modifier_digits
    return r"^[0-9]+([+-]%s)" % digits


def rating_base_text(c: Column) -> Column:
    """The leading ASCII digits of ``c``; NULL when there are none."""
    return F.nullif(F.regexp_extract(c, _BASE, 1), F.lit(""))


def _general(c: Column, modifier_digits: int | None) -> Column:
    base_value = rating_base_text(c).try_cast("int")
    modifier_text = F.nullif(F.regexp_extract(c, _modifier_pattern(modifier_digits), 1), F.lit(""))
    return F.when(modifier_text.isNull(), base_value).otherwise(F.try_add(base_value, modifier_text.try_cast("int")))


def resolve_rating(c: Column, modifier_digits: int | None = None) -> Column:
    """Base plus signed modifier of a rating text column, as an int; not range-checked.

    ``modifier_digits`` limits how many modifier digits are read (``None`` reads all of them,
    so ``70+10`` gives 80; ``1`` reads only the first digit, giving 71).
    """
    base, modifier = F.substring(c, 1, 2), F.substring(c, 3, 16)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))  # else the many missing cells would all reach the regular expressions
        .when(c.isin(_USUAL), c.cast("int"))
        .when(base.isin(_USUAL) & modifier.isin(_USUAL_MODIFIERS), base.cast("int") + modifier.cast("int"))
        .otherwise(_general(c, modifier_digits))
    )


def in_range(c: Column, low: int = 0, high: int = 100) -> Column:
    """``c`` where it lies in [low, high] (bounds included), else NULL; never clamps."""
    return F.when(c.between(low, high), c)
