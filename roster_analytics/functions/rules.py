"""The documented value rules of the players table, as boolean "violated" expressions.

Each rule is true on a row that breaks it. A NULL value never breaks a rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns holding 0-100 scores, checked by the score_0_100 rule.
SCORE_0_100_COLUMNS = ["overall", "potential", "pace", "shooting", "passing", "dribbling", "defending", "physic"]

# Columns holding 1-5 scores, checked by the score_1_5 rule.
SCORE_1_5_COLUMNS = ["international_reputation", "weak_foot", "skill_moves"]


def _outside(column: str, low: int, high: int) -> Column:
    c = F.col(column)
    return F.coalesce(~c.between(low, high), F.lit(False))


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for cond in conditions[1:]:
        out = out | cond
    return out


def _not_level(column: str, levels: list[str]) -> Column:
    return F.coalesce(~F.lower(F.col(column)).isin(*levels), F.lit(False))


def value_rules() -> dict[str, Column]:
    """Rule name -> expression that is true when a row violates the rule, in report order."""
    return {
        "score_0_100": _any([_outside(c, 0, 100) for c in SCORE_0_100_COLUMNS]),
        "score_1_5": _any([_outside(c, 1, 5) for c in SCORE_1_5_COLUMNS]),
        "preferred_foot_level": _not_level("preferred_foot", ["left", "right"]),
        "real_face_level": _not_level("real_face", ["yes", "no"]),
        "contract_year_4_digits": _outside("contract_valid_until", 1000, 9999),
        "height_3_digits": _outside("height_cm", 100, 999),
        "weight_2_3_digits": _outside("weight_kg", 10, 999),
    }


def rule_columns() -> list[str]:
    """Every column any value rule reads."""
    return SCORE_0_100_COLUMNS + SCORE_1_5_COLUMNS + [
        "preferred_foot", "real_face", "contract_valid_until", "height_cm", "weight_kg",
    ]
