"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from roster_analytics.functions.dates import parse_date
from roster_analytics.functions.ratings import in_range, rating_base_text, resolve_rating
from roster_analytics.functions.scores import skill_total

__all__ = ["parse_date", "in_range", "rating_base_text", "resolve_rating", "skill_total"]
