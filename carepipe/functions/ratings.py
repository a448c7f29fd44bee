"""Rating vocabulary and its numeric encodings.

Ratings are compared exactly (case and spaces matter): off-vocabulary
spellings such as 'good' or 'Good ' are not ratings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four ratings, best first.
OUTSTANDING = "Outstanding"
GOOD = "Good"
REQUIRES_IMPROVEMENT = "Requires improvement"
INADEQUATE = "Inadequate"
RATINGS = (OUTSTANDING, GOOD, REQUIRES_IMPROVEMENT, INADEQUATE)

# Class order used by the rating models' probability vectors (worst first).
CLASS_ORDER = (INADEQUATE, REQUIRES_IMPROVEMENT, GOOD, OUTSTANDING)

POOR_RATINGS = (REQUIRES_IMPROVEMENT, INADEQUATE)

# Encodings of a rating as a number.
SCORE_4_TO_1 = {OUTSTANDING: 4, GOOD: 3, REQUIRES_IMPROVEMENT: 2, INADEQUATE: 1}
INVERSE_CODE = {OUTSTANDING: 1, GOOD: 2, REQUIRES_IMPROVEMENT: 3, INADEQUATE: 4}

DOMAINS = ("safe", "effective", "caring", "responsive", "wellLed")
ALL_RATING_FIELDS = ("overall",) + DOMAINS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode(c, mapping: dict, default=None) -> Column:
    """Map exact rating strings to numbers; anything else -> ``default``."""
    c = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == F.lit(key), F.lit(value)) if expr is None
                else expr.when(c == F.lit(key), F.lit(value)))
    return expr.otherwise(F.lit(default))


def rating_score(c, default=None) -> Column:
    """Outstanding 4, Good 3, Requires improvement 2, Inadequate 1, else ``default``."""
    return encode(c, SCORE_4_TO_1, default)


def inverse_rating_code(c) -> Column:
    """Outstanding 1 .. Inadequate 4, anything else 0."""
    return encode(c, INVERSE_CODE, 0)


def is_poor(c) -> Column:
    """True when exactly Requires improvement or Inadequate (null-safe: false)."""
    return F.coalesce(_col(c).isin(*POOR_RATINGS), F.lit(False))


def is_rating(c) -> Column:
    return F.coalesce(_col(c).isin(*RATINGS), F.lit(False))


def current_rating(domain: str) -> Column:
    """``currentRatings.<domain>.rating`` of a location snapshot."""
    return F.col("currentRatings").getField(domain).getField("rating")


def sql_score_case(expr: str, default: str = "NULL") -> str:
    """The same 4..1 score as a SQL CASE (used by reference SQL)."""
    return ("CASE {e} WHEN 'Outstanding' THEN 4 WHEN 'Good' THEN 3 "
            "WHEN 'Requires improvement' THEN 2 WHEN 'Inadequate' THEN 1 "
            "ELSE {d} END").format(e=expr, d=default)
