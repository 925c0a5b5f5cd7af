"""Discount brackets: the five variants every report groups by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promolens.functions.text import strip

# The bracket labels, in discount order (which is also their text order).
BRACKET_LABELS = ("0%", "1-10%", "11-20%", "21-30%", "31-50%")
UNKNOWN = "Unknown"

# Inclusive whole-percent bounds of the middle brackets; 0 is its own
# bracket and every other value falls into the top one.
_GRADED = ((1, 10, "1-10%"), (11, 20, "11-20%"), (21, 30, "21-30%"))

# Whole-number bounds of each bracket, used where a percent is drawn inside one.
BRACKET_BOUNDS = ((0, 0, "0%"), *_GRADED, (31, 50, "31-50%"))


def discount_bracket(percent: Column) -> Column:
    """Plain rule: 0, 1-10, 11-20, 21-30, and everything else (null,
    negative, fractional or above 30) in ``31-50%``."""
    expr = F.when(percent == 0, "0%")
    for low, high, label in _GRADED:
        expr = expr.when(percent.between(low, high), label)
    return expr.otherwise("31-50%")


def discount_bracket_lenient(percent: Column) -> Column:
    """Dashboard rule: truncate toward zero first, and label a missing value
    ``Unknown`` instead of sending it to the top bracket."""
    whole = percent.try_cast("bigint")
    return F.when(whole.isNull(), F.lit(UNKNOWN)).otherwise(discount_bracket(whole))


# A number with optional sign, digits and optional fraction; no exponent or separators.
_NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def discount_bracket_from_text(text: Column) -> Column:
    """Lenient rule over raw discount text.

    The trimmed text must read as a plain decimal number; it is truncated
    toward zero by keeping its integer part, so ``-0.5`` is ``0%`` and
    ``20.9`` is ``11-20%``.  Empty text, NaN, words and header text give
    ``Unknown``.  Integer parts too long for a 64-bit number are outside
    every graded bracket and land in ``31-50%``.
    """
    trimmed = strip(text)
    readable = trimmed.rlike(_NUMBER_TEXT)
    whole = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)", 1).try_cast("bigint")
    return (F.when(~readable | trimmed.isNull(), F.lit(UNKNOWN))
            .when(whole.isNull(), F.lit("31-50%"))
            .otherwise(discount_bracket(whole)))
