"""Parsing of text fields as they arrive in landed CSV files.

Every parser turns text it cannot read exactly into null, never an error.
Each field is matched against its format first and only matching text is
cast: the pattern states the format exactly (Spark's casts alone would
also take exponents or a bare decimal point), and a cast that fails is far
slower than a pattern that does not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a field: ASCII tab, line feed,
# vertical tab, form feed, carriage return and space, then the next-line control and the Unicode space
# separators (no-break space, ogham space mark, en quad to hair space,
# narrow no-break space, medium mathematical space, ideographic space) and
# the line and paragraph separators.
EDGE_SPACE = ("\t\n\x0b\x0c\r \u0085"
              "\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u202f\u205f\u3000\u2028\u2029")

PLAIN_INTEGER = r"^[+-]?[0-9]+$"
WHOLE_WITH_ZERO_FRACTION = r"^[+-]?[0-9]+\.0+$"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip(text: Column) -> Column:
    """Remove surrounding white space of any kind; empty text becomes null."""
    stripped = F.trim(text, F.lit(EDGE_SPACE))
    return F.when(stripped != "", stripped)


def whole_number(text: Column, type_name: str = "bigint") -> Column:
    """A whole number, written plainly (``2140``, ``+5``) or with a zero
    fraction (``2140.0``); anything else, or a value out of range for
    ``type_name``, is null."""
    t = strip(text)
    return (F.when(t.rlike(PLAIN_INTEGER), t.try_cast(type_name))
            .when(t.rlike(WHOLE_WITH_ZERO_FRACTION),
                  F.substring_index(t, ".", 1).try_cast(type_name)))


def plain_decimal(text: Column, type_name: str = "decimal(12,2)") -> Column:
    """A decimal with optional sign and at most two fraction digits."""
    t = strip(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(type_name))


def iso_date(text: Column) -> Column:
    """A real calendar date written ``yyyy-mm-dd``; anything else is null."""
    t = strip(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
