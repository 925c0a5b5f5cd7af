"""Display text for dashboard tiles and rounded report tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def grouped_whole(value: Column) -> Column:
    """Rounded to a whole number, halves to even, with comma separators
    (``12,345``)."""
    return F.format_number(F.bround(value, 0), 0)


def percent_text(rate: Column, places: int = 2) -> Column:
    """A rate as a percentage with fixed decimals, halves to even (``1.52%``)."""
    scaled = F.bround(rate.cast("double") * F.lit(100.0), places)
    return F.when(rate.isNotNull(), F.concat(F.format_string(f"%.{places}f", scaled), F.lit("%")))


def fixed_text(value: Column, places: int) -> Column:
    """A number with fixed decimals, halves to even, no separators; null
    stays null (``format_string`` alone would print ``null``)."""
    return F.when(value.isNotNull(), F.format_string(f"%.{places}f", F.bround(value.cast("double"), places)))


def roi_text(roi: Column) -> Column:
    """A ROI proxy as shown next to the best bracket: two decimals and ``x``
    (``8.00x``); ``infx`` or ``-infx`` for an infinite ROI."""
    finite = F.concat(fixed_text(roi, 2), F.lit("x"))
    return (F.when(roi == F.lit(float("inf")), F.lit("infx"))
            .when(roi == F.lit(float("-inf")), F.lit("-infx")).otherwise(finite))


def round_doubles(df: DataFrame, places: int = 2) -> DataFrame:
    """Round every floating-point column to ``places`` decimals, halves to
    even, leaving decimals (already at cent precision) and other columns."""
    cols = [F.bround(F.col(f.name), places).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)
