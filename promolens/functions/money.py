"""Money arithmetic in exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from promolens.schema import MONEY


def discount_amount(original: Column, final: Column) -> Column:
    """What the discount cost on one order, from the two prices (exact
    ``DECIMAL(13,2)``; null when either price is null)."""
    return original - final


def reprice(original: Column, percent: Column) -> Column:
    """``original x (100 - percent) / 100`` rounded to the cent, halves away
    from zero.  The product is exact in decimal, and Spark rounds decimals
    half-up, so no binary floating point is involved."""
    exact = original * (F.lit(100) - percent).cast("decimal(12,0)") / F.lit(100)
    return F.round(exact, 2).try_cast(MONEY)


def to_double(value: Column) -> Column:
    return value.cast("double")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` in double; null when the denominator is 0 or null."""
    return F.try_divide(to_double(num), to_double(den))


def half_up_2(num: Column, den: Column) -> Column:
    """``num / den`` for whole numbers, rounded exactly to two decimals with
    halves away from zero, returned as a double; null when ``den`` is 0.

    ``round(|num| / den, 2)`` is ``floor((200|num| + den) / (2 den)) / 100``.
    The floor is taken with an exact remainder rather than from a decimal
    quotient of fixed scale, which could round up across an integer first.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    top = F.lit(200) * F.abs(n) + d
    bottom = F.lit(2) * d
    hundredths = ((top - F.pmod(top, bottom)) / bottom).cast("bigint")
    return F.when(d > 0, F.signum(n) * hundredths.cast("double") / F.lit(100.0))


def money_sum(amount: Column, result_type: str = "decimal(22,2)") -> Column:
    """Exact sum of a cent-precision amount, as ``result_type``.

    Spark sums a ``DECIMAL(12,2)`` into a ``DECIMAL(22,2)`` buffer, which is
    too wide for a 64-bit value and so is added with arbitrary-precision
    arithmetic row by row.  Whole cents in two 64-bit counters, one for the
    lowest 20 bits and one for the rest, give the same total at integer speed
    over the whole range of the result.
    """
    cents = (amount * F.lit(100).cast("decimal(3,0)")).cast("bigint")
    high = F.sum(F.shiftright(cents, 20)).cast("decimal(20,0)") * F.lit(1 << 20).cast("decimal(7,0)")
    low = F.sum(cents.bitwiseAND(F.lit((1 << 20) - 1).cast("bigint"))).cast("decimal(20,0)")
    return ((high + low) * F.lit(Decimal("0.01"))).cast(result_type)
