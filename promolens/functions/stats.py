"""Statistics as column expressions.

Spark SQL has no error function, so the standard normal tail is computed
with the Chebyshev fit of the complementary error function from Press et
al., *Numerical Recipes* (section 6.2, ``erfcc``), whose fractional error is
below 1.2e-7 everywhere.  That keeps two-sided p-values within 1e-7 of the
exact value, inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the erfcc fit: t*exp(-z*z + P(t)) with t = 1/(1 + z/2),
# P(t) = c0 + c1 t + ... + c9 t^9.
ERFC_COEFFICIENTS = (
    -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
    0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
)


def _erfc_sql(x: str) -> str:
    t = f"(1.0D / (1.0D + 0.5D * {x}))"
    poly = f"{ERFC_COEFFICIENTS[-1]!r}D"
    for c in reversed(ERFC_COEFFICIENTS[:-1]):
        poly = f"({c!r}D + {t} * {poly})"
    return f"({t} * exp(-({x}) * ({x}) + {poly}))"


def two_sided_p(z: str) -> Column:
    """``2 (1 - Phi(|z|)) = erfc(|z| / sqrt 2)`` of the column named ``z``;
    null when ``z`` is null.  Built as one SQL expression."""
    x = f"(abs(`{z}`) / {math.sqrt(2.0)!r}D)"
    return F.expr(_erfc_sql(x))


def two_proportion_ztest(n_a: str, x_a: str, n_b: str, x_b: str) -> dict[str, Column]:
    """Pooled two-proportion z-test on the count columns named here.

    ``x`` conversions out of ``n`` impressions per variant.  Rates are 0 for a
    variant with no impressions; the pooled rate is null when neither has any;
    the standard error is null when either has none (or rounding makes the
    variance negative); z is null unless the standard error is positive.
    Each statistic is a single SQL expression over the named columns.
    """
    na, xa, nb, xb = (f"CAST(`{c}` AS DOUBLE)" for c in (n_a, x_a, n_b, x_b))
    cr_a = f"CASE WHEN {na} <> 0 THEN {xa} / {na} ELSE 0.0D END"
    cr_b = f"CASE WHEN {nb} <> 0 THEN {xb} / {nb} ELSE 0.0D END"
    p_pool = f"CASE WHEN {na} + {nb} <> 0 THEN ({xa} + {xb}) / ({na} + {nb}) END"
    variance = (f"CASE WHEN {na} <> 0 AND {nb} <> 0 THEN "
                f"({p_pool}) * (1.0D - ({p_pool})) * (1.0D / {na} + 1.0D / {nb}) END")
    se = f"CASE WHEN ({variance}) >= 0 THEN sqrt({variance}) END"
    z = f"CASE WHEN ({se}) > 0 THEN (({cr_a}) - ({cr_b})) / ({se}) END"
    return {name: F.expr(text) for name, text in
            (("cr_a", cr_a), ("cr_b", cr_b), ("p_pool", p_pool), ("se", se), ("z", z))}
