"""Conversion odds of discount variants with the differences between campaigns taken out.

Every impression converts with odds exp(a + b), where a belongs to its campaign and b to its
variant.  The likelihood depends on the counts per campaign and variant only.  For given
variant effects each campaign's effect follows from that campaign alone, so Spark solves the
campaigns side by side, and only matrices of the number of variants reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.sources.parquet import staged

BASELINE = "0%"
_CELLS = "array<struct<variant:int,n:double,y:double>>"


def _connected(campaigns: DataFrame, variants: int, baseline: int) -> list[int]:
    """Variants whose effect against the baseline is finite.

    Campaigns in which j has impressions without and k has some with a conversion limit
    how far k can lie below j.  An effect is finite where such limits lead from the
    baseline to the variant and back.
    """
    pairs = campaigns.select(F.explode(F.filter("cells", lambda c: c["y"] < c["n"])).alias("j"), "cells").select(
        F.col("j.variant").alias("j"), F.explode(F.filter("cells", lambda c: c["y"] > 0)).alias("k"))
    limits = np.eye(variants, dtype=bool)
    for j, k in pairs.select("j", F.col("k.variant")).distinct().collect():
        limits[j, k] = True
    for _ in range(variants.bit_length()):
        limits = (limits.astype(int) @ limits.astype(int)) > 0
    return np.flatnonzero(limits[baseline] & limits[:, baseline]).tolist()


def _moments(campaigns: DataFrame, effects: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the log likelihood in the variants' effects, campaigns solved."""
    size = len(effects)
    b = f"array({', '.join(f'{e!r}D' for e in effects)})"
    p = f"(1 / (1 + exp(-(a + {b}[c.variant]))))"
    total = lambda value: f"aggregate(cells, 0D, (s, c) -> s + {value})"
    # Newton's method with bounded steps, from the campaign's pooled odds.
    step = f"({total('c.y')} - {total(f'c.n * {p}')}) / greatest({total(f'c.n * {p} * (1 - {p})')}, 1e-300D)"
    start = f"ln({total('c.y')} / {total('c.n - c.y')})"
    effect = f"aggregate(sequence(1, 60), {start}, (a, i) -> a + greatest(-2D, least(2D, {step})))"
    # One-element arrays bind a value to a name, so that it is computed once.
    cells = (f"transform(array({effect}), a -> transform(cells, c -> struct(c.variant as variant, "
             f"c.y - c.n * {p} as rest, c.n * {p} * (1 - {p}) as weight)))[0]")
    solved = campaigns.select(F.explode(F.expr(
        f"transform(array({cells}), z -> struct(z as cells, aggregate(z, 0D, (s, c) -> s + c.weight) as weight))"))
        .alias("of"))
    pairs = solved.select("of", F.explode("of.cells").alias("j")).select("of.weight", "j", F.explode("of.cells").alias("k"))
    same = F.col("j.variant") == F.col("k.variant")
    sums = pairs.groupBy(F.col("j.variant").alias("j"), F.col("k.variant").alias("k")).agg(
        F.sum(F.when(same, F.col("j.rest")).otherwise(0.0)), F.sum(F.when(same, F.col("j.weight")).otherwise(0.0)),
        F.sum(F.try_divide(F.col("j.weight") * F.col("k.weight"), F.col("weight")))).collect()
    gradient, curvature = np.zeros(size), np.zeros((size, size))
    for j, k, rest, own, shared in sums:
        gradient[j] += rest
        curvature[j, k] += own - shared
    return gradient, curvature


def campaign_adjusted_odds(exposures: DataFrame) -> DataFrame:
    """Each variant's log odds against 0% within campaigns, its odds ratio and standard error.

    Rows with usable counts only (0 <= conversions <= impressions); repeats count.  The
    estimates are those of greatest likelihood.  They are null where the data allow no
    finite one, e.g. for a variant without conversions, or without the 0% variant.
    """
    spark = exposures.sparkSession
    used = exposures.where("discount_bracket is not null and conversions between 0 and impressions")
    counts = staged(used.groupBy("campaign_id", "discount_bracket").agg(
        F.sum("impressions").alias("n"), F.sum("conversions").alias("y")), "variant_counts")
    totals = counts.groupBy("discount_bracket").agg(F.sum("n"), F.sum("y")).orderBy("discount_bracket").collect()
    names = [row[0] for row in totals]
    estimates: dict[int, tuple[float, float]] = {}
    if BASELINE in names:
        index = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "discount_bracket string, variant int")
        cell = F.struct("variant", F.col("n").cast("double").alias("n"), F.col("y").cast("double").alias("y"))
        campaigns = staged(counts.where("n > 0").join(F.broadcast(index), "discount_bracket")
                           .groupBy("campaign_id").agg(F.collect_list(cell).cast(_CELLS).alias("cells")), "campaign_counts")
        finite = _connected(campaigns, len(names), names.index(BASELINE))
        others = [i for i in finite if names[i] != BASELINE]
        # Campaigns where all or none of these convert tell nothing about the differences.
        kept = campaigns.withColumn("cells", F.filter("cells", lambda c: c["variant"].isin(finite)))
        kept = kept.where("exists(cells, c -> c.y > 0) and exists(cells, c -> c.y < c.n)")
        effects, step = np.zeros(len(names)), np.ones(1)
        while len(others) and np.abs(step).max() > 1e-9:
            gradient, curvature = _moments(kept, effects.tolist())
            step = np.linalg.solve(curvature[np.ix_(others, others)], gradient[others])
            step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
            effects[others] += step
        if others:
            errors = np.sqrt(np.diag(np.linalg.inv(curvature[np.ix_(others, others)])))
            estimates = {i: (float(effects[i]), float(e)) for i, e in zip(others, errors)}
    rows = []
    for i, (name, n, y) in enumerate(totals):
        if name != BASELINE:
            effect, error = estimates.get(i, (None, None))
            rows.append((name, n, y, effect, None if effect is None else float(np.exp(effect)), error))
    return spark.createDataFrame(rows, "discount_bracket string, impressions bigint, conversions bigint, "
                                       "log_odds double, odds_ratio double, std_error double")
