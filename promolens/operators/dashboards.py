"""What the two dashboards show for one filter state.

The KPI tiles and the best bracket come from the same per-bracket totals in
one chain of aggregations, so the filtered orders are scanned once.  The
A/B result, computed from exposures, is a second one-row frame; it is
broadcast and placed beside the tiles (a join of at most one row with one
row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.functions.brackets import discount_bracket, discount_bracket_lenient
from promolens.operators import experiments as exp_ops
from promolens.operators.filters import (DateLike, Filters, apply_filters, campaign_predicate,
                                         category_predicate, date_predicate, filter_exposures)
from promolens.operators.reports import (best_bracket_infinite_zero, best_label, best_rank,
                                         best_roi, bracket_totals, infinite_zero_roi, kpi_columns,
                                         kpis_from_totals, metrics_from_totals, sum_totals,
                                         with_bracket)

_ONE = "_one"


def _one_row_side(df: DataFrame) -> DataFrame:
    return F.broadcast(df.withColumn(_ONE, F.lit(1)))


def tiles_and_best(totals: DataFrame, orders: str, positive_guard: bool = True) -> DataFrame:
    """KPI tiles and the best bracket (zero cost ranking as infinite ROI)
    from one set of per-bracket totals, in a single small aggregation; no
    row when the totals hold no order."""
    metrics = metrics_from_totals(totals, orders, keep=("rows", "final_prices"))
    rank = best_rank(infinite_zero_roi(metrics))
    summed = metrics.agg(*sum_totals(), rank.alias("_best"))
    return (summed.where(F.col("rows") > 0)
            .select(*kpi_columns(positive_guard),
                    best_label(F.col("_best")).alias("best_bracket"),
                    best_roi(F.col("_best")).alias("best_roi")))


def filtered_bracket_metrics(purchases: DataFrame, filters: Filters) -> DataFrame:
    """The main dashboard's bracket table over the kept orders."""
    kept = apply_filters(purchases, filters)
    return metrics_from_totals(bracket_totals(kept, discount_bracket_lenient), "order_ids")


def dashboard_report(purchases: DataFrame, exposures: DataFrame | None, filters: Filters,
                     a: str | None = None, b: str | None = None, alpha: float = 0.05) -> DataFrame:
    """KPIs, best bracket and the A/B test of the main dashboard, one row.

    No row when no order is kept.  The A/B columns are null when no exposure
    row is kept; exposures are filtered by campaign only.
    """
    kept = apply_filters(purchases, filters)
    out = tiles_and_best(bracket_totals(kept, discount_bracket_lenient), "order_ids").withColumn(_ONE, F.lit(1))
    ab_cols = ["cr_a", "cr_b", "p_value", "significant"]
    if exposures is not None:
        ab = exp_ops.ab_significance(filter_exposures(exposures, filters.campaign_ids), a, b,
                                     alpha=alpha).select(*ab_cols)
        out = out.join(_one_row_side(ab), _ONE, "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(c) for c in ab_cols[:-1]],
                         F.lit(None).cast("boolean").alias("significant"))
    return out.select("orders", "gmv", "aov", "avg_discount_pct", "best_bracket", "best_roi", *ab_cols)


def dashboard_frames(purchases: DataFrame, exposures: DataFrame | None, filters: Filters,
                     a: str | None = None, b: str | None = None,
                     alpha: float = 0.05) -> dict[str, DataFrame]:
    """Everything the main dashboard draws for one filter state, as named
    lazy frames for a presentation layer: ``orders`` (the kept rows with
    lenient bracket and discount amount, for the table and the download),
    ``kpis``, ``brackets``, ``best`` and, when exposures are given and
    usable, ``ab``.  Nothing runs until a frame is read."""
    kept = apply_filters(purchases, filters)
    totals = bracket_totals(kept, discount_bracket_lenient)
    frames = {
        "orders": with_bracket(kept, lenient=True),
        "kpis": kpis_from_totals(totals),
        "brackets": metrics_from_totals(totals, "order_ids"),
        "best": best_bracket_infinite_zero(metrics_from_totals(totals, "order_ids")),
    }
    if exposures is not None:
        frames["ab"] = exp_ops.ab_significance(filter_exposures(exposures, filters.campaign_ids),
                                               a, b, alpha=alpha)
    return frames


def database_dashboard_report(purchases: DataFrame, start: DateLike = None, end: DateLike = None,
                              categories: Sequence[str] | None = None,
                              campaign_ids: Sequence[int] = ()) -> DataFrame:
    """KPIs and best bracket as the database-backed dashboard computes them:
    strict campaign filter, plain bracket rule, and an average discount that
    is 0 only when the original sum is 0 or unknown.  No row when no order
    is kept."""
    kept = purchases.where(date_predicate(purchases, start, end)
                           & category_predicate(categories)
                           & campaign_predicate(campaign_ids, keep_unattributed=False))
    return tiles_and_best(bracket_totals(kept, discount_bracket), "rows", positive_guard=False)
