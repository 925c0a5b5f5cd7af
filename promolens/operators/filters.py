"""Dashboard filters on orders and exposures.

Every filter is a single ``where`` of plain column predicates, so Catalyst
pushes it into the Parquet scan (row-group statistics) and, on data laid
out by order month, into partition pruning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = dt.date | str | None


def _month(value: DateLike) -> Column:
    """The month folder of a date, however its text is written."""
    return F.date_format(F.lit(value).cast("date"), "yyyy-MM")


def date_predicate(df: DataFrame, start: DateLike = None, end: DateLike = None) -> Column:
    """``start <= order_date <= end``, both ends optional and inclusive; a
    null date never matches.  When the frame carries the ``order_month``
    partition column, the same bounds are stated on it so that whole month
    folders are skipped."""
    cond = F.col("order_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("order_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("order_date") <= F.lit(end).cast("date"))
    if "order_month" in df.columns:
        if start is not None:
            cond = cond & (F.col("order_month") >= _month(start))
        if end is not None:
            cond = cond & (F.col("order_month") <= _month(end))
    return cond


def category_predicate(categories: Sequence[str] | None) -> Column:
    """Exact text match; ``None`` means no filter and an empty list keeps
    nothing.  A null category never matches."""
    if categories is None:
        return F.lit(True)
    values = sorted(set(categories))
    return F.col("category").isin(values) if values else F.lit(False)


def campaign_predicate(campaign_ids: Sequence[int] | None,
                       keep_unattributed: bool = True) -> Column:
    """Listed campaigns, plus orders without a campaign when
    ``keep_unattributed``; an empty or missing list means no filter."""
    if not campaign_ids:
        return F.lit(True)
    listed = F.col("campaign_id").isin(sorted(set(int(i) for i in campaign_ids)))
    return listed | F.col("campaign_id").isNull() if keep_unattributed else listed


def filter_dates(purchases: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    return purchases.where(date_predicate(purchases, start, end))


def filter_categories(purchases: DataFrame, categories: Sequence[str] | None) -> DataFrame:
    return purchases.where(category_predicate(categories))


def filter_campaigns(purchases: DataFrame, campaign_ids: Sequence[int] | None) -> DataFrame:
    """Main-dashboard rule: listed campaigns and unattributed orders."""
    return purchases.where(campaign_predicate(campaign_ids, keep_unattributed=True))


def filter_campaigns_strict(purchases: DataFrame, campaign_ids: Sequence[int] | None) -> DataFrame:
    """Database-dashboard rule: listed campaigns only."""
    return purchases.where(campaign_predicate(campaign_ids, keep_unattributed=False))


def filter_discount(purchases: DataFrame, low: int = 11, high: int = 20) -> DataFrame:
    """``low <= discount_percent <= high``; null percents never pass."""
    return purchases.where(F.col("discount_percent").between(low, high))


def filter_exposures(exposures: DataFrame, campaign_ids: Sequence[int] | None) -> DataFrame:
    """Exposure rows of the listed campaigns (dates and categories never
    apply to exposures); an empty list keeps every row."""
    if not campaign_ids:
        return exposures
    return exposures.where(F.col("campaign_id").isin(sorted(set(int(i) for i in campaign_ids))))


@dataclass(frozen=True)
class Filters:
    """One dashboard filter state."""

    start: DateLike = None
    end: DateLike = None
    categories: Sequence[str] | None = None
    campaign_ids: Sequence[int] = ()
    keep_unattributed: bool = True

    def predicate(self, purchases: DataFrame) -> Column:
        return (date_predicate(purchases, self.start, self.end)
                & category_predicate(self.categories)
                & campaign_predicate(self.campaign_ids, self.keep_unattributed))


def apply_filters(purchases: DataFrame, filters: Filters) -> DataFrame:
    """All parts of a filter state in one ``where``; may give no rows."""
    return purchases.where(filters.predicate(purchases))
