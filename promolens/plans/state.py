"""Example dashboard state used by the runnable filtered reports.

The campaign selection is the dashboards' own default: every campaign of
the campaigns table.  Orders without a campaign then pass (main-dashboard
rule) and orders naming a campaign the table does not know drop.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from promolens.operators.filters import Filters
from promolens.operators.reports import campaign_ids_from_campaigns
from promolens.sources import tables as src

# An example selection of three canonical categories and the orders of
# March to December 2025.
EXAMPLE_CATEGORIES = ("Apparel", "Pantry", "Shoes")
EXAMPLE_START = "2025-03-01"
EXAMPLE_END = "2025-12-31"

# The A/B pair compared inside each campaign: no discount against the deepest one.
EXAMPLE_VARIANTS = ("0%", "31-50%")

# The default campaign selection as SQL: every id of the campaigns table.
KNOWN_CAMPAIGNS_SQL = "(SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)"


def campaign_choices(spark: SparkSession, tables: str) -> list[int]:
    """Every campaign id of the campaigns table (a small dimension whose
    size does not grow with orders, so its ids may be read back)."""
    return [r["campaign_id"] for r in campaign_ids_from_campaigns(src.campaigns(spark, tables)).collect()]


def example_filters(spark: SparkSession, tables: str, keep_unattributed: bool = True) -> Filters:
    return Filters(start=EXAMPLE_START, end=EXAMPLE_END, categories=EXAMPLE_CATEGORIES,
                   campaign_ids=campaign_choices(spark, tables), keep_unattributed=keep_unattributed)


def sql_list(values) -> str:
    """Values as a SQL list literal, for the check statements."""
    return ", ".join(repr(v) if isinstance(v, str) else str(v) for v in values)
