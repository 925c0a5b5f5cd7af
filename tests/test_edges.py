"""Values at the edges of what the tables can hold, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from promolens.functions.display import grouped_whole, roi_text
from promolens.functions.money import money_sum
from promolens.operators.filters import filter_dates
from promolens.plans.sql import run_readonly_sql
from promolens.schema import PURCHASES
from promolens.sources.csv import read_csv, write_csv
from promolens.sources.parquet import with_order_month
from promolens.session import run_dir


@pytest.mark.parametrize("start,end,kept", [("2025-3-1", "2025-12-31", 2), ("2025-03-01", "2026", 3), ("2025", None, 4)])
def test_date_filters_agree_on_both_layouts(spark, start, end, kept):
    days = [(dt.date(2025, 2, 28),), (dt.date(2025, 3, 1),), (dt.date(2025, 12, 31),), (dt.date(2026, 1, 1),), (None,)]
    orders = spark.createDataFrame(days, "order_date date")
    assert filter_dates(orders, start, end).count() == kept
    assert filter_dates(with_order_month(orders), start, end).count() == kept


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_sums_cover_the_whole_result_type(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        price = F.lit(Decimal("9999999999.99")).cast("decimal(12,2)")
        total = spark.range(10_000_000).agg(money_sum(price).alias("up"), money_sum(-price).alias("down")).first()
        assert (total.up, total.down) == (Decimal("99999999999900000.00"), Decimal("-99999999999900000.00"))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_csv_keeps_line_breaks_quotes_and_commas(spark):
    texts = ["Home\nDecor", "a\rb", "a\r\nb", 'say "x", y', "", None]
    rows = [(k, 1, 1, None, text, None, None, None, None) for k, text in enumerate(texts)]
    path = run_dir(spark, "test_line_breaks")
    write_csv(spark.createDataFrame(rows, PURCHASES), path)
    assert [r.category for r in read_csv(spark, path, PURCHASES).orderBy("order_id").collect()] == texts


def test_sql_box_accepts_semicolons_in_text(spark, sf0001):
    found = run_readonly_sql(spark, sf0001, "SELECT count(*) AS n FROM purchases WHERE category = 'Kitchen &amp; Dining';")
    assert found.first().n >= 0


def test_display_text_of_large_and_infinite_values(spark):
    row = spark.range(1).select(grouped_whole(F.lit(Decimal("2000000000000001.49"))).alias("gmv"),
                                roi_text(F.lit(float("-inf"))).alias("roi")).first()
    assert (row.gmv, row.roi) == ("2,000,000,000,000,001", "-infx")
