"""The SQL box and the saved report views."""

import pytest

from promolens.operators import reports
from promolens.plans import sql
from promolens.session import run_dir
from promolens.sources import tables as src

from .compare import assert_same, rows_of_spark


def test_accepts_queries(spark, sf0001):
    df = sql.run_readonly_sql(spark, sf0001, "WITH t AS (SELECT campaign_id FROM campaigns) "
                                             "SELECT count(*) AS n FROM t;")
    assert df.collect()[0]["n"] == src.campaigns(spark, sf0001).count()
    ordered = sql.run_readonly_sql(spark, sf0001, "SELECT * FROM bracket_summary ORDER BY 1")
    assert [r[0] for r in ordered.collect()] == sorted(r[0] for r in ordered.collect())


@pytest.mark.parametrize("text", ["SELECT count(*) AS n FROM purchases; -- all orders", "SELECT count(*) AS n FROM purchases -- all;",
                                  "/* all */ SELECT count(*) AS n FROM purchases ; /* that; is */ ;\n"])
def test_comments_may_follow_the_query(spark, sf0001, text):
    assert sql.run_readonly_sql(spark, sf0001, text).first()["n"] == src.purchases(spark, sf0001).count()


def test_literal_that_looks_like_the_end_stays(spark, sf0001):
    assert sql.run_readonly_sql(spark, sf0001, "SELECT '; -- ' AS a").first()["a"] == "; -- "


@pytest.mark.parametrize("text", [
    "DROP TABLE purchases", "INSERT INTO purchases SELECT * FROM purchases",
    "SET spark.sql.shuffle.partitions = 1", "SELECT 1; DROP VIEW purchases", "",
    "CREATE TABLE x AS SELECT 1", "DELETE FROM purchases",
])
def test_rejects_statements(spark, sf0001, text):
    with pytest.raises(sql.ReadOnlyViolation):
        sql.run_readonly_sql(spark, sf0001, text)


def test_views_equal_the_operators(spark, sf001):
    sql.register_report_views(spark, sf001)
    tx, camp = src.purchases(spark, sf001), src.campaigns(spark, sf001)
    pairs = {
        "bracket_summary": reports.bracket_summary(tx),
        "bracket_roi": reports.bracket_roi(tx),
        "campaign_revenue": reports.campaign_revenue(camp, tx),
        "campaign_gmv": reports.campaign_gmv(tx),
        "category_gmv": reports.category_gmv(tx),
    }
    for name, expected in pairs.items():
        assert_same(rows_of_spark(spark.table(name)), rows_of_spark(expected), expected.columns)


def test_views_see_tables_at_query_time(spark, sf0001):
    folder = run_dir(spark, "test-views")
    tx = src.purchases(spark, sf0001)
    tx.write.parquet(f"{folder}/purchases.parquet")
    src.campaigns(spark, sf0001).write.parquet(f"{folder}/campaigns.parquet")
    src.exposures(spark, sf0001).write.parquet(f"{folder}/exposures.parquet")
    sql.register_report_views(spark, folder)
    before = spark.table("campaign_gmv").agg({"orders": "sum"}).collect()[0][0]
    tx.limit(5).write.mode("append").parquet(f"{folder}/purchases.parquet")
    after = spark.table("campaign_gmv").agg({"orders": "sum"}).collect()[0][0]
    assert after == before + 5
