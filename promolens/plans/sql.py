"""SQL access: the saved reports as named views, and a read-only SQL box."""

from __future__ import annotations

import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from promolens.schema import SCHEMAS, Dataset
from promolens.sources.tables import table_path

BASE_TABLES = ("purchases", "campaigns", "exposures")

# Plain bracket rule, in Spark SQL.
_BRACKET = """CASE WHEN discount_percent = 0 THEN '0%'
  WHEN discount_percent BETWEEN 1 AND 10 THEN '1-10%'
  WHEN discount_percent BETWEEN 11 AND 20 THEN '11-20%'
  WHEN discount_percent BETWEEN 21 AND 30 THEN '21-30%'
  ELSE '31-50%' END"""

# The saved reports and BI charts, as Spark SQL over the base views.
REPORT_VIEWS = {
    "bracket_summary": f"""
SELECT {_BRACKET} AS discount_bracket, count(*) AS orders, sum(final_price) AS gmv,
       try_divide(CAST(sum(final_price) AS DOUBLE), CAST(count(final_price) AS DOUBLE)) AS aov
FROM purchases GROUP BY 1""",
    "bracket_roi": f"""
SELECT bracket, orders, gmv_per_order, discount_per_order,
       CASE WHEN discount_per_order <> 0
            THEN (gmv_per_order - discount_per_order) / discount_per_order END AS roi_proxy
FROM (SELECT {_BRACKET} AS bracket, count(*) AS orders,
             try_divide(CAST(sum(final_price) AS DOUBLE), CAST(count(final_price) AS DOUBLE))
               AS gmv_per_order,
             try_divide(CAST(sum(original_price - final_price) AS DOUBLE),
                        CAST(count(original_price - final_price) AS DOUBLE)) AS discount_per_order
      FROM purchases GROUP BY 1) t""",
    "campaign_revenue": """
SELECT c.campaign_id, c.campaign_type, c.start_date, c.end_date,
       coalesce(t.orders, 0) AS orders, t.gmv,
       CASE WHEN t.n > 0 THEN
         signum(t.s) * CAST((200 * abs(t.s) + t.n) div (2 * t.n) AS DOUBLE) / 100.0
       END AS avg_discount_pct
FROM campaigns c LEFT JOIN (
  SELECT campaign_id, count(order_id) AS orders, sum(final_price) AS gmv,
         CAST(sum(discount_percent) AS DECIMAL(38,0)) AS s,
         CAST(count(discount_percent) AS DECIMAL(38,0)) AS n
  FROM purchases WHERE campaign_id IS NOT NULL GROUP BY campaign_id) t
  ON c.campaign_id = t.campaign_id""",
    "campaign_gmv": """
SELECT campaign_id, sum(final_price) AS gmv, count(*) AS orders
FROM purchases GROUP BY campaign_id""",
    "category_gmv": """
SELECT category, count(*) AS orders, sum(final_price) AS gmv
FROM purchases WHERE discount_percent BETWEEN 11 AND 20 GROUP BY category""",
}


def _typed_select(name: str, source: str) -> str:
    cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                     for f in SCHEMAS[name].fields)
    return f"SELECT {cols} FROM {source}"


def register_tables(spark: SparkSession, tables: str | Dataset) -> None:
    """Register ``purchases``, ``campaigns`` and ``exposures`` as temporary views.

    From a folder, each view is SQL text over the Parquet path, so every
    query re-lists the files and sees the data as it is at query time.
    """
    if isinstance(tables, Dataset):
        for name, df in tables.tables().items():
            df.createOrReplaceTempView(name)
        return
    for name in BASE_TABLES:
        source = f"parquet.`{table_path(tables, name)}`"
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {_typed_select(name, source)}")


def register_report_views(spark: SparkSession, tables: str | Dataset) -> list[str]:
    """Register the base tables and the five saved reports as views; the
    report views are SQL text, evaluated afresh by every query."""
    register_tables(spark, tables)
    for name, text in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return list(REPORT_VIEWS)


# Semicolons, comments and white space that end a text.
_AFTER_QUERY = re.compile(r"(?s)(?:;|\s|--[^\n]*(?:\n|\Z)|/\*(?:(?!\*/).)*\*/)+\Z")


class ReadOnlyViolation(ValueError):
    """Raised when SQL box text is not a single query."""


def run_readonly_sql(spark: SparkSession, tables: str | Dataset, text: str) -> DataFrame:
    """Run one user query over the unfiltered tables and the report views.

    The text is wrapped as ``SELECT * FROM (<text>)``, which Spark's parser
    accepts only for a query (CTEs and ORDER BY included); DDL, DML, SET and
    multiple statements are rejected.  A final semicolon may be followed by a comment.  This prevents accidents; it is not a
    security boundary.
    """
    if not _AFTER_QUERY.fullmatch(text):
        register_report_views(spark, tables)
        # The text as given first: what looks like its end may lie inside a literal.
        for body in dict.fromkeys((text, _AFTER_QUERY.sub("", text))):
            try:
                return spark.sql(f"SELECT * FROM (\n{body}\n)")
            except ParseException as error:
                refused = error
        raise ReadOnlyViolation(f"only queries are accepted: {refused}") from refused
    raise ReadOnlyViolation("the SQL box accepts exactly one query")


DEFAULT_QUERY = ("SELECT discount_percent, COUNT(*) AS orders FROM purchases "
                 "GROUP BY discount_percent ORDER BY discount_percent")

READONLY_SQL_SQL = """
SELECT discount_percent, count(*) AS orders FROM purchases GROUP BY 1 ORDER BY 1"""

REGISTER_REPORT_VIEWS_SQL = """
SELECT 'bracket_summary' AS view_name, count(DISTINCT CASE WHEN discount_percent = 0 THEN '0%'
  WHEN discount_percent BETWEEN 1 AND 10 THEN '1-10%' WHEN discount_percent BETWEEN 11 AND 20 THEN '11-20%'
  WHEN discount_percent BETWEEN 21 AND 30 THEN '21-30%' ELSE '31-50%' END) AS rows FROM purchases
UNION ALL SELECT 'bracket_roi', count(DISTINCT CASE WHEN discount_percent = 0 THEN '0%'
  WHEN discount_percent BETWEEN 1 AND 10 THEN '1-10%' WHEN discount_percent BETWEEN 11 AND 20 THEN '11-20%'
  WHEN discount_percent BETWEEN 21 AND 30 THEN '21-30%' ELSE '31-50%' END) FROM purchases
UNION ALL SELECT 'campaign_revenue', count(*) FROM campaigns
UNION ALL SELECT 'campaign_gmv', count(*) FROM (SELECT DISTINCT campaign_id FROM purchases) g
UNION ALL SELECT 'category_gmv', count(*) FROM (SELECT DISTINCT category FROM purchases
                                                WHERE discount_percent BETWEEN 11 AND 20) c"""


def register_report_views_query(spark: SparkSession, tables: str) -> DataFrame:
    """Registers the views over ``tables`` and counts the rows each gives."""
    names = register_report_views(spark, tables)
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}") for n in names]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def readonly_sql(spark: SparkSession, tables: str) -> DataFrame:
    """The SQL box's default query: orders per discount percent."""
    return run_readonly_sql(spark, tables, DEFAULT_QUERY)
