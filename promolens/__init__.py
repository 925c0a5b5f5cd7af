"""Pricing and discount effectiveness analytics on Spark.

The package measures how discounts and promotion campaigns affect gross
merchandise value (GMV), order value, conversion and a return-on-discount
proxy.  Everything is expressed as lazy DataFrame plans so that Catalyst can
push filters into scans, prune columns and aggregate partially before any
shuffle.

Layout:

* ``functions``  - column expressions (brackets, pricing, statistics, display text)
* ``operators``  - DataFrame -> DataFrame building blocks (filters, reports,
  campaign joins, experiment statistics, data-quality checks)
* ``sources``    - readers and writers (Parquet, CSV, JDBC, catalog, feed parsing)
* ``plans``      - runnable jobs over a folder of tables (batch report, refresh,
  dashboards, SQL views) and the DuckDB statements used to check them
* ``streaming``  - Structured Streaming versions of the incremental reports
"""

__version__ = "0.1.0"
