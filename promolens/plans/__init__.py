"""Runnable reports and jobs over a folder of tables.

Each public function takes ``(spark, tables)``, where ``tables`` is a folder
holding ``purchases``, ``campaigns``, ``exposures`` and ``purchase_feed`` as
Parquet, and returns a DataFrame.  Parameterised reports run with their
documented defaults or with the example dashboard state in
``promolens.plans.state``.  Next to most reports sits a DuckDB statement
(``*_SQL``) over tables registered under the same names; the tests use it
as an independent statement of what the report returns.
"""
