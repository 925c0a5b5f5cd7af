"""Run any report over a tables folder.

    python -m promolens.plans --list
    python -m promolens.plans bracket_metrics --tables /data/shop              # print it
    python -m promolens.plans campaign_revenue --tables /data/shop --out /data/out/revenue
    python -m promolens.plans category_gmv --tables /data/shop --out /data/out/cat.csv --csv
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from promolens.session import build_session
from promolens.sources.csv import write_csv
from promolens.sources.parquet import write_parquet

MODULES = ("orders", "campaigns", "experiments", "dashboards", "feed", "batch", "refresh", "sql",
           "io", "streams", "curation", "effects", "customers")


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the plan modules taking ``(spark, tables)``."""
    found = {}
    for module_name in MODULES:
        module = importlib.import_module(f"promolens.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "tables"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one report over a tables folder")
    parser.add_argument("report", nargs="?")
    parser.add_argument("--tables", help="folder with the tables as Parquet")
    parser.add_argument("--out", help="write the result here (replacing it) instead of printing")
    parser.add_argument("--csv", action="store_true", help="write CSV with a header, not Parquet")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    known = reports()
    if args.list or not args.report:
        print("\n".join(sorted(known)))
        return 0
    if args.report not in known or not args.tables:
        parser.error(f"unknown report {args.report!r} or missing --tables")
    spark = build_session(f"promolens-{args.report}")
    result = known[args.report](spark, args.tables)
    if args.out:
        (write_csv if args.csv else write_parquet)(result, args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
