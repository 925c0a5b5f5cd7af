"""Run a streaming report or the feed ingest until stopped.

    python -m promolens.streaming report bracket_metrics --source /landing/purchases \\
        --result /serving/bracket_metrics --checkpoint /checkpoints/bracket_metrics --every "1 minute"
    python -m promolens.streaming ingest --source /landing/feed --typed /serving/feed_typed \\
        --quarantine /serving/feed_quarantine --checkpoint /checkpoints/feed --every "5 minutes"

``--once`` processes the files present now and exits (for scheduled runs).
"""

from __future__ import annotations

import argparse
import sys

from promolens.session import build_session
from promolens.streaming.feed import start_feed_ingest
from promolens.streaming.reports import DEFAULT_FILES_PER_TRIGGER, REPORTS, read_arriving, start_report
from promolens.schema import PURCHASE_FEED


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Streaming reports over landing folders")
    sub = parser.add_subparsers(dest="job", required=True)
    rep = sub.add_parser("report", help="keep one report current")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--result", required=True)
    ing = sub.add_parser("ingest", help="parse landed order lines")
    ing.add_argument("--typed", required=True)
    ing.add_argument("--quarantine", required=True)
    for p in (rep, ing):
        p.add_argument("--source", required=True, help="landing folder of Parquet files")
        p.add_argument("--checkpoint", required=True, help="shared checkpoint folder")
        p.add_argument("--every", default="1 minute", help="trigger interval")
        p.add_argument("--once", action="store_true", help="process what is there, then stop")
        p.add_argument("--files-per-batch", type=int, default=DEFAULT_FILES_PER_TRIGGER)
    args = parser.parse_args(argv)
    spark = build_session(f"promolens-stream-{args.job}")
    interval = None if args.once else args.every
    if args.job == "report":
        schema, totals_of, finish = REPORTS[args.name]
        stream = read_arriving(spark, args.source, schema, args.files_per_batch)
        query = start_report(totals_of(stream), finish, args.result, args.checkpoint,
                             available_now=args.once, processing_time=interval)
    else:
        stream = read_arriving(spark, args.source, PURCHASE_FEED, args.files_per_batch)
        query = start_feed_ingest(stream, args.typed, args.quarantine, args.checkpoint,
                                  available_now=args.once, processing_time=interval)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
