"""Streaming reports: files arrive in batches, the job stops and resumes."""

import os

import pytest

from promolens.operators import experiments as exp_ops
from promolens.operators import reports
from promolens.session import run_dir
from promolens.sources import tables as src
from promolens.sources.feed import split_feed
from promolens.streaming.feed import read_ingested, read_quarantine, run_feed_ingest
from promolens.sources.versions import version_path
from promolens.streaming.reports import read_report, run_report

from .compare import assert_same, rows_of_spark


def land_in_files(df, folder, pieces):
    """Write ``df`` as ``pieces`` files into ``folder`` (appending)."""
    df.repartition(pieces).write.mode("append").parquet(folder)


@pytest.mark.parametrize("report,table,batch_fn", [
    ("bracket_metrics", "purchases", reports.bracket_metrics),
    ("campaign_gmv", "purchases", reports.campaign_gmv),
    ("kpis", "purchases", reports.kpis),
    ("conversion_by_campaign_bracket", "exposures", exp_ops.conversion_by_campaign_bracket),
])
def test_restart_neither_loses_nor_double_counts(spark, sf0001, report, table, batch_fn):
    whole = src.read_table(spark, sf0001, table)
    first, second = whole.randomSplit([0.6, 0.4], seed=7)
    work = run_dir(spark, f"test-stream-{report}")
    landing, result, checkpoint = f"{work}/landing", f"{work}/result", f"{work}/checkpoint"
    land_in_files(first, landing, 3)
    run_report(spark, report, landing, result, checkpoint, max_files_per_trigger=1)
    # The job stops; more files land, including some rows again (a re-sent
    # file counts again, as in the batch report); then it resumes.
    land_in_files(second, landing, 2)
    resent = second.limit(50)
    land_in_files(resent, landing, 1)
    out = run_report(spark, report, landing, result, checkpoint, max_files_per_trigger=2)
    expected = batch_fn(whole.unionByName(resent))
    assert_same(rows_of_spark(out.select(*expected.columns)), rows_of_spark(expected), expected.columns)


def test_feed_ingest_exactly_once(spark, sf0001):
    feed = src.purchase_feed(spark, sf0001)
    first, second = feed.randomSplit([0.5, 0.5], seed=3)
    work = run_dir(spark, "test-stream-feed")
    landing = f"{work}/landing"
    land_in_files(first, landing, 2)
    run_feed_ingest(spark, landing, f"{work}/typed", f"{work}/quarantine", f"{work}/checkpoint")
    land_in_files(second, landing, 2)
    typed = run_feed_ingest(spark, landing, f"{work}/typed", f"{work}/quarantine",
                            f"{work}/checkpoint", max_files_per_trigger=1)
    good, bad = split_feed(feed)
    assert_same(rows_of_spark(typed), rows_of_spark(good))
    assert_same(rows_of_spark(read_quarantine(spark, f"{work}/quarantine")), rows_of_spark(bad))
    again = run_feed_ingest(spark, landing, f"{work}/typed", f"{work}/quarantine", f"{work}/checkpoint")
    assert again.count() == good.count()
    assert read_ingested(spark, f"{work}/typed").count() == good.count()


def test_new_checkpoint_adds_to_earlier_feed_output(spark, sf0001):
    feed = src.purchase_feed(spark, sf0001)
    work = run_dir(spark, "test-stream-feed-twice")
    for job in ("first", "second"):
        land_in_files(feed, f"{work}/{job}", 1)
        typed = run_feed_ingest(spark, f"{work}/{job}", f"{work}/typed", f"{work}/quarantine",
                                f"{work}/checkpoint-{job}")
    good, bad = split_feed(feed)
    assert typed.count() == 2 * good.count()
    assert read_quarantine(spark, f"{work}/quarantine").count() == 2 * bad.count()


def test_unfinished_version_leaves_the_report_readable(spark, sf0001):
    work = run_dir(spark, "test-stream-unfinished")
    land_in_files(src.purchases(spark, sf0001), f"{work}/landing", 3)
    out = run_report(spark, "kpis", f"{work}/landing", f"{work}/kpis", f"{work}/ck", max_files_per_trigger=1)
    expected = rows_of_spark(out)
    os.makedirs(version_path(f"{work}/kpis", 4))      # a version that was never finished
    assert rows_of_spark(read_report(spark, f"{work}/kpis")) == expected


def test_reader_keeps_its_report_while_batches_go_on(spark, sf0001):
    work = run_dir(spark, "test-stream-reader")
    land_in_files(src.purchases(spark, sf0001), f"{work}/landing", 1)
    reader = run_report(spark, "kpis", f"{work}/landing", f"{work}/kpis", f"{work}/ck")
    before = src.purchases(spark, sf0001).count()
    src.purchases(spark, sf0001).repartition(6).write.mode("append").parquet(f"{work}/landing")
    latest = run_report(spark, "kpis", f"{work}/landing", f"{work}/kpis", f"{work}/ck", max_files_per_trigger=1)
    assert reader.first()["orders"] == before and latest.first()["orders"] == 2 * before


def test_command_line_once(spark, sf0001):
    from promolens.streaming.__main__ import main
    work = run_dir(spark, "test-stream-cli")
    land_in_files(src.purchases(spark, sf0001), f"{work}/landing", 2)
    assert main(["report", "kpis", "--source", f"{work}/landing", "--result", f"{work}/kpis",
                 "--checkpoint", f"{work}/ck", "--once"]) == 0
    got = read_report(spark, f"{work}/kpis")
    expected = reports.kpis(src.purchases(spark, sf0001))
    assert_same(rows_of_spark(got), rows_of_spark(expected), expected.columns)
