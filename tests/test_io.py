"""Round trips through CSV, the catalog and the batch and refresh outputs."""

import datetime as dt
import glob
import os
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolens.operators.campaigns import campaign_labels
from promolens.plans import batch, refresh
from promolens.schema import CAMPAIGNS, PURCHASES, Dataset, conform
from promolens.session import run_dir
from promolens.sources import tables as src
from promolens.sources import warehouse
from promolens.sources.csv import read_csv, write_csv
from promolens.sources.parquet import write_purchases_clustered
from promolens.sources.tables import load_dataset

from .fixtures import tables

# Made-up orders whose text needs quoting or keeps spaces.
AWKWARD = [
    (1, 1, 1, dt.date(2025, 1, 1), 'Home, "Décor"', Decimal("1.50"), 5, Decimal("1.43"), 2140),
    (2, 2, 2, dt.date(2025, 1, 2), "  Pantry ", None, None, Decimal("0.10"), None),
    (3, 3, 3, None, "", Decimal("-2.00"), -5, None, None),
    (4, 4, 4, dt.date(2025, 1, 4), None, Decimal("9999999999.99"), 90, Decimal("0.00"), 7),
    (5, 5, 5, dt.date(2025, 1, 5), "Shoes ", Decimal("3.00"), 0, Decimal("3.00"), 1),
]


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=_order)


def test_csv_keeps_text_and_nulls(spark):
    df = spark.createDataFrame(AWKWARD, PURCHASES)
    path = run_dir(spark, "test-csv")
    write_csv(df, path)
    back = read_csv(spark, path, PURCHASES)
    assert multiset(back) == sorted((tuple(r) for r in AWKWARD), key=_order)


def test_csv_reads_by_header_name_and_float_ids(spark):
    path = run_dir(spark, "test-csv-order")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as out:
        out.write("campaign_id,order_id,order_date\n2140.0,7,2025-01-01\n,8,2025-01-02\n")
    present = StructType([PURCHASES[c] for c in ("order_id", "campaign_id", "order_date")])
    back = read_csv(spark, path, present).collect()
    assert sorted(tuple(r) for r in back) == [(7, 2140, dt.date(2025, 1, 1)), (8, None, dt.date(2025, 1, 2))]
    with pytest.raises(ValueError, match="final_price"):
        read_csv(spark, path, PURCHASES)


def test_missing_columns_are_an_error_but_names_fall_back_to_types(spark):
    tx, camp, _ = tables(spark)
    with pytest.raises(ValueError, match="final_price"):
        conform(tx.drop("final_price"), PURCHASES)
    labels = campaign_labels(conform(camp.drop("name"), CAMPAIGNS)).collect()
    assert sorted(tuple(r) for r in labels) == [(1, "Festival"), (2, "Payday"), (3, "Referral")]


@pytest.mark.parametrize("single_file", [True, False])
def test_empty_export_has_header(spark, single_file):
    df = spark.createDataFrame(AWKWARD, PURCHASES).where("order_id < 0")
    path = run_dir(spark, "test-empty")
    write_csv(df, path, single_file=single_file)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert files
    with open(os.path.join(path, files[0]), encoding="utf-8") as f:
        assert f.read() == ",".join(c.name for c in PURCHASES.fields) + "\n"


def test_warehouse_round_trip(spark):
    tx, camp, exp = tables(spark)
    names = warehouse.save_dataset(spark, Dataset(tx, camp, exp), "spark_catalog", "test_wh",
                                   names={"purchases": "orders_copy"},
                                   location=run_dir(spark, "test-wh"))
    back = warehouse.read_warehouse(spark, "spark_catalog", "test_wh", names["purchases"], "purchases")
    assert multiset(back) == multiset(tx)
    warehouse.save_dataset(spark, Dataset(tx.limit(3), camp, exp), "spark_catalog", "test_wh",
                           names={"purchases": "orders_copy"})
    assert spark.table("spark_catalog.test_wh.orders_copy").count() == 3


def write_tables(spark, folder, with_exposures=True):
    tx, camp, exp = tables(spark)
    tx.write.parquet(f"{folder}/purchases.parquet")
    camp.write.parquet(f"{folder}/campaigns.parquet")
    if with_exposures:
        exp.write.parquet(f"{folder}/exposures.parquet")


def test_load_dataset_with_and_without_exposures(spark):
    folder = run_dir(spark, "test-load")
    write_tables(spark, folder, with_exposures=False)
    data = load_dataset(spark, folder)
    assert data.exposures is None and data.purchases.count() == 8
    with pytest.raises(AnalysisException):
        load_dataset(spark, folder, require_exposures=True)
    with pytest.raises(AnalysisException):
        load_dataset(spark, run_dir(spark, "test-nothing"))


def test_batch_outputs_are_replaced(spark):
    folder = run_dir(spark, "test-batch-in")
    write_tables(spark, folder)
    out = run_dir(spark, "test-batch-out")
    first = {r["output"]: r["rows"] for r in batch.run_batch(spark, folder, out).collect()}
    second = {r["output"]: r["rows"] for r in batch.run_batch(spark, folder, out).collect()}
    assert first == second == {"agg_by_discount_bracket": 5, "agg_by_campaign": 3,
                               "exposures_by_campaign_bracket": 6}
    brackets = spark.read.parquet(f"{out}/agg_by_discount_bracket")
    assert brackets.agg(F.sum("orders")).collect()[0][0] == 8


def test_batch_requires_exposures(spark):
    folder = run_dir(spark, "test-batch-noexp")
    write_tables(spark, folder, with_exposures=False)
    with pytest.raises(AnalysisException):
        batch.run_batch(spark, folder, run_dir(spark, "test-batch-noexp-out"))


def test_batch_command_line(spark):
    folder = run_dir(spark, "test-cli-in")
    write_tables(spark, folder)
    out = run_dir(spark, "test-cli-out")
    assert batch.main(["--input_dir", folder, "--output_dir", out]) == 0
    assert spark.read.parquet(f"{out}/agg_by_campaign").count() == 3


def test_refresh_switches_slots_and_serves_whole_tables(spark, sf0001):
    target = run_dir(spark, "test-refresh")
    data = load_dataset(spark, sf0001)
    first = {r["table_name"]: r["rows"] for r in refresh.refresh(spark, data, target).collect()}
    slots = refresh.current_slots(spark, target)
    second = {r["table_name"]: r["rows"] for r in refresh.refresh(spark, data, target).collect()}
    assert first == second
    assert refresh.current_slots(spark, target) != slots
    served = refresh.read_current(spark, target, "purchases")
    assert multiset(served.drop("order_month")) == multiset(data.purchases)
    assert multiset(refresh.read_current(spark, target, "exposures")) == multiset(data.exposures)


def test_refresh_without_exposures_serves_none(spark):
    target = run_dir(spark, "test-refresh-absent")
    tx, camp, exp = tables(spark)
    refresh.refresh(spark, Dataset(tx, camp, exp), target)
    assert load_dataset(spark, target, "serving").exposures.count() == 6
    refresh.refresh(spark, Dataset(tx.limit(5), camp), target)
    served = load_dataset(spark, target, "serving")
    assert served.purchases.count() == 5 and served.exposures is None
    refresh.refresh(spark, Dataset(tx, camp, exp), target)
    assert load_dataset(spark, target, "serving").exposures.count() == 6


def test_refresh_order_does_not_follow_the_clock(spark, monkeypatch):
    target = run_dir(spark, "test-refresh-clock")
    tx, camp, exp = tables(spark)
    refresh.refresh(spark, Dataset(tx, camp, exp), target)
    behind = SimpleNamespace(now=lambda tz: dt.datetime(2001, 1, 1, tzinfo=tz))
    monkeypatch.setattr(refresh, "dt", SimpleNamespace(datetime=behind, timezone=dt.timezone))
    refresh.refresh(spark, Dataset(tx.limit(3), camp, exp), target)
    assert refresh.read_current(spark, target, "purchases").count() == 3


def test_clustered_files_are_sorted_by_campaign(spark, sf0001):
    path = run_dir(spark, "test-sorted")
    write_purchases_clustered(src.purchases(spark, sf0001), path, partitions=3)
    files = glob.glob(f"{path}/order_month=*/*.parquet")
    assert files
    for file in files:
        ids = pq.ParquetFile(file).read(["campaign_id"])["campaign_id"].to_pylist()
        assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))


def test_refresh_stopped_part_way_keeps_old_tables(spark, sf0001):
    target = run_dir(spark, "test-refresh-stop")
    data = load_dataset(spark, sf0001)
    refresh.refresh(spark, data, target)
    live = refresh.current_slots(spark, target)
    spare = {t: "b" if s == "a" else "a" for t, s in live.items()}
    # A refresh that died after writing half of one spare slot.
    data.purchases.limit(10).write.mode("overwrite").parquet(
        refresh.slot_path(target, "purchases", spare["purchases"]))
    assert refresh.read_current(spark, target, "purchases").count() == data.purchases.count()
    refresh.refresh(spark, data, target)
    assert refresh.read_current(spark, target, "purchases").count() == data.purchases.count()


def test_clustered_layout_prunes_months(spark, sf0001, capsys):
    target = run_dir(spark, "test-layout")
    refresh.refresh(spark, load_dataset(spark, sf0001), target)
    served = refresh.read_current(spark, target, "purchases")
    from promolens.operators.filters import filter_dates
    march = filter_dates(served, "2025-03-01", "2025-03-31")
    capsys.readouterr()
    march.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(order_month" in plan
    expected = filter_dates(src.purchases(spark, sf0001), "2025-03-01", "2025-03-31")
    assert multiset(march.drop("order_month")) == multiset(expected)
    files = [f for f in os.listdir(refresh.slot_path(target, "purchases",
                                                     refresh.current_slots(spark, target)["purchases"]))]
    assert any(f.startswith("order_month=2025-03") for f in files)


def test_batch_reads_csv_under_other_names(spark):
    tx, camp, exp = tables(spark)
    folder = run_dir(spark, "test-batch-csv")
    write_csv(tx, f"{folder}/transactions.csv")
    write_csv(camp, f"{folder}/campaigns.csv")
    write_csv(exp, f"{folder}/exposures.csv")
    out = run_dir(spark, "test-batch-csv-out")
    assert batch.main(["--input_dir", folder, "--output_dir", out, "--format", "csv",
                       "--name", "purchases=transactions"]) == 0
    got = spark.read.parquet(f"{out}/agg_by_discount_bracket").collect()
    assert sum(r["orders"] for r in got) == 8


@pytest.mark.parametrize("name", ["purchases", "campaigns", "exposures"])
def test_csv_round_trip_of_odd_tables(spark, odd, name):
    from promolens.schema import SCHEMAS
    df = src.read_table(spark, odd, name)
    path = run_dir(spark, f"test-csv-{name}")
    write_csv(df, path)
    assert multiset(read_csv(spark, path, SCHEMAS[name])) == multiset(df)


def test_dashboards_read_the_serving_layout(spark, sf0001, capsys):
    from promolens.operators import dashboards
    from promolens.operators.filters import Filters
    target = run_dir(spark, "test-serving")
    refresh.refresh(spark, load_dataset(spark, sf0001), target)
    served = load_dataset(spark, target, "serving")
    state = Filters(start="2025-03-01", end="2025-05-31", categories=["Shoes", "Apparel"])
    report = dashboards.dashboard_report(served.purchases, served.exposures, state)
    capsys.readouterr()
    report.explain()
    assert "PartitionFilters: [isnotnull(order_month" in capsys.readouterr().out
    source = load_dataset(spark, sf0001)
    expected = dashboards.dashboard_report(source.purchases, source.exposures, state)
    assert multiset(report) == multiset(expected)
    without_exposures = run_dir(spark, "test-serving-empty")
    with pytest.raises(AnalysisException):
        load_dataset(spark, without_exposures, "serving")


def test_report_command_line(spark, sf0001):
    from promolens.plans.__main__ import main, reports
    known = reports()
    assert {"bracket_metrics", "campaign_revenue", "streaming_kpis"} <= set(known)
    assert "jdbc_round_trip" not in known
    out = run_dir(spark, "test-report-cli")
    assert main(["campaign_revenue", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == src.campaigns(spark, sf0001).count()
