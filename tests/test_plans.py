"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from lakegmv import jobs
from lakegmv import schemas as S
from lakegmv.plans import gmv as G
from lakegmv.plans import snapshot as Sn
from lakegmv.plans import state as St
from lakegmv.sources import cdc
from lakegmv.sources import history as H
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_dedup_limits_each_key_before_and_after_the_shuffle(spark):
    logs = cdc.Logs.read(spark, f"{data_root()}/sf0.001")
    text = plan(spark, St.latest_events(logs.purchases, S.PURCHASE))
    assert text.count("WindowGroupLimit (") >= 2
    assert "Exchange" in text


def test_state_join_reuses_the_purchase_partitioning(spark, no_broadcast):
    text = plan(spark, jobs.purchase_state_as_of(spark, f"{data_root()}/sf0.001"))
    exchanges = re.findall(r"Exchange \(\d+\)\n", text)
    # One shuffle per log for deduplication and one to bring the state to the item key.
    assert len(exchanges) == 4
    assert text.count("SortMergeJoin LeftOuter") == 2


def test_backfill_moves_periods_instead_of_the_rows_of_runs(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(H, "append_snapshot", lambda rows, path, clustered=False: written.append((plan(spark, rows), clustered)))
    logs = cdc.Logs.read(spark, f"{data_root()}/sf0.001")
    Sn.backfill_snapshots(spark, logs.purchases, logs.items, logs.extra, jobs.weekly_runs()[:5], scratch)
    [(text, clustered)] = written
    assert clustered  # so they aren't shuffled again before they are written
    assert text.index("Generate (") < text.index("Exchange (")  # the plan begins with its last step


def test_lateness_sorts_short_rows(spark):
    text = plan(spark, jobs.late_arrival_profile(spark, f"{data_root()}/sf0.001"))
    assert "order_date" in text and "release_date" not in text and "purchase_total_value" not in text


def test_history_reads_prune_partitions_and_push_the_knowledge_cut(spark, scratch):
    hist = H.read_snapshots(spark, cdc.table_path(f"{data_root()}/sf0.001", S.SNAPSHOT))
    H.append_snapshot(hist, scratch)
    text = plan(spark, G.gmv_as_of(H.read_snapshots(spark, scratch), dt.date(2021, 1, 31),
                                   dt.date(2021, 1, 1), dt.date(2021, 1, 31)))
    assert re.search(r"PartitionFilters: \[.*transaction_date.*2021-01-01.*2021-01-31", text)
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(snapshot_date,2021-01-31\)", text)


def test_filters_on_the_current_version_stay_above_deduplication(spark):
    text = plan(spark, jobs.top_producers_by_year(spark, f"{data_root()}/sf0.001"))
    assert "TakeOrderedAndProject" in text
    # The release year applies to each purchase's newest version, never to older events.
    assert not re.search(r"PushedFilters: \[[^\n]*release_date", text)
    assert re.search(r"Condition : [^\n]*release_date#\d+ >= 2021-01-01", text)


@pytest.mark.parametrize("name", ["gmv_current_daily", "gmv_from_logs", "purchase_state_as_of",
                                  "top_products_per_producer", "superseded_events", "stale_gmv_purchases",
                                  "gmv_as_of_rebuilt", "constraint_violations", "late_arrival_profile"])
def test_no_python_in_the_plan(spark, name):
    text = plan(spark, getattr(jobs, name)(spark, f"{data_root()}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark):
    text = plan(spark, jobs.quality_counts(spark, f"{data_root()}/sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("purchase_total_value" not in s and "buyer_id" not in s for s in schemas)
