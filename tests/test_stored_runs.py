"""Reports on stored runs and on the logs' quality, with answers worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from lakegmv import schemas as S
from lakegmv.plans import gmv as G
from lakegmv.plans import history as Hr
from lakegmv.plans import quality as Q
from tests.support import assert_same_rows, spark_rows
from tests.test_semantics import approved, extra, history, items, purchases

D = dt.date
TS = dt.datetime
FIRST, SECOND = D(2021, 3, 7), D(2021, 3, 14)


@pytest.fixture(scope="module")
def runs(spark):
    """Two runs: the first holds purchase 1 twice, the second two versions of purchase 5."""
    def row(run, purchase, value, subsidiary="nacional", order=D(2021, 3, 2), release=D(2021, 3, 3), status="APROVADA", day=None):
        return run, purchase, order, release, status, value, subsidiary, day or order

    return history(spark, [
        row(FIRST, 1, 10.0), row(FIRST, 1, 10.0), row(FIRST, 2, 20.0, "internacional"), row(FIRST, 3, None),
        row(FIRST, 4, 30.0, order=D(2021, 4, 1), status="REEMBOLSADA", day=D(2021, 3, 31)),
        row(SECOND, 1, 12.5), row(SECOND, 2, 20.0, release=D(2021, 3, 9)), row(SECOND, 3, None),
        row(SECOND, 5, 1.005, "internacional"), row(SECOND, 5, 2.0, "internacional"),
    ]).cache()


def test_changes_name_every_field_that_differs(runs):
    """Equal states, NULL values among them, are no change."""
    assert_same_rows(spark_rows(Hr.purchase_changes_between_snapshots(runs)), [
        (1, SECOND, FIRST, ["purchase_value"], 10.0, 12.5),
        (2, SECOND, FIRST, ["release_date", "subsidiary"], 20.0, 20.0)])


@pytest.mark.parametrize("threshold, shifted", [(0.3, True), (0.5, False)])
def test_a_run_is_compared_with_the_one_before(runs, threshold, shifted):
    assert_same_rows(spark_rows(Hr.run_anomalies(runs, threshold)), [(SECOND, FIRST, 1.0, 34.5 / 60, False, shifted)])


def test_copies_are_told_from_versions(runs):
    assert_same_rows(spark_rows(Hr.duplicate_snapshot_rows(runs)), [(FIRST, 1, 2, 1), (SECOND, 5, 2, 2)])


def test_every_broken_promise_of_the_history_is_counted(runs):
    assert dict(spark_rows(Hr.snapshot_integrity_checks(runs))) == {
        "rerun_duplicates": 2, "rerun_conflicts": 1, "partition_mismatch": 1, "not_eligible": 1, "value_missing": 2,
        "value_not_rounded": 1}
    assert set(dict(spark_rows(Hr.snapshot_integrity_checks(runs.limit(0)))).values()) == {0}


def test_shares_of_subsidiaries_count_each_purchase_once(runs):
    assert_same_rows(spark_rows(Hr.subsidiary_distribution(runs)), [("nacional", 3, 0.75), ("internacional", 1, 0.25)])
    assert_same_rows(spark_rows(Hr.subsidiary_distribution(runs, FIRST)), [("nacional", 3, 0.75), ("internacional", 1, 0.25)])


def test_scheduled_days_without_rows_are_missing(runs):
    calendar = [D(2021, 3, 21), SECOND, FIRST, D(2021, 2, 28), D(2021, 3, 21)]
    assert spark_rows(Hr.missing_snapshot_runs(runs, calendar)) == [(D(2021, 2, 28),), (D(2021, 3, 21),)]


def test_months_add_the_newest_rows(runs):
    """A purchase that later runs lack keeps its last row."""
    assert_same_rows(spark_rows(G.gmv_current_monthly(runs)), [
        (D(2021, 3, 1), "nacional", 32.5, 3), (D(2021, 3, 1), "internacional", 2.0, 1), (D(2021, 4, 1), "nacional", 30.0, 1)])


@pytest.fixture(scope="module")
def logs(spark):
    return {
        S.PURCHASE: purchases(spark, [
            approved(1, TS(2021, 3, 5)), approved(None, TS(2021, 3, 8)), approved(2, TS(2021, 3, 8)),
            approved(3, TS(2021, 3, 8)), approved(3, TS(2021, 3, 9), status="REEMBOLSADA")]),
        S.PRODUCT_ITEM: items(spark, [
            dict(prod_item_id=1001, purchase_value=5.555, transaction_datetime=TS(2021, 3, 5)),
            dict(prod_item_id=1001, purchase_value=0.0, transaction_datetime=TS(2021, 3, 14, 23))]),
        S.EXTRA_INFO: extra(spark, [
            dict(purchase_id=k, subsidiary="nacional", transaction_datetime=TS(2021, 3, 10)) for k in (1, 3)]),
    }


def test_each_run_sees_what_arrived_by_its_day(logs):
    """A log without arrivals by then has no row."""
    assert_same_rows(spark_rows(Q.validation_counts_by_run(logs, [SECOND, FIRST])), [
        (FIRST, S.PURCHASE, 1, 1, 0, 0.0), (SECOND, S.PURCHASE, 5, 4, 1, 20.0),
        (FIRST, S.PRODUCT_ITEM, 1, 1, 0, 0.0), (SECOND, S.PRODUCT_ITEM, 2, 1, 1, 50.0),
        (SECOND, S.EXTRA_INFO, 2, 2, 0, 0.0)])


def test_indicators_count_purchases_by_their_current_state(logs):
    """Purchase 2 has no subsidiary, and 3 was refunded."""
    assert_same_rows(spark_rows(Q.business_indicators(logs)), [(3, 2, 1, 2, 5.56)])
    assert_same_rows(spark_rows(Q.business_indicators(logs, D(2021, 3, 8))), [(3, 3, 0, 3, None)])


def test_nulls_are_counted_where_values_are_required(spark, logs):
    costs = spark.createDataFrame([], S.SCHEMAS[S.TRANSACTION_COST])
    counts = {(table, column): (nulls, rows) for table, column, nulls, rows in
              spark_rows(Q.required_null_counts({**logs, S.TRANSACTION_COST: costs}))}
    assert set(counts) == {(t, c) for t in S.SOURCE_TABLES for c in S.REQUIRED_COLUMNS[t]}
    assert {place: n for place, n in counts.items() if n[0]} == {(S.PURCHASE, "purchase_id"): (1, 5)}
    assert {n for (table, _), n in counts.items() if table == S.TRANSACTION_COST} == {(0, 0)}
