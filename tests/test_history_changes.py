"""Revisions, corrections, forecasts and audits of the history. All events and stored rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakegmv import jobs
from lakegmv import schemas as S
from lakegmv.plans import divergence as Dv
from lakegmv.plans import gmv as G
from lakegmv.plans import revisions as Rv
from lakegmv.plans import snapshot as Sn
from lakegmv.sources import cdc
from lakegmv.sources import history as H
from tests.conftest import data_root
from tests.support import assert_same_rows, spark_rows
from tests.test_semantics import approved, base_logs, extra, history, purchases

D = dt.date
TS = dt.datetime
ORDER, PAID = D(2023, 1, 9), D(2023, 1, 10)


def stored(spark, *rows):
    """Stored rows from (snapshot_date, purchase_id, order_date, value, subsidiary), all approved."""
    return history(spark, [(day, key, order, PAID, "APROVADA", value, sub, order) for day, key, order, value, sub in rows])


def test_a_group_that_vanishes_and_returns_gets_a_new_span(spark):
    first, second, third, fourth = (D(2023, 2, d) for d in (1, 8, 15, 22))
    other = D(2023, 1, 20)
    rows = stored(spark, (first, 1, ORDER, 10.0, "nacional"), (first, 1, ORDER, 10.0, "nacional"),  # a rerun
                  (second, 1, other, 10.0, "nacional"),  # its order date moves away
                  (third, 1, ORDER, 10.0, "nacional"), (third, 2, ORDER, None, None), (fourth, 1, ORDER, 10.0, "nacional"))
    assert_same_rows(spark_rows(Rv.gmv_revisions(rows)), [
        (ORDER, "nacional", first, D(2023, 2, 7), 10.0, 1), (other, "nacional", second, D(2023, 2, 14), 10.0, 1),
        (ORDER, "nacional", third, None, 10.0, 1), (ORDER, None, third, None, None, 1)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revisions_give_what_was_known_on_any_day(spark, folder):
    rows = H.read_snapshots(spark, f"{data_root()}/{folder}/gmv_purchase_snapshot.parquet")
    spans = Rv.gmv_revisions(rows).persist()
    for day in (D(2020, 10, 1), D(2021, 1, 31), D(2021, 7, 7), D(2022, 3, 20), D(2030, 1, 1)):
        known = spans.where((F.col("known_from") <= day) & (F.col("known_until").isNull() | (F.col("known_until") >= day)))
        want = G.gmv_current(rows.where(F.col("snapshot_date") <= day)).drop("last_processed_at")
        assert_same_rows(spark_rows(known.drop("known_from", "known_until")), spark_rows(want))
    spans.unpersist()


def test_corrections_reach_the_history_once(spark, scratch):
    early, late = TS(2023, 1, 12), TS(2023, 1, 20)
    p, i, x = base_logs(
        spark, [approved(k, early, ORDER, PAID) for k in (1, 2, 3, 4, 6)] + [approved(1, late, ORDER, PAID, "REEMBOLSADA"),
                                                                           approved(2, late, D(2023, 1, 8), PAID), approved(4, late, ORDER, None)],
        [dict(prod_item_id=1000 + k, purchase_value=10.0, transaction_datetime=early) for k in (1, 2, 3, 4, 6)]
        + [dict(prod_item_id=1003, purchase_value=12.345, transaction_datetime=late)],
        [dict(purchase_id=k, subsidiary="nacional", transaction_datetime=early) for k in (1, 2, 3, 4, 6)])
    run = D(2023, 1, 13)
    H.append_snapshot(stored(spark, *((run, k, ORDER, 10.0, "nacional") for k in (1, 2, 3, 5, 6)), (run, 4, ORDER, 10.0, "nacional")), scratch)
    before = spark_rows(H.read_snapshots(spark, scratch))
    day = D(2023, 1, 25)
    assert Sn.history_corrections(p, i, x, H.read_snapshots(spark, scratch), D(2023, 1, 15)).isEmpty()
    want = [(day, 1, ORDER, PAID, "REEMBOLSADA", 10.0, "nacional", ORDER), (day, 2, D(2023, 1, 8), PAID, "APROVADA", 10.0, "nacional", D(2023, 1, 8)),
            (day, 3, ORDER, PAID, "APROVADA", 12.35, "nacional", ORDER), (day, 4, ORDER, None, "APROVADA", 10.0, "nacional", ORDER)]
    for _ in range(2):
        Sn.run_history_corrections(p, i, x, day, scratch)
        assert_same_rows(spark_rows(H.read_snapshots(spark, scratch)), before + want)
    after = H.read_snapshots(spark, scratch)
    assert_same_rows(spark_rows(Sn.history_corrections(p, i, x, after, day)), want)
    assert Sn.history_corrections(p, i, x, after, day + dt.timedelta(1)).isEmpty()
    assert {r.purchase_id for r in G.gmv_current(after, retractions=True).select(F.sum("purchase_count").alias("purchase_id")).collect()} == {4}


def test_corrections_of_a_day_that_a_daily_run_stored(spark, scratch):
    """The daily run has marked the day as done and stored the new date of purchase 2. Only the refund is added."""
    p, i, x = base_logs(spark, [approved(1, TS(2023, 1, 20), ORDER, PAID, "REEMBOLSADA"), approved(2, TS(2023, 1, 20), D(2023, 1, 8), PAID)], [],
                        [dict(purchase_id=k, subsidiary="nacional", transaction_datetime=TS(2023, 1, 12)) for k in (1, 2)])
    H.append_snapshot(stored(spark, *((D(2023, 1, 13), k, ORDER, None, "nacional") for k in (1, 2))), scratch)
    day = D(2023, 1, 25)
    assert Sn.run_daily_snapshot(spark, p, i, x, day, scratch)
    Sn.run_history_corrections(p, i, x, day, scratch)
    rows = H.read_snapshots(spark, scratch).where(F.col("snapshot_date") == day).select("purchase_id", "purchase_status")
    assert_same_rows(spark_rows(rows), [(1, "REEMBOLSADA"), (2, "APROVADA")])


def test_instalments_of_purchases_in_gmv(spark):
    at = TS(2023, 1, 12)
    p = purchases(spark, [approved(1, at), approved(2, at), approved(3, at, status="REEMBOLSADA"), approved(4, at)])
    x = extra(spark, [dict(purchase_id=k, subsidiary=s, transaction_datetime=at) for k, s in ((1, "nacional"), (2, "nacional"), (3, "nacional"), (4, None))])
    costs = [(1, 10.005, D(2023, 2, 3)), (1, 10.005, D(2023, 2, 3)), (1, 10.0, D(2023, 2, 28)), (1, 10.0, D(2023, 3, 1)), (2, None, D(2023, 3, 9)),
             (2, 5.0, None), (2, None, D(2023, 4, 1)), (3, 99.0, D(2023, 2, 1)), (4, 99.0, D(2023, 2, 1)), (77, 99.0, D(2023, 2, 1))]
    rows = spark.createDataFrame([(k, 1, 0.5, value, day, at, at.date()) for k, value, day in costs], S.SCHEMAS[S.TRANSACTION_COST])
    assert_same_rows(spark_rows(G.instalments_due(rows, p, x)), [
        (None, "nacional", 5.0, 1, 1), (D(2023, 2, 1), "nacional", 20.01, 2, 1), (D(2023, 3, 1), "nacional", 10.0, 2, 2),
        (D(2023, 4, 1), "nacional", None, 1, 1)], ordered=True)


def spans(spark, *rows):
    """Eligible states from (purchase_id, valid_from, valid_to, order_date, value)."""
    return spark.createDataFrame([(k, a, b, order, order, "APROVADA", value, "nacional") for k, a, b, order, value in rows],
                                 "purchase_id long, valid_from date, valid_to date, order_date date, release_date date, "
                                 "purchase_status string, purchase_value double, subsidiary string")


def test_forecast_grows_a_month_as_earlier_ones_grew(spark):
    jan, feb, mar = D(2023, 1, 5), D(2023, 2, 5), D(2023, 3, 5)
    states = [(1, jan, None, jan, 100.0), (2, D(2023, 2, 10), None, jan, 50.0), (3, D(2023, 3, 10), D(2023, 5, 1), jan, 30.0),
              (4, feb, None, feb, 200.0), (5, D(2023, 3, 2), None, feb, 20.0), (6, mar, None, mar, 10.0)]
    months = [D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1)]
    ends = [D(2023, 1, 31), D(2023, 2, 28), D(2023, 3, 31)]
    got = Rv.gmv_completion_forecast(spans(spark, *states), months)
    # By the end of February one month had grown from 100 to 150. By the end of March two had, from 300 to 370, and one from 150 to 180.
    assert_same_rows(spark_rows(got), [
        (ends[0], months[0], 100.0, 100.0, 150.0, -33.33), (ends[1], months[0], 150.0, 150.0, 150.0, 0.0),
        (ends[1], months[1], 200.0, 300.0, 220.0, 36.36), (ends[2], months[0], 180.0, 180.0, 150.0, 20.0),
        (ends[2], months[1], 220.0, 264.0, 220.0, 20.0), (ends[2], months[2], 10.0, 14.8, 10.0, 48.0)])
    later = Rv.gmv_completion_forecast(spans(spark, *states, (7, D(2023, 4, 1), None, jan, 1e6)), months)
    columns = ["forecast_on", "order_month", "known_gmv", "forecast_gmv"]
    assert_same_rows(spark_rows(later.select(*columns)), spark_rows(got.select(*columns)))
    empty = Rv.gmv_completion_forecast(spans(spark, *states).limit(0), months[:1])
    assert_same_rows(spark_rows(empty), [(ends[0], months[0], 0.0, 0.0, 0.0, None)])


def test_only_differing_branches_are_compared(spark):
    run = D(2023, 2, 1)
    rows = stored(spark, *((run + dt.timedelta(7 * (k % 3)), k, ORDER, 10.0, None if k % 5 else "nacional") for k in range(300)))
    key = F.col("purchase_id")
    other = (rows.where(key != 17).withColumn("purchase_value", F.when(key == 40, 11.0).otherwise(F.col("purchase_value")))
             .withColumn("subsidiary", F.when(key.isin(40, 41), "x").otherwise(F.col("subsidiary")))
             .unionByName(stored(spark, (run, 999, ORDER, 1.0, "nacional"))))
    touched = {(r.snapshot_date, r.branch) for r in Dv.with_branch(rows.unionByName(other)).where(key.isin(17, 40, 41, 999)).collect()}
    assert {tuple(r) for r in Dv.differing_branches(rows, other).collect()} == touched
    assert_same_rows(spark_rows(Dv.differing_rows(rows, other).drop("snapshot_date")), [
        (17, "extra", None, 10.0, None), (40, "changed", "purchase_value,subsidiary", 10.0, 11.0), (41, "changed", "subsidiary", 10.0, 10.0),
        (999, "missing", None, None, 1.0)])


def test_periods_are_compared_like_the_rows_of_their_runs(spark):
    logs = cdc.Logs.read(spark, f"{data_root()}/odd")
    events, days = (logs.purchases, logs.items, logs.extra), jobs.weekly_runs()[::7]
    periods = Sn.eligible_periods(*events, days[-1]).withColumn("transaction_date", F.col("order_date"))
    rows = Sn.snapshot_series(*events, days)
    other = (rows.where("purchase_id % 5 <> 0").withColumn("purchase_value", F.expr("if(purchase_id % 3 = 0, 0, purchase_value)"))
             .unionByName(stored(spark, (days[2], -1, ORDER, 1.0, "nacional"))))
    found = spark_rows(Dv.differing_rows(other, periods, days))
    assert {r[2] for r in found} == {"missing", "extra", "changed"}
    assert_same_rows(found, spark_rows(Dv.differing_rows(other, rows)))


def test_a_history_that_runs_wrote_has_no_divergence(spark):
    logs = cdc.Logs.read(spark, f"{data_root()}/sf0.001")
    days = [D(2021, 3, 7), D(2021, 9, 5), D(2022, 9, 25)]
    rows = Sn.snapshot_series(logs.purchases, logs.items, logs.extra, days)
    again = rows.unionByName(rows.where("purchase_id % 3 = 0"))  # a run that was repeated
    assert Dv.history_divergence(again, logs.purchases, logs.items, logs.extra).isEmpty()
    lost = rows.where(~((F.col("purchase_id") == rows.first().purchase_id) & (F.col("snapshot_date") == days[2])))
    assert [r.difference for r in Dv.history_divergence(lost, logs.purchases, logs.items, logs.extra).collect()] == ["missing"]
    assert Dv.history_divergence(rows.limit(0), logs.purchases, logs.items, logs.extra).isEmpty()


def test_published_tables_keep_their_names(spark):
    """The registered history and the daily one both are ``gmv_purchase_snapshot``, and neither shows the other's rows."""
    root = f"{data_root()}/sf0.001"
    registered, daily = jobs.snapshot_table_register(spark, root), jobs.gmv_daily_snapshot(spark, root)
    counts = [spark.table(f"{d.name}.gmv_purchase_snapshot").count() for d in spark.catalog.listDatabases()
              if spark.catalog.tableExists(f"{d.name}.gmv_purchase_snapshot")]
    assert {registered.count(), daily.count()} <= set(counts)
    assert jobs.snapshot_table_register(spark, root).count() == H.read_snapshots(spark, f"{root}/gmv_purchase_snapshot.parquet").count()
    revisions = jobs.gmv_revision_history(spark, root)
    assert spark.table(f"{jobs.work_database(spark, root)}.gmv_revision_history").count() == revisions.count() > 0


def test_rebuilt_reports_need_one_row_for_each_state(spark):
    """On weekly, irregular, single and missing runs, reports over the last row of each state equal those over all rows."""
    logs = cdc.Logs.read(spark, f"{data_root()}/odd")
    events = (logs.purchases, logs.items, logs.extra)
    weekly = jobs.weekly_runs()
    for days in (weekly, [weekly[3], weekly[9], weekly[60]], weekly[40:41], []):
        rows = Sn.last_rows_of_series(*events, days)
        assert_same_rows(spark_rows(G.gmv_current(rows)), spark_rows(G.gmv_current(Sn.snapshot_series(*events, days))))
    assert Sn.last_rows_of_series(*events, weekly).count() < Sn.snapshot_series(*events, weekly).count() / 5
