"""Reports with answers worked out by hand. All events and stored rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.operators.topn import rank_in_bands, rank_within
from lakegmv.plans import history as Hr
from lakegmv.plans import quality as Q
from lakegmv.plans import snapshot as Sn
from lakegmv.plans import state as St
from lakegmv.sources import cdc
from lakegmv.sources import history as H
from tests.conftest import data_root
from tests.support import assert_same_rows, spark_rows
from tests.test_semantics import approved, base_logs, extra, history, items, purchases

D = dt.date
TS = dt.datetime


def by_table(p, i, x):
    return {S.PURCHASE: p, S.PRODUCT_ITEM: i, S.EXTRA_INFO: x}


def test_state_periods_follow_every_change(spark):
    order, paid = D(2023, 1, 9), D(2023, 1, 14)
    p, i, x = base_logs(
        spark,
        [approved(1, TS(2023, 1, 10), order, None, "INICIADA"), approved(1, TS(2023, 1, 15), order, paid),
         approved(1, TS(2023, 1, 17), order, paid), approved(1, TS(2023, 2, 1), order, paid, "REEMBOLSADA")],
        [dict(prod_item_id=1001, purchase_value=v, transaction_datetime=t)
         for v, t in ((50.0, TS(2023, 1, 12)), (60.0, TS(2023, 1, 20)), (-1.0, TS(2023, 1, 25)))],
        [dict(purchase_id=1, subsidiary="nacional", transaction_datetime=TS(2023, 1, 15))])
    assert_same_rows(spark_rows(Sn.purchase_state_periods(p, i, x)), [
        (1, D(2023, 1, 10), D(2023, 1, 11), order, None, "INICIADA", None, None),
        (1, D(2023, 1, 12), D(2023, 1, 14), order, None, "INICIADA", 50.0, None),
        (1, D(2023, 1, 15), D(2023, 1, 19), order, paid, "APROVADA", 50.0, "nacional"),
        (1, D(2023, 1, 20), D(2023, 1, 31), order, paid, "APROVADA", 60.0, "nacional"),
        (1, D(2023, 2, 1), None, order, paid, "REEMBOLSADA", 60.0, "nacional")])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_state_periods_give_the_state_of_any_day(spark, folder):
    logs = cdc.Logs.read(spark, f"{data_root()}/{folder}")
    periods = Sn.purchase_state_periods(logs.purchases, logs.items, logs.extra).persist()
    fields = ["purchase_id", "order_date", "release_date", "purchase_status", "purchase_value", "subsidiary"]
    for day in (D(2020, 12, 1), D(2021, 6, 30), D(2022, 10, 5)):
        covering = periods.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day)))
        state = St.purchase_state(logs.purchases, logs.items, logs.extra, day)
        assert_same_rows(spark_rows(covering.select(*fields)),
                         spark_rows(state.withColumn("purchase_value", F.round("purchase_value", 2)).select(*fields)))
    periods.unpersist()


def test_all_but_one_copy_of_the_newest_event_are_superseded(spark, monkeypatch):
    monkeypatch.setattr(Q, "COPIES_PER_PART", 10)
    old, new = TS(2023, 1, 10), TS(2023, 1, 11)
    p = purchases(spark, [approved(1, old)] * 21 + [approved(1, new)] * 31 + [approved(2, old)])
    lost = Q.superseded_events(by_table(p, items(spark, []), extra(spark, [])))
    assert_same_rows(spark_rows(lost), [("purchase", 1, old)] * 21 + [("purchase", 1, new)] * 30)


@pytest.mark.parametrize("bands", [2, 7, 200])
def test_ranks_from_bands_equal_plain_ranks(spark, bands):
    rows = spark.range(500).select(
        "id", (F.col("id") % 3).alias("year"), F.when(F.col("id") % 11 > 0, (F.col("id") * 37 % 50).cast("double")).alias("sum"))
    plain = rows.withColumn("rank", F.row_number().over(rank_within("year", "sum", "id")))
    assert_same_rows(spark_rows(rank_in_bands(rows, "year", "sum", "id", bands=bands)), spark_rows(plain))


def test_stale_purchases_name_the_first_difference(spark):
    order = D(2021, 3, 2)
    moved = approved(4, TS(2021, 3, 5), order=D(2021, 3, 1))
    refunded = approved(2, TS(2021, 3, 5), status="REEMBOLSADA")
    p, i, x = base_logs(spark, [approved(1, TS(2021, 3, 5)), refunded, moved, approved(5, TS(2021, 3, 5)),
                                approved(6, TS(2021, 3, 5))])
    stored = history(spark, [(D(2021, 3, 7), k, order, D(2021, 3, 3), "APROVADA", value, subsidiary, order)
                             for k, value, subsidiary in ((1, 100.0, "nacional"), (2, 100.0, "nacional"), (3, 100.0, "nacional"),
                                                          (4, 100.0, "nacional"), (5, 99.0, "nacional"),
                                                          (6, 99.0, "internacional"))])
    got = {r.purchase_id: r.reason for r in Q.stale_gmv_purchases(stored, by_table(p, i, x)).collect()}
    assert got == {2: "no_longer_eligible", 3: "not_in_logs", 4: "order_date_changed", 5: "value_changed",
                   6: "subsidiary_changed"}


def test_lateness_counts_days_from_order_to_first_arrival(spark):
    p, i, x = base_logs(
        spark, [approved(1, TS(2021, 3, 2)), approved(2, TS(2021, 3, 2))],
        [dict(prod_item_id=k, purchase_value=5.0, transaction_datetime=t)
         for k, t in ((1001, TS(2021, 3, 5)), (1001, TS(2021, 3, 9)), (1002, TS(2021, 3, 5)))],
        [dict(purchase_id=1, subsidiary=None, transaction_datetime=TS(2021, 3, 1))])
    assert_same_rows(spark_rows(Q.late_arrival_profile(by_table(p, i, x))),
                     [("product_item", 3, 2), ("purchase_extra_info", -1, 1)])


def test_run_summary_counts_copies_but_adds_each_purchase_once(spark):
    order = D(2021, 3, 2)
    rows = [(D(2021, 3, 7), k, order, order, "APROVADA", value, "nacional", order)
            for k, value in ((1, 10.0), (1, 10.0), (1, 12.5), (2, None))]
    assert spark_rows(Hr.snapshot_run_summary(history(spark, rows))) == [(D(2021, 3, 7), 4, 2, 12.5)]


def test_producer_months_at_close_and_now(spark):
    march, april = D(2021, 3, 20), D(2021, 4, 2)

    def row(day, key, order, value):
        return day, key, order, order, "APROVADA", value, "nacional", order

    stored = history(spark, [row(D(2021, 3, 28), 1, march, 10.0), row(D(2021, 4, 4), 1, march, 8.0),
                             row(D(2021, 3, 28), 2, march, 5.0), row(D(2021, 4, 4), 2, april, 5.0),
                             row(D(2021, 4, 4), 3, march, None)])
    p = purchases(spark, [approved(1, TS(2021, 3, 20)), approved(2, TS(2021, 3, 20))])
    assert_same_rows(spark_rows(Hr.gmv_by_producer_month(stored, p)), [
        (7, D(2021, 3, 1), 8.0, 15.0, 1, 2, -7.0), (7, D(2021, 4, 1), 5.0, 5.0, 1, 1, 0.0),
        (None, D(2021, 3, 1), None, None, 1, 0, 0.0)])


def test_only_later_changes_of_a_value_are_corrections(spark):
    order = D(2021, 3, 2)
    stored = history(spark, [(D(2021, 3, 7), k, order, order, "APROVADA", 10.0, "nacional", order) for k in (1, 2)])
    p = purchases(spark, [approved(1, TS(2021, 3, 2)), approved(2, TS(2021, 3, 2))])
    i = items(spark, [dict(prod_item_id=k, purchase_value=v, transaction_datetime=t) for k, v, t in (
        (1001, 10.0, TS(2021, 3, 2)), (1001, 11.0, TS(2021, 3, 7)), (1001, 12.0, TS(2021, 3, 9)), (1001, 12.0, TS(2021, 3, 10)),
        (1001, 15.0, TS(2021, 3, 11, 8)), (1001, 12.0, TS(2021, 3, 11, 9)), (1002, 9.0, TS(2021, 3, 12)))])
    assert spark_rows(Hr.item_value_corrections(stored, p, i)) == [(1, 1001, D(2021, 3, 7), D(2021, 3, 9), 11.0, 12.0)]


def test_run_quality_is_recorded_once_per_run(spark, scratch):
    p = purchases(spark, [approved(1, TS(2021, 3, 2)), approved(1, TS(2021, 3, 3)), approved(None, TS(2021, 3, 9))])
    logs = by_table(p, items(spark, []), extra(spark, []))
    for dates in ([D(2021, 3, 7)], [D(2021, 3, 7), D(2021, 3, 14)], [D(2021, 3, 14)]):
        Q.record_run_quality(spark, logs, dates, scratch)
    rows = spark_rows(Q.recorded_run_quality(spark, scratch))
    assert len(rows) == 6
    assert_same_rows([r for r in rows if r[1] == "purchase"], [
        (D(2021, 3, 7), "purchase", 2, 2, 0, 1, 0.0), (D(2021, 3, 14), "purchase", 3, 2, 1, 1, 100 / 3)])


def test_stored_rows_are_read_only_after_a_run_cut_short(spark, scratch, monkeypatch):
    order = D(2021, 3, 2)

    def run(day, *keys):
        return history(spark, [(day, k, order, order, "APROVADA", 1.0, "nacional", order) for k in keys])

    first, second, third = D(2021, 3, 7), D(2021, 3, 14), D(2021, 3, 21)
    H.append_snapshot_once(run(first, 1, 2), scratch, [first])
    with monkeypatch.context() as patched:
        patched.setattr(H, "read_snapshots", lambda *_: pytest.fail("read stored rows"))
        H.append_snapshot_once(run(second, 1, 2), scratch, [second])
    H.mark_runs(spark, scratch, [third], H.BEGUN_FOLDER)  # as a run leaves it that stops part way
    H.append_snapshot(run(third, 1), scratch)
    H.append_snapshot_once(run(third, 1, 2), scratch, [third])
    assert H.read_snapshots(spark, scratch).count() == 6


def faulty_tables(spark):
    """Purchase 1 twice with an item that exists, purchase 2 with one that doesn't, one event without keys; extra
    info and costs that refer to a purchase 9 nobody has."""
    at = TS(2023, 1, 10)
    cost = {"purchase_id": 9, "transaction_datetime": at, "transaction_date": at.date()}
    return {
        S.PURCHASE: purchases(spark, [approved(1, at), approved(1, at), approved(2, at), approved(None, at, prod_item_id=None)]),
        S.PRODUCT_ITEM: items(spark, [dict(prod_item_id=i, purchase_value=v, transaction_datetime=at)
                                      for i, v in ((1001, 5.0), (1003, 5.0), (1003, 6.0))]),
        S.EXTRA_INFO: extra(spark, [dict(purchase_id=i, subsidiary="nacional", transaction_datetime=at)
                                    for i in (1, 9, 9, None)]),
        S.TRANSACTION_COST: spark.createDataFrame([tuple(cost.get(c) for c in S.columns(S.TRANSACTION_COST))],
                                                  S.SCHEMAS[S.TRANSACTION_COST])}


def test_orphans_are_counted_per_missing_key(spark):
    """References that are NULL point at nothing in particular and are no orphans."""
    assert_same_rows(spark_rows(Q.orphan_events(faulty_tables(spark))), [
        (S.PURCHASE, 1002, 1), (S.EXTRA_INFO, 9, 2), (S.TRANSACTION_COST, 9, 1)])


def test_every_constraint_is_reported_even_if_kept(spark):
    assert_same_rows(spark_rows(Q.constraint_violations(faulty_tables(spark))), [
        (f"pk_{S.PURCHASE}", 1, 2), (f"pk_{S.PRODUCT_ITEM}", 1, 2),
        ("fk_purchase_product_item", 1, 1), ("fk_extra_info_purchase", 1, 2), ("fk_cost_purchase", 1, 1),
        (f"not_null_{S.PURCHASE}", 2, 1), (f"not_null_{S.PRODUCT_ITEM}", 0, 0), (f"not_null_{S.EXTRA_INFO}", 1, 1),
        (f"not_null_{S.TRANSACTION_COST}", 0, 0)])


def test_resends_are_told_from_conflicts(spark):
    """Equal rows are resends; different rows of a key at one instant conflict."""
    tables = faulty_tables(spark)
    assert_same_rows(spark_rows(Q.exact_duplicate_events(tables)), [
        (S.PURCHASE, 4, 3, 1), (S.PRODUCT_ITEM, 3, 3, 0), (S.EXTRA_INFO, 4, 3, 1), (S.TRANSACTION_COST, 1, 1, 0)])
    assert_same_rows(spark_rows(Q.conflicting_events(tables)), [(S.PRODUCT_ITEM, 1003, TS(2023, 1, 10), 2)])


def test_a_day_is_compared_with_the_last_day_that_had_arrivals(spark):
    first, later = TS(2023, 1, 10), TS(2023, 1, 13)
    p = purchases(spark, [approved(i, first) for i in range(1, 5)] + [approved(1, later), approved(None, later)])
    logs = by_table(p, items(spark, []), extra(spark, []))
    assert_same_rows(spark_rows(Q.daily_arrival_volume(logs)), [
        (S.PURCHASE, first.date(), 4, 0), (S.PURCHASE, later.date(), 2, 1)])
    assert_same_rows(spark_rows(Q.reject_rise_anomalies(logs)), [
        (S.PURCHASE, later.date(), first.date(), 0.5, 0.0, 0.5, True, True)])
