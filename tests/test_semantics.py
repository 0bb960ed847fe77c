"""Behaviour on small hand-built inputs: validation, newest versions, snapshots and GMV."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.functions.money import round_money, sum_money, sum_rounded_money
from lakegmv.operators.latest import latest_per_key
from lakegmv.plans import gmv as G
from lakegmv.plans import quality as Q
from lakegmv.plans import revenue as R
from lakegmv.plans import snapshot as Sn
from lakegmv.plans import state as St
from lakegmv.sources import history as H
from lakegmv.sources.cdc import conform_source

D = dt.date
TS = dt.datetime


def purchases(spark, rows):
    """Purchase events from partial dicts; unspecified columns are NULL or sensible defaults.

    All events in this module are made up for the tests.
    """
    cols = S.columns(S.PURCHASE)
    full = []
    for r in rows:
        base = {"buyer_id": 1, "producer_id": 7, "prod_item_id": (r.get("purchase_id") or 0) + 1000,
                "purchase_partition": 1, "prod_item_partition": 1, "purchase_total_value": 10.0,
                "transaction_date": r["transaction_datetime"].date()}
        base.update(r)
        full.append(tuple(base.get(c) for c in cols))
    return spark.createDataFrame(full, S.SCHEMAS[S.PURCHASE])


def items(spark, rows):
    cols = S.columns(S.PRODUCT_ITEM)
    full = []
    for r in rows:
        base = {"prod_item_partition": 1, "product_id": 50, "item_quantity": 1,
                "transaction_date": r["transaction_datetime"].date()}
        base.update(r)
        full.append(tuple(base.get(c) for c in cols))
    return spark.createDataFrame(full, S.SCHEMAS[S.PRODUCT_ITEM])


def extra(spark, rows):
    cols = S.columns(S.EXTRA_INFO)
    full = []
    for r in rows:
        base = {"purchase_partition": 1, "transaction_date": r["transaction_datetime"].date()}
        base.update(r)
        full.append(tuple(base.get(c) for c in cols))
    return spark.createDataFrame(full, S.SCHEMAS[S.EXTRA_INFO])


def history(spark, rows):
    return spark.createDataFrame(rows, S.SCHEMAS[S.SNAPSHOT])


def approved(pid, ts, order=D(2021, 3, 2), release=D(2021, 3, 3), status="APROVADA", **kw):
    return dict(purchase_id=pid, order_date=order, release_date=release, purchase_status=status,
                transaction_datetime=ts, **kw)


# --- core behaviours ----------------------------------------------------------------------

def test_latest_event_wins(spark):
    df = purchases(spark, [approved(9001, TS(2021, 3, 4, 6)), approved(9001, TS(2021, 8, 30, 17)),
                           approved(9001, TS(2021, 3, 4, 23))])
    out = St.latest_events(df, S.PURCHASE).collect()
    assert [r.transaction_datetime for r in out] == [TS(2021, 8, 30, 17)]


def snapshot_of(spark, *events):
    """The snapshot on 2021-04-10 of purchases that each have a valid item and a subsidiary."""
    seen = TS(2021, 4, 9, 12)
    keys = [e["purchase_id"] for e in events]
    return Sn.build_snapshot(
        purchases(spark, list(events)),
        items(spark, [dict(prod_item_id=k + 1000, purchase_value=k / 8, transaction_datetime=seen) for k in keys]),
        extra(spark, [dict(purchase_id=k, subsidiary="internacional", transaction_datetime=seen) for k in keys]),
        D(2021, 4, 10)).collect()


def test_gmv_needs_payment_and_the_exact_approved_status(spark):
    seen = TS(2021, 4, 8, 9)
    rows = snapshot_of(spark, approved(310, seen), approved(311, seen, release=None),
                       *(approved(320 + n, seen, status=status) for n, status in enumerate(
                           ["REEMBOLSADA", "INICIADA", "CANCELADA", " APROVADA", "Aprovada"])))
    assert [(r.purchase_id, r.purchase_value) for r in rows] == [(310, 38.75)]


def test_items_need_a_positive_value_and_any_kind_of_key(spark):
    df = spark.createDataFrame([(f"sku-{n}", value) for n, value in enumerate([-0.01, 0.01, 0.0, None, 7.5])],
                               "prod_item_id string, purchase_value double")
    assert sorted(r.prod_item_id for r in St.valid_items(df).collect()) == ["sku-1", "sku-4"]


def test_newest_subsidiary_wins_whatever_the_order_of_rows(spark):
    df = extra(spark, [dict(purchase_id=7, subsidiary="nacional", transaction_datetime=TS(2021, 6, 2, 8)),
                       dict(purchase_id=7, subsidiary="internacional", transaction_datetime=TS(2021, 6, 1, 8)),
                       dict(purchase_id=8, subsidiary=None, transaction_datetime=TS(2021, 6, 3, 8))])
    assert {r.purchase_id: r.subsidiary for r in St.latest_events(df, S.EXTRA_INFO).collect()} == {7: "nacional", 8: None}


def test_append_keeps_history(spark, scratch):
    for day, value in ((D(2021, 9, 5), 12.0), (D(2021, 9, 12), 13.0)):
        ordered = D(2021, 9, 1)
        H.append_snapshot_once(history(spark, [(day, 77, ordered, ordered, "APROVADA", value, None, ordered)]), scratch, [day])
    back = H.read_snapshots(spark, scratch)
    assert sorted(r.purchase_value for r in back.collect()) == [12.0, 13.0]
    assert back.columns == list(S.SNAPSHOT_COLUMNS)


# --- a small history with answers worked out by hand ---------------------------------------
# Two purchases of 2 May, one of which is stored late and one corrected from 80.00 to 64.25, and one of 6 May.

MAY = D(2021, 5, 1), D(2021, 5, 31)


def may_history(spark):
    stored = [(D(2021, 5, 4), 301, 2, 80.0, "internacional"), (D(2021, 6, 1), 301, 2, 64.25, "internacional"),
              (D(2021, 5, 20), 500, 2, 10.0, "internacional"), (D(2021, 5, 9), 412, 6, 120.5, "nacional")]
    return history(spark, [(run, key, D(2021, 5, day), D(2021, 5, day + 1), "APROVADA", value, where, D(2021, 5, day))
                           for run, key, day, value, where in stored])


def test_current_gmv_adds_the_newest_rows(spark):
    assert [tuple(r) for r in G.gmv_current(may_history(spark)).collect()] == [
        (D(2021, 5, 2), "internacional", 74.25, 2, D(2021, 6, 1)), (D(2021, 5, 6), "nacional", 120.5, 1, D(2021, 5, 9))]


def test_gmv_as_of_ignores_later_runs(spark):
    second, sixth = D(2021, 5, 2), (D(2021, 5, 6), "nacional", 120.5, 1)
    for as_of, want in ((D(2021, 5, 5), [(second, "internacional", 80.0, 1)]),
                        (D(2021, 5, 20), [(second, "internacional", 90.0, 2), sixth]),
                        (D(2021, 6, 1), [(second, "internacional", 74.25, 2), sixth])):
        assert [tuple(r) for r in G.gmv_as_of(may_history(spark), as_of, *MAY).collect()] == want


def test_as_of_before_first_snapshot_is_empty_with_schema(spark):
    out = G.gmv_as_of(may_history(spark), D(2021, 5, 3), *MAY)
    assert out.count() == 0
    assert out.columns == ["transaction_date", "subsidiary", "gmv", "purchase_count"]


def test_restatement_lists_the_days_that_changed(spark):
    rows = G.gmv_restatement(may_history(spark), *MAY, D(2021, 5, 20), D(2021, 6, 1)).collect()
    assert (D(2021, 5, 2), 90.0, 74.25) in [tuple(v for v in r if isinstance(v, (dt.date, float)))[:3] for r in rows]


# --- edge cases of the semantics ---------------------------------------------------------

def base_logs(spark, p_rows, i_rows=None, x_rows=None):
    p = purchases(spark, p_rows)
    i = items(spark, i_rows if i_rows is not None else
              [dict(prod_item_id=r["purchase_id"] + 1000, purchase_value=100.0,
                    transaction_datetime=r["transaction_datetime"]) for r in p_rows if r.get("purchase_id")])
    x = extra(spark, x_rows if x_rows is not None else
              [dict(purchase_id=r["purchase_id"], subsidiary="nacional", transaction_datetime=r["transaction_datetime"])
               for r in p_rows if r.get("purchase_id")])
    return p, i, x


def test_late_subsidiary_enters_on_arrival(spark):
    p, i, _ = base_logs(spark, [approved(1, TS(2023, 1, 20, 9))])
    x = extra(spark, [dict(purchase_id=1, subsidiary="nacional", transaction_datetime=TS(2023, 1, 23, 8))])
    assert Sn.build_snapshot(p, i, x, D(2023, 1, 22)).count() == 0
    assert Sn.build_snapshot(p, i, x, D(2023, 1, 23)).count() == 1


def test_refund_stays_by_default_and_leaves_with_retractions(spark):
    p_rows = [approved(1, TS(2023, 1, 20, 9)),
              approved(1, TS(2023, 2, 10, 9), status="REEMBOLSADA")]
    p, i, x = base_logs(spark, p_rows)
    first = Sn.build_snapshot(p, i, x, D(2023, 1, 31))
    second = Sn.build_snapshot(p, i, x, D(2023, 2, 28))
    assert second.count() == 0
    hist = first.unionByName(second)
    assert [r.gmv for r in G.gmv_current(hist).collect()] == [100.0]
    stored_all = first.unionByName(Sn.build_snapshot(p, i, x, D(2023, 2, 28), retractions=True))
    assert G.gmv_current(stored_all, retractions=True).count() == 0


def test_rerun_adds_nothing(spark, scratch):
    p, i, x = base_logs(spark, [approved(1, TS(2023, 1, 20, 9)), approved(2, TS(2023, 1, 21, 9))])
    for _ in range(2):
        Sn.run_daily_snapshot(spark, p, i, x, D(2023, 1, 31), scratch)
    assert H.read_snapshots(spark, scratch).count() == 2
    before = [tuple(r) for r in G.gmv_current(H.read_snapshots(spark, scratch)).collect()]
    H.append_snapshot(Sn.build_snapshot(p, i, x, D(2023, 1, 31)), scratch)
    assert H.read_snapshots(spark, scratch).count() == 4
    assert [tuple(r) for r in G.gmv_current(H.read_snapshots(spark, scratch)).collect()] == before


def test_partial_run_is_completed_without_duplicates(spark, scratch):
    p, i, x = base_logs(spark, [approved(1, TS(2023, 1, 20, 9)), approved(2, TS(2023, 1, 21, 9))])
    full = Sn.build_snapshot(p, i, x, D(2023, 1, 31))
    H.append_snapshot(full.where(F.col("purchase_id") == 1), scratch)
    assert H.append_snapshot_once(full, scratch, [D(2023, 1, 31)]) == [D(2023, 1, 31)]
    assert sorted(r.purchase_id for r in H.read_snapshots(spark, scratch).collect()) == [1, 2]


def test_cutoff_is_inclusive_of_the_whole_snapshot_day(spark):
    p, i, x = base_logs(spark, [approved(1, TS(2023, 1, 31, 23, 59, 59)), approved(2, TS(2023, 2, 1, 0, 0, 0))])
    assert [r.purchase_id for r in Sn.build_snapshot(p, i, x, D(2023, 1, 31)).collect()] == [1]
    assert Sn.build_snapshot(p, i, x, D(2023, 1, 31), cutoff_events=False).count() == 2


def test_invalid_correction_falls_back_to_last_valid_value(spark):
    i = items(spark, [dict(prod_item_id=1, purchase_value=100.0, transaction_datetime=TS(2023, 1, 1)),
                      dict(prod_item_id=1, purchase_value=0.0, transaction_datetime=TS(2023, 1, 2)),
                      dict(prod_item_id=1, purchase_value=None, transaction_datetime=TS(2023, 1, 3))])
    assert St.latest_events(i, S.PRODUCT_ITEM).collect()[0].purchase_value == 100.0


def test_nulled_subsidiary_wins_and_leaves_the_snapshot(spark):
    p, i, _ = base_logs(spark, [approved(1, TS(2023, 1, 20, 9))])
    x = extra(spark, [dict(purchase_id=1, subsidiary="nacional", transaction_datetime=TS(2023, 1, 20, 10)),
                      dict(purchase_id=1, subsidiary=None, transaction_datetime=TS(2023, 1, 25, 10))])
    assert Sn.build_snapshot(p, i, x, D(2023, 1, 22)).count() == 1
    assert Sn.build_snapshot(p, i, x, D(2023, 1, 26)).count() == 0


def test_ties_resolve_the_same_in_any_order(spark):
    rows = [dict(purchase_id=1, subsidiary="nacional", transaction_datetime=TS(2023, 1, 1)),
            dict(purchase_id=1, subsidiary="internacional", transaction_datetime=TS(2023, 1, 1)),
            dict(purchase_id=1, subsidiary=None, transaction_datetime=TS(2023, 1, 1))]
    for order in (rows, rows[::-1], rows[1:] + rows[:1]):
        got = St.latest_events(extra(spark, order).repartition(3), S.EXTRA_INFO).collect()
        assert [r.subsidiary for r in got] == ["nacional"]


def test_revenue_ties_break_by_lowest_id(spark):
    p = purchases(spark, [approved(k, TS(2023, 1, 1), prod_item_id=k, producer_id=7) for k in (1, 2, 3)])
    i = items(spark, [dict(prod_item_id=k, product_id=30 - k, purchase_value=10.0, transaction_datetime=TS(2023, 1, 1))
                      for k in (1, 2, 3)])
    got = [(r.producer_id, r.product_id) for r in R.top_products_per_producer(p, i, 2).collect()]
    assert got == [(7, 27), (7, 28)]


def test_missing_item_counts_but_adds_nothing(spark):
    p, _, x = base_logs(spark, [approved(1, TS(2023, 1, 20, 9))])
    i = items(spark, [])
    snap = Sn.build_snapshot(p, i, x, D(2023, 1, 31))
    assert [tuple(r)[2:] for r in G.gmv_current(snap).collect()] == [(None, 1, D(2023, 1, 31))]


def test_refunded_sale_is_revenue_but_not_gmv(spark):
    p, i, x = base_logs(spark, [approved(1, TS(2023, 1, 20, 9), status="REEMBOLSADA", release=D(2021, 3, 1))])
    assert Sn.build_snapshot(p, i, x, D(2023, 1, 31)).count() == 0
    assert [r.total_revenue for r in R.top_producers(p, i, 2021).collect()] == [100.0]


def test_null_partition_matches_in_state_but_not_in_revenue(spark):
    p = purchases(spark, [approved(1, TS(2023, 1, 20), prod_item_partition=None, prod_item_id=9)])
    i = items(spark, [dict(prod_item_id=9, prod_item_partition=None, purchase_value=5.0,
                           transaction_datetime=TS(2023, 1, 20))])
    x = extra(spark, [dict(purchase_id=1, subsidiary="nacional", transaction_datetime=TS(2023, 1, 20))])
    assert R.revenue_lines(p, i).count() == 0
    assert St.purchase_state(p, i, x).collect()[0].purchase_value == 5.0


def test_moved_order_date_keeps_old_period_in_as_of(spark):
    jan = (D(2023, 1, 31), 1, D(2023, 1, 20), D(2023, 1, 20), "APROVADA", 10.0, "nacional", D(2023, 1, 20))
    feb = (D(2023, 2, 28), 1, D(2023, 2, 3), D(2023, 1, 20), "APROVADA", 10.0, "nacional", D(2023, 2, 3))
    h = history(spark, [jan, feb])
    assert [r.transaction_date for r in G.gmv_current(h).collect()] == [D(2023, 2, 3)]
    assert G.gmv_as_of(h, D(2023, 3, 31), D(2023, 1, 1), D(2023, 1, 31)).count() == 1
    assert G.gmv_as_of(h, D(2023, 3, 31), D(2023, 1, 1), D(2023, 1, 31), retractions=True).count() == 0


def test_each_value_rounds_before_the_sum(spark):
    df = spark.createDataFrame([(0.004,), (0.004,)], "v double")
    assert df.agg(sum_rounded_money("v")).first()[0] == 0.0
    assert df.agg(sum_money("v")).first()[0] == 0.01


def test_rounding_is_half_up_on_the_written_decimal(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,)], "v double")
    assert [r[0] for r in df.select(round_money("v")).collect()] == [1.01, 2.68, -1.01]


def test_empty_logs_give_empty_reports_with_schema(spark):
    p, i, x = purchases(spark, []), items(spark, []), extra(spark, [])
    snap = Sn.build_snapshot(p, i, x, D(2023, 1, 31))
    assert snap.count() == 0 and snap.columns == list(S.SNAPSHOT_COLUMNS)
    assert G.gmv_from_logs(p, i, x).count() == 0


def test_conform_source_casts_and_orders_columns(spark):
    df = spark.createDataFrame([(TS(2023, 1, 1), 3, " nacional ")],
                               "transaction_datetime timestamp, purchase_id int, subsidiary string")
    out = conform_source(df, S.EXTRA_INFO)
    assert out.columns == S.columns(S.EXTRA_INFO)
    assert out.schema["transaction_datetime"].dataType.simpleString() == "timestamp_ntz"
    assert out.first().subsidiary == " nacional "


def test_latest_per_key_keeps_whole_rows(spark):
    df = spark.createDataFrame([(1, 5, "a", None), (1, 5, "b", 2), (1, 4, "z", 9), (2, 1, None, None)],
                               "k int, t int, s string, n int")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "t").collect())
    assert got == [(1, 5, "b", 2), (2, 1, None, None)]


def test_daily_run_records_its_validation_counts(spark, scratch):
    p = purchases(spark, [approved(1, TS(2023, 1, 20, 9)), approved(None, TS(2023, 1, 20, 9)),
                          approved(2, TS(2023, 2, 20, 9))])
    i = items(spark, [dict(prod_item_id=1001, purchase_value=-1.0, transaction_datetime=TS(2023, 1, 20))])
    x = extra(spark, [dict(purchase_id=1, subsidiary="nacional", transaction_datetime=TS(2023, 1, 20))])
    quality = f"{scratch}-quality"
    assert Sn.run_daily_snapshot(spark, p, i, x, D(2023, 1, 31), scratch, quality_path=quality)
    assert not Sn.run_daily_snapshot(spark, p, i, x, D(2023, 1, 31), scratch, quality_path=quality)
    got = sorted((r.source_table, r.received, r.rejected) for r in Q.recorded_run_quality(spark, quality).collect())
    assert got == [("product_item", 1, 1), ("purchase", 2, 1), ("purchase_extra_info", 1, 0)]


def test_regular_and_irregular_calendars_expand_the_same(spark):
    from lakegmv.operators.versions import explode_onto_dates

    spans = spark.createDataFrame(
        [(1, D(2021, 1, 1), D(2021, 1, 20)), (2, D(2021, 1, 3), None), (3, D(2020, 1, 1), D(2021, 1, 3)),
         (4, D(2021, 1, 4), D(2021, 1, 10)), (5, D(2021, 1, 31), None), (6, D(2021, 1, 10), D(2021, 1, 11))],
        "k int, valid_from date, valid_to date")
    weekly_runs = [D(2021, 1, 3) + dt.timedelta(days=7 * i) for i in range(4)]
    got = sorted((r.k, r.snapshot_date) for r in explode_onto_dates(spans, weekly_runs).collect())
    brute = sorted((k, d) for k, lo, hi in [tuple(r) for r in spans.collect()] for d in weekly_runs
                   if d >= lo and (hi is None or d < hi))
    assert got == brute
    irregular = weekly_runs + [D(2021, 1, 5)]
    got = sorted((r.k, r.snapshot_date) for r in explode_onto_dates(spans, irregular).collect())
    brute = sorted((k, d) for k, lo, hi in [tuple(r) for r in spans.collect()] for d in irregular
                   if d >= lo and (hi is None or d < hi))
    assert got == brute
