"""Laws the reports obey on the sf0.001 tables, whatever the order or repetition of events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.plans import gmv as G
from lakegmv.plans import history as Hr
from lakegmv.plans import quality as Q
from lakegmv.plans import snapshot as Sn
from lakegmv.plans import state as St
from lakegmv.sources import cdc
from lakegmv.sources import history as H
from tests.conftest import data_root
from tests.support import assert_same_rows, spark_rows

D = dt.date


def logs(spark):
    return cdc.Logs.read(spark, f"{data_root()}/sf0.001")


def reshuffled(df, seed):
    """The same rows in another order and partitioning, with every row's current copy resent."""
    return df.unionByName(df).orderBy(F.rand(seed)).repartition(5)


def test_order_and_resends_change_no_state(spark):
    lg = logs(spark)
    base = St.purchase_state(lg.purchases, lg.items, lg.extra, D(2021, 6, 30))
    noisy = St.purchase_state(reshuffled(lg.purchases, 1), reshuffled(lg.items, 2), reshuffled(lg.extra, 3),
                              D(2021, 6, 30))
    assert_same_rows(spark_rows(noisy), spark_rows(base))


def test_repeated_history_rows_change_no_report(spark):
    hist = H.read_snapshots(spark, cdc.table_path(f"{data_root()}/sf0.001", S.SNAPSHOT))
    noisy = reshuffled(hist, 4)
    assert_same_rows(spark_rows(G.gmv_current(noisy)), spark_rows(G.gmv_current(hist)), ordered=True)
    assert_same_rows(spark_rows(Hr.current_snapshot_rows(noisy)), spark_rows(Hr.current_snapshot_rows(hist)))


def test_later_runs_never_change_an_earlier_as_of_answer(spark):
    hist = H.read_snapshots(spark, cdc.table_path(f"{data_root()}/sf0.001", S.SNAPSHOT))
    as_of, start, end = D(2021, 3, 31), D(2021, 1, 1), D(2021, 3, 31)
    known = hist.where(F.col("snapshot_date") <= as_of)
    assert_same_rows(spark_rows(G.gmv_as_of(hist, as_of, start, end)),
                     spark_rows(G.gmv_as_of(known, as_of, start, end)), ordered=True)


def test_log_rows_reconcile(spark):
    lg = logs(spark)
    tables = lg.by_table()
    counts = {r.source_table: r for r in Q.quality_counts(tables).collect()}
    dedup = {r.source_table: r for r in Q.dedup_counts(tables).collect()}
    superseded = {r.source_table: r["count"]
                  for r in Q.superseded_events(tables).groupBy("source_table").count().collect()}
    rejected = {r.source_table: r["count"]
                for r in Q.rejected_events(tables).groupBy("source_table").count().collect()}
    for table in S.CDC_LOGS:
        assert counts[table].received == counts[table].rejected + dedup[table].superseded + dedup[table].current_keys
        assert superseded.get(table, 0) == dedup[table].superseded
        assert rejected.get(table, 0) == counts[table].rejected


def test_gmv_from_logs_equals_report_over_a_single_snapshot(spark):
    lg = logs(spark)
    day = D(2022, 10, 5)
    snapshot = Sn.build_snapshot(lg.purchases, lg.items, lg.extra, day)
    from_history = G.gmv_current(snapshot).drop("last_processed_at")
    assert_same_rows(spark_rows(G.gmv_from_logs(lg.purchases, lg.items, lg.extra, day)),
                     spark_rows(from_history), ordered=True)


def test_later_cutoff_never_removes_a_purchase(spark):
    lg = logs(spark)
    early = St.purchase_state(lg.purchases, lg.items, lg.extra, D(2021, 3, 1)).select("purchase_id")
    late = St.purchase_state(lg.purchases, lg.items, lg.extra, D(2021, 9, 1)).select("purchase_id")
    assert early.join(late, "purchase_id", "left_anti").count() == 0


def test_retractions_on_full_state_history_equal_the_last_run(spark):
    lg = logs(spark)
    days = [D(2021, 1, 31), D(2021, 6, 30), D(2022, 10, 5)]
    stored = None
    for d in days:
        run = Sn.build_snapshot(lg.purchases, lg.items, lg.extra, d, retractions=True)
        stored = run if stored is None else stored.unionByName(run)
    last = Sn.build_snapshot(lg.purchases, lg.items, lg.extra, days[-1])
    assert_same_rows(spark_rows(G.gmv_current(stored, retractions=True)), spark_rows(G.gmv_current(last)),
                     ordered=True)


def test_a_group_of_copies_holding_most_of_a_log_keeps_all_but_one(spark):
    lg = logs(spark)
    hot = lg.extra.where(F.col("purchase_id").isNotNull()).limit(1)
    copies = hot.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), 3000))).drop("_copy").repartition(7)
    noisy = lg.extra.unionByName(copies)
    tables = {S.PURCHASE: lg.purchases, S.PRODUCT_ITEM: lg.items, S.EXTRA_INFO: noisy}
    dedup = {r.source_table: r for r in Q.dedup_counts(tables).collect()}[S.EXTRA_INFO]
    superseded = Q.superseded_events(tables).where(F.col("source_table") == S.EXTRA_INFO).count()
    assert superseded == dedup.superseded
    assert dedup.valid_rows - dedup.current_keys == superseded


def test_audit_trail_by_list_or_frame_of_ids(spark):
    hist = H.read_snapshots(spark, cdc.table_path(f"{data_root()}/sf0.001", S.SNAPSHOT))
    ids = [r.purchase_id for r in hist.select("purchase_id").distinct().orderBy("purchase_id").limit(5).collect()]
    by_list = Hr.purchase_history(hist, ids, D(2022, 1, 1))
    by_frame = Hr.purchase_history(hist, spark.createDataFrame([(i,) for i in ids], "id bigint"), D(2022, 1, 1))
    assert by_list.count() > 0
    assert_same_rows(spark_rows(by_frame), spark_rows(by_list), ordered=True)
    assert by_list.where(F.col("snapshot_date") > D(2022, 1, 1)).count() == 0
