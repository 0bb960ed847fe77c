"""Buyers over ranges of days, shifts between runs, causes of changes and smaller logs. All events and stored rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakegmv import jobs
from lakegmv import schemas as S
from lakegmv.functions.validation import gmv_eligible
from lakegmv.plans import buyers as B
from lakegmv.plans import history as Hr
from lakegmv.plans import revisions as Rv
from lakegmv.plans import runs as R
from lakegmv.plans import snapshot as Sn
from lakegmv.plans import state as St
from lakegmv.sources import cdc, compaction
from tests.conftest import data_root
from tests.support import assert_same_rows, spark_rows
from tests.test_history_changes import stored
from tests.test_semantics import approved, base_logs

D = dt.date
TS = dt.datetime
ORDER = D(2023, 1, 9)


def test_blocks_cover_each_range_once(spark):
    """Every range of up to 40 days, around the first day of the epoch, where day numbers change their sign."""
    ranges = spark.createDataFrame([(a, a + n) for a in range(-35, 10) for n in range(1, 41)], "a int, b int")
    rows = ranges.select("a", "b", B.covering_blocks(F.col("a"), F.col("b"), (40).bit_length()).alias("parts")).collect()
    for r in rows:
        days = sorted(day for level, block in r.parts for day in range(block << level, (block + 1) << level))
        assert days == list(range(r.a, r.b))
    assert max(len(r.parts) for r in rows) <= 9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buyers_of_any_range_are_nearly_exact(spark, folder):
    root = f"{data_root()}/{folder}"
    lengths = (1, 3, 30, 400)
    per_day = defaultdict(list)
    for r in jobs.purchase_state_as_of(spark, root).where(gmv_eligible()).select("order_date", "buyer_id").collect():
        per_day[r.order_date].append(r.buyer_id)
    found = {(r.period_end, r.days): r for r in jobs.buyers_by_period(spark, root, lengths).collect()}
    assert set(found) == {(day, n) for day in per_day for n in lengths}
    for (end, n), r in found.items():
        within = [b for day, buyers in per_day.items() if end - dt.timedelta(n) < day <= end for b in buyers]
        assert r.purchases == len(within)
        assert abs(r.buyers - len(set(within))) <= max(2, 0.05 * len(set(within)))


def test_buyers_of_many_days_count_once(spark):
    days = spark.range(40).select(F.date_add(F.lit(ORDER), F.col("id").cast("int")).alias("order_date"), F.col("id"))
    sales = days.crossJoin(spark.range(20_000).select(F.col("id").alias("n"))).withColumn("buyer", F.col("n") + 500 * F.col("id"))
    daily = sales.groupBy("order_date").agg(F.count("*").alias("purchases"), F.hll_sketch_agg("buyer", B.SKETCH_LG_K).alias("buyers"))
    for r in B.buyers_by_period(daily, [7, 30]).collect():
        n = min(r.days, (r.period_end - ORDER).days + 1)
        assert r.purchases == 20_000 * n
        assert r.buyers == pytest.approx(20_000 + 500 * (n - 1), rel=0.05)


def test_cohorts_start_with_the_first_purchase_in_gmv(spark):
    at = TS(2023, 6, 1)
    sales = [(1, 7, D(2023, 1, 31), 10.005), (2, 7, D(2023, 3, 1), None), (3, 7, D(2023, 3, 2), None), (4, 8, D(2023, 1, 1), 5.0),
             (5, 9, D(2023, 3, 3), 1.0), (6, 9, D(2022, 12, 1), 99.0)]
    p = [approved(k, at, day, day, "REEMBOLSADA" if k == 6 else "APROVADA") | {"buyer_id": buyer} for k, buyer, day, _ in sales]
    logs = base_logs(spark, p + p[:2], [dict(prod_item_id=1000 + k, purchase_value=v, transaction_datetime=at) for k, _, _, v in sales],
                     [dict(purchase_id=k, subsidiary="nacional", transaction_datetime=at) for k, *_ in sales])
    jan, mar = D(2023, 1, 1), D(2023, 3, 1)
    assert_same_rows(spark_rows(B.buyer_cohort_retention(*logs)), [(jan, 0, 2, 2, 15.01, 1.0), (jan, 2, 1, 2, None, 0.5), (mar, 0, 1, 1, 1.0, 1.0)])


def runs_of_values(spark, *runs):
    """One stored run a week from lists of purchase values."""
    return stored(spark, *((ORDER + dt.timedelta(7 * week), key, ORDER, value, "nacional")
                           for week, values in enumerate(runs) for key, value in enumerate(values)))


def exact_distance(a, b):
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})


def test_a_wider_spread_is_found_though_totals_stay(spark, scratch):
    draw = random.Random(5)
    even = [round(draw.gauss(100, 10), 2) for _ in range(3000)]
    wide = [round(100 + 3 * (v - 100), 2) for v in even]
    wide[0] = round(wide[0] + sum(even) - sum(wide), 2)
    runs = [even, even[::-1], wide, [50.0, 50.0, 80.0], [50.0, 80.0, 80.0], [None], [1.0]]
    history = runs_of_values(spark, *runs)
    summaries = R.stored_value_summaries(spark, history, scratch)
    found = R.value_drift(summaries, 0.1).orderBy("snapshot_date").collect()
    assert [r.drifted for r in found] == [False, True, False, False, False, False]
    assert [(r.value_count, r.previous_count) for r in found] == [(3000, 3000), (3000, 3000), (3, 3000), (3, 3), (0, 3), (1, 0)]
    for r, before, now in zip(found[:4], runs, runs[1:]):
        assert r.distance == pytest.approx(exact_distance(before, now), abs=0.02)
    assert [r.distance for r in found[4:]] == [None, None]
    assert not any(r.gmv_shift or r.volume_drop for r in Hr.run_anomalies(history).orderBy("snapshot_date").take(2))


def test_only_new_or_repeated_runs_are_summarised(spark, scratch):
    history = runs_of_values(spark, [1.0, 2.0], [3.0])
    counts = {r.snapshot_date: r.value_count for r in R.stored_value_summaries(spark, history, scratch).collect()}
    assert counts == {ORDER: 2, ORDER + dt.timedelta(7): 1}
    R.stored_value_summaries(spark, history, scratch)
    assert spark.read.parquet(scratch).count() == 2
    grown = history.unionByName(stored(spark, (ORDER, 0, ORDER, 1.0, "nacional"), (ORDER + dt.timedelta(14), 1, ORDER, 4.0, "nacional")))
    again = {r.snapshot_date: r.value_count for r in R.stored_value_summaries(spark, grown, scratch).collect()}
    assert again == counts | {ORDER + dt.timedelta(14): 1}
    assert spark.read.parquet(scratch).count() == 4


def test_slow_drift_is_found_and_a_weekly_pattern_is_not():
    """Weekends sell twice as much. From day 40 on, sales rise by 1% a day, never by more than that from run to run."""
    days = [ORDER + dt.timedelta(i) for i in range(90)]
    usual = [200.0 if d.weekday() > 4 else 100.0 for d in days]
    assert list(R.level_shifts(zip(days, usual), 4, 0.05, 0.5)) == []
    drifting = [v * 1.01 ** max(0, i - 40) for i, v in enumerate(usual)]
    # 1.01^5 - 1 is the first deviation above 5%, on day 45. What exceeds 5% adds up to 0.496 on day 54 and to 0.607 on day 55.
    first = next(R.level_shifts(zip(days, drifting), 4, 0.05, 0.5))
    assert first == ("rise", days[45], days[55])
    assert next(R.level_shifts(zip(days[:56], drifting), 4, 0.05, 0.5)) == first
    falling = [v * (0.8 if i >= 40 else 1) for i, v in enumerate(usual)]  # 15% too much a day, so the fourth exceeds 0.5
    assert list(R.level_shifts(zip(days, falling), 4, 0.05, 0.5)) == [("fall", days[40], days[43])]
    assert list(R.level_shifts(zip(days, [0.0] * 90), 4, 0.05, 0.5)) == []


def test_level_shifts_of_stored_runs(spark):
    sizes = [10] * 4 + [10, 15, 15] + [5] * 4 + [1]
    history = runs_of_values(spark, *([2.0] * n for n in sizes))
    week = [ORDER + dt.timedelta(7 * i) for i in range(len(sizes))]
    want = [(m, "rise", week[5], week[6]) for m in ("gmv", "purchases")] + [(m, "fall", week[11], week[11]) for m in ("gmv", "purchases")]
    assert_same_rows(spark_rows(R.run_level_shifts(history.unionByName(history.limit(5)))), want)
    assert R.run_level_shifts(history.limit(0)).count() == 0


def test_every_cause_of_a_changed_month(spark):
    early, late, feb = TS(2023, 1, 12), TS(2023, 2, 20), D(2023, 2, 3)
    p = [approved(k, early, ORDER, ORDER) for k in (1, 2, 3, 4, 5)] + [approved(6, early, ORDER, None), approved(7, late, ORDER, ORDER)]
    p += [approved(2, late, ORDER, ORDER, "REEMBOLSADA"), approved(3, late, feb, feb), approved(6, late, ORDER, feb)]
    items = [dict(prod_item_id=1000 + k, purchase_value=10.0, transaction_datetime=early) for k in (1, 2, 3, 4, 5, 6, 7)]
    items += [dict(prod_item_id=1004, purchase_value=12.5, transaction_datetime=late)]
    extra = [dict(purchase_id=k, subsidiary="nacional", transaction_datetime=late if k == 5 else early) for k in range(1, 8)]
    jan = D(2023, 1, 1)
    want = [(jan, "stayed", "unchanged", 1, 0.0), (jan, "left", "status_not_approved", 1, -10.0), (jan, "left", "other_month", 1, -10.0),
            (jan, "stayed", "value_changed", 1, 2.5), (jan, "entered", "subsidiary_missing", 1, 10.0), (jan, "entered", "not_released", 1, 10.0),
            (jan, "entered", "not_arrived", 1, 10.0), (D(2023, 2, 1), "stayed", "unchanged", 1, 0.0)]
    assert_same_rows(spark_rows(Rv.gmv_change_causes(Sn.purchase_state_periods(*base_logs(spark, p, items, extra)))), want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compacted_logs_give_the_same_states(spark, scratch, folder):
    root = f"{data_root()}/{folder}"
    new = compaction.compact_logs(spark, root, scratch)
    assert compaction.compact_logs(spark, root, scratch).endswith(new)  # found again, with its scheme
    for cutoff in (D(2020, 11, 3), D(2021, 7, 7), None):
        states = [St.purchase_state(*cdc.Logs.read(spark, r).by_table().values(), cutoff) for r in (root, new)]
        assert_same_rows(*map(spark_rows, states))
    for table in S.CDC_LOGS:
        rows = cdc.read_cdc_events(spark, new, table)
        again = compaction.lasting_events(rows, table)
        assert again.exceptAll(rows).isEmpty() and rows.exceptAll(again).isEmpty()
        assert rows.count() < cdc.read_cdc_events(spark, root, table).count()
