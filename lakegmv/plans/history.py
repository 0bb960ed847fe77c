"""Reports on the stored snapshot history itself: audit trails, changes, runs, integrity."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.functions.dates import to_date
from lakegmv.functions.money import round_money, sum_money
from lakegmv.functions.validation import gmv_eligible, is_valid
from lakegmv.operators.latest import latest_per_key, newest_struct
from lakegmv.operators.versions import version_intervals
from lakegmv.plans.gmv import known_as_of, latest_snapshot
from lakegmv.plans.state import latest_events

# Fields whose change between two stored states of a purchase is reported, in reporting order.
TRACKED_FIELDS = ("order_date", "release_date", "purchase_status", "purchase_value", "subsidiary")


def current_snapshot_rows(history: DataFrame) -> DataFrame:
    """The newest stored row of every purchase, all eight columns unchanged."""
    return latest_snapshot(history.select(*S.SNAPSHOT_COLUMNS))


def snapshot_rows_known_as_of(history: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Each purchase's newest row among those stored on or before ``as_of``."""
    return latest_snapshot(known_as_of(history.select(*S.SNAPSHOT_COLUMNS), as_of))


def purchase_history(history: DataFrame, purchase_ids: Sequence[int] | DataFrame | None = None,
                     as_of: str | dt.date | None = None) -> DataFrame:
    """Every distinct recorded state of the purchases up to ``as_of``, in order.

    ``purchase_ids`` may be a short list (pushed to the scan as an IN filter)
    or a DataFrame whose first column holds the ids (a semi-join, for audits
    over many purchases).
    """
    rows = known_as_of(history.select(*S.SNAPSHOT_COLUMNS), as_of)
    if isinstance(purchase_ids, DataFrame):
        ids = purchase_ids.select(F.col(purchase_ids.columns[0]).cast("bigint").alias("purchase_id"))
        rows = rows.join(ids.distinct(), "purchase_id", "left_semi").select(*S.SNAPSHOT_COLUMNS)
    elif purchase_ids is not None:
        rows = rows.where(F.col("purchase_id").isin(*[int(i) for i in purchase_ids]))
    rest = [c for c in S.SNAPSHOT_COLUMNS if c not in ("purchase_id", "snapshot_date")]
    return rows.distinct().orderBy("purchase_id", "snapshot_date",
                                   *[F.col(c).asc_nulls_first() for c in rest])


def one_row_per_run(history: DataFrame) -> DataFrame:
    """One row per (snapshot_date, purchase_id): reruns resolved by the tie-break columns."""
    return latest_per_key(history.select(*S.SNAPSHOT_COLUMNS), ["purchase_id", "snapshot_date"],
                          list(S.SNAPSHOT_TIEBREAK), [])


def purchase_changes_between_snapshots(history: DataFrame) -> DataFrame:
    """Where a purchase's stored state changed from one of its snapshots to the next.

    ``changed`` lists the differing fields in a fixed order; NULL equals NULL.
    """
    runs = one_row_per_run(history)
    by_purchase = Window.partitionBy("purchase_id").orderBy("snapshot_date")
    prev = runs.select(
        "purchase_id", "snapshot_date",
        F.lag("snapshot_date").over(by_purchase).alias("previous_snapshot_date"),
        *[F.col(c) for c in TRACKED_FIELDS],
        *[F.lag(c).over(by_purchase).alias(f"_prev_{c}") for c in TRACKED_FIELDS],
    ).where(F.col("previous_snapshot_date").isNotNull())
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in TRACKED_FIELDS]),
        lambda x: x.isNotNull())
    return (prev.withColumn("changed", changed)
            .where(F.size("changed") > 0)
            .select("purchase_id", "snapshot_date", "previous_snapshot_date", "changed",
                    F.col("_prev_purchase_value").alias("old_purchase_value"),
                    F.col("purchase_value").alias("new_purchase_value")))


def snapshot_run_summary(history: DataFrame) -> DataFrame:
    """Per stored run: rows written (rerun copies included), purchases and their GMV, by date."""
    return _run_totals(history).orderBy("snapshot_date")


def _run_totals(history: DataFrame) -> DataFrame:
    """One unordered row per stored run with its row count, purchases and GMV."""
    rows = history.select(*S.SNAPSHOT_COLUMNS).where(F.col("snapshot_date").isNotNull())
    newest = newest_struct(rows, ["snapshot_date", "purchase_id"], S.SNAPSHOT_TIEBREAK, [])
    per_purchase = (rows.groupBy("snapshot_date", "purchase_id")
                    .agg(F.count(F.lit(1)).alias("_copies"), F.max(newest).alias("_newest")))
    return per_purchase.groupBy("snapshot_date").agg(
        F.sum("_copies").alias("row_count"), F.count("purchase_id").alias("purchases"),
        sum_money(F.col("_newest.purchase_value")).alias("gmv"))


def run_anomalies(history: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Each run against the previous one: a drop in purchases or a shift in GMV beyond ``threshold``.

    The window here runs over one row per stored run, a calendar's worth of
    rows, so a single ordered partition is fine.
    """
    runs = _run_totals(history).select("snapshot_date", "purchases", "gmv")
    w = Window.orderBy("snapshot_date")
    paired = runs.select(
        "snapshot_date", "purchases", "gmv",
        F.lag("snapshot_date").over(w).alias("previous_snapshot_date"),
        F.lag("purchases").over(w).alias("_prev_purchases"),
        F.lag("gmv").over(w).alias("_prev_gmv"),
    ).where(F.col("previous_snapshot_date").isNotNull())
    purchases_ratio = F.try_divide(F.col("purchases").cast("double"), F.col("_prev_purchases").cast("double"))
    gmv_ratio = F.when(F.col("_prev_gmv") != 0, F.try_divide(F.col("gmv"), F.col("_prev_gmv")))
    return (paired.select("snapshot_date", "previous_snapshot_date",
                          purchases_ratio.alias("purchases_ratio"), gmv_ratio.alias("gmv_ratio"))
            .withColumn("volume_drop", F.col("purchases_ratio") < F.lit(1 - threshold))
            .withColumn("gmv_shift", F.col("gmv_ratio").isNotNull()
                        & (F.abs(F.col("gmv_ratio") - 1) > F.lit(threshold)))
            .orderBy("snapshot_date"))


def duplicate_snapshot_rows(history: DataFrame) -> DataFrame:
    """(snapshot_date, purchase_id) pairs stored more than once, with copies and distinct versions."""
    rows = history.select(*S.SNAPSHOT_COLUMNS)
    per_row = rows.groupBy(*S.SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("snapshot_date", "purchase_id")
            .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1))


def snapshot_integrity_checks(history: DataFrame) -> DataFrame:
    """One count per rule the history's writer promises; zeros included.

    The two rerun checks count (snapshot_date, purchase_id) pairs, the others
    count rows; each family is one aggregate, unpivoted into named rows.
    """
    rows = history.select(*S.SNAPSHOT_COLUMNS)
    pair_checks = duplicate_snapshot_rows(rows).agg(
        F.count(F.lit(1)).alias("rerun_duplicates"),
        F.count_if(F.col("versions") > 1).alias("rerun_conflicts"))
    row_checks = rows.agg(
        F.count_if(~F.coalesce(F.col("transaction_date") == F.col("order_date"), F.lit(False)))
        .alias("partition_mismatch"),
        F.count_if(~gmv_eligible()).alias("not_eligible"),
        F.count_if(F.col("purchase_value").isNull()).alias("value_missing"),
        F.count_if(F.col("purchase_value") != round_money("purchase_value")).alias("value_not_rounded"),
    )

    def named(counts: DataFrame) -> DataFrame:
        return counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("offending"))
            for c in counts.columns])).alias("c")).select("c.check_name", "c.offending")

    return named(pair_checks).unionByName(named(row_checks))


def subsidiary_distribution(history: DataFrame, snapshot_date: str | dt.date | None = None) -> DataFrame:
    """Purchases and their share per subsidiary in one run (default: the latest run).

    The share is taken against the run's total with a window over the grouped
    result, a handful of rows.
    """
    rows = history.select(*S.SNAPSHOT_COLUMNS)
    if snapshot_date is None:
        latest = rows.agg(F.max("snapshot_date").alias("_d"))
        run = rows.join(latest, F.col("snapshot_date") == F.col("_d")).drop("_d")
    else:
        run = rows.where(F.col("snapshot_date") == F.lit(to_date(snapshot_date)))
    one = latest_per_key(run, ["snapshot_date", "purchase_id"], list(S.SNAPSHOT_TIEBREAK), [])
    counts = one.groupBy("subsidiary").agg(F.count(F.lit(1)).alias("purchases"))
    total = F.sum("purchases").over(Window.partitionBy())
    return counts.select("subsidiary", "purchases", (F.col("purchases") / total).alias("share"))


def missing_snapshot_runs(history: DataFrame, calendar: Sequence[dt.date]) -> DataFrame:
    """Scheduled run dates for which the history stores no row: runs that failed or never happened.

    The calendar is a driver-side parameter (one row per scheduled run); the
    history side is reduced to its distinct run dates before the comparison.
    """
    spark = history.sparkSession
    days = sorted({to_date(d) for d in calendar})
    scheduled = spark.createDataFrame([(d,) for d in days], "snapshot_date date")
    stored = history.select("snapshot_date").distinct()
    return scheduled.join(stored, "snapshot_date", "left_anti").orderBy("snapshot_date")


def gmv_by_producer_month(history: DataFrame, purchases: DataFrame) -> DataFrame:
    """GMV per producer and order month as it stands now and as it stood when the month closed.

    At close, a purchase counts with its newest row for that month stored by the month's last day. The producer is that of
    the purchase's current event; purchases without one form a group of their own.
    """
    rows = history.select(*S.SNAPSHOT_COLUMNS, F.trunc("order_date", "month").alias("order_month"))
    by_close = rows.where(F.col("snapshot_date") <= F.last_day("order_date"))
    closed = latest_per_key(by_close, ["purchase_id", "order_month"], "snapshot_date", S.SNAPSHOT_TIEBREAK)
    counted = (latest_snapshot(rows).withColumn("_now", F.lit(True))
               .unionByName(closed.withColumn("_now", F.lit(False))))
    producers = latest_events(purchases, S.PURCHASE).select("purchase_id", "producer_id")
    now = F.col("_now")
    totals = counted.join(producers, "purchase_id", "left").groupBy("producer_id", "order_month").agg(
        sum_money(F.when(now, F.col("purchase_value"))).alias("gmv"),
        sum_money(F.when(~now, F.col("purchase_value"))).alias("gmv_at_close"),
        F.count(F.when(now, F.col("purchase_id"))).alias("purchase_count"),
        F.count(F.when(~now, F.col("purchase_id"))).alias("count_at_close"))
    change = F.coalesce("gmv", F.lit(0.0)) - F.coalesce("gmv_at_close", F.lit(0.0))
    return totals.withColumn("gmv_change", round_money(change))


def item_value_corrections(history: DataFrame, purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Days on which the item value of a purchase changed after the purchase was first stored.

    Values are compared from one arrival day to the next, as rounded for the history. An item's first
    value corrects nothing.
    """
    arrived = items.where(is_valid(S.PRODUCT_ITEM) & F.col(S.ARRIVAL_DATE).isNotNull())
    by_day = Window.partitionBy("prod_item_id").orderBy("valid_from")
    values = (version_intervals(arrived, "prod_item_id", S.ARRIVAL_DATE, S.ARRIVAL_TS, S.tiebreak_columns(S.PRODUCT_ITEM))
              .select("prod_item_id", F.col("valid_from").alias("corrected_on"), round_money("purchase_value").alias("new_value"),
                      F.lag(round_money("purchase_value")).over(by_day).alias("old_value")))
    stored = history.groupBy("purchase_id").agg(F.min("snapshot_date").alias("first_stored"))
    current = latest_events(purchases, S.PURCHASE).select("purchase_id", "prod_item_id")
    return (stored.join(current, "purchase_id").join(values.where(F.col("old_value") != F.col("new_value")), "prod_item_id")
            .where(F.col("corrected_on") > F.col("first_stored"))
            .select("purchase_id", "prod_item_id", "first_stored", "corrected_on", "old_value", "new_value"))
