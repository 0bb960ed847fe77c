"""The daily GMV snapshot: CDC logs in, one row per GMV-eligible purchase out.

A run for snapshot date D (run date minus one day) sees only events that
arrived on or before D, so any past date can be rebuilt and a rerun gives the
same rows. Snapshots are full: every eligible purchase is written on every run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.functions.dates import distinct_sorted, snapshot_date_for, to_date
from lakegmv.functions.money import round_money
from lakegmv.functions.validation import gmv_eligible, is_valid
from lakegmv.operators.versions import explode_onto_dates, last_date_within, version_intervals
from lakegmv.plans.gmv import latest_snapshot
from lakegmv.plans.quality import record_run_quality
from lakegmv.plans.state import arrived_by, purchase_state
from lakegmv.session import path_exists, stored
from lakegmv.sources import history as H

ROWS_PER_TASK = 2_000_000  # of a backfill; they are sorted by order date in memory


def project_snapshot(state: DataFrame, snapshot_date: str | dt.date | None) -> DataFrame:
    """The eight history columns: stamp the date, round the value, copy the order date.

    With ``snapshot_date=None`` the frame must already carry a ``snapshot_date`` column.
    """
    stamp = F.col("snapshot_date") if snapshot_date is None else F.lit(to_date(snapshot_date))
    return state.select(
        stamp.alias("snapshot_date"),
        "purchase_id", "order_date", "release_date", "purchase_status",
        round_money("purchase_value").alias("purchase_value"),
        "subsidiary",
        F.col("order_date").alias("transaction_date"),
    )


def build_snapshot(purchases: DataFrame, items: DataFrame, extra: DataFrame,
                   snapshot_date: str | dt.date, cutoff_events: bool = True,
                   retractions: bool = False) -> DataFrame:
    """Snapshot rows of one run.

    ``cutoff_events=False`` reads every event regardless of when it arrived, as
    a run stamped by the clock does. ``retractions=True`` stores every purchase
    state, eligible or not, so readers can drop a purchase whose newest state
    left GMV; keep one mode per history table.
    """
    state = purchase_state(purchases, items, extra, snapshot_date if cutoff_events else None)
    if not retractions:
        state = state.where(gmv_eligible())
    return project_snapshot(state, snapshot_date)


def eligible_periods(purchases: DataFrame, items: DataFrame, extra: DataFrame, until: str | dt.date) -> DataFrame:
    """The states in which purchases count in GMV, as runs up to ``until`` see them, with the days that each holds.

    A run on any day from ``valid_from`` to the day before ``valid_to`` (NULL: still valid) stores that state. There is
    one row for each change of a purchase, however many runs there are, so move these rows rather than those of the runs.
    """
    periods = purchase_state_periods(*(arrived_by(df, until) for df in (purchases, items, extra)))
    return periods.where(gmv_eligible()).withColumn("valid_to", F.date_add("valid_to", 1))


def snapshots_on(periods: DataFrame, dates: Sequence[str | dt.date]) -> DataFrame:
    """Snapshot rows for each listed date, as the single-date run would write them, from ``eligible_periods``."""
    days = distinct_sorted(dates)
    rows = explode_onto_dates(periods, days or [dt.date(1970, 1, 1)])
    return project_snapshot(rows if days else rows.where(F.lit(False)), None)


def clock_snapshot(purchases: DataFrame, items: DataFrame, extra: DataFrame, now: dt.datetime) -> DataFrame:
    """A run launched at ``now`` by a clock: stamped the day before, reading every event that has
    arrived by ``now`` (including the early hours of the run's own day)."""
    arrived = F.col(S.ARRIVAL_TS) <= F.lit(now.replace(tzinfo=None)).cast("timestamp_ntz")
    return build_snapshot(purchases.where(arrived), items.where(arrived), extra.where(arrived),
                          snapshot_date_for(now.date()), cutoff_events=False)


def snapshot_series(purchases: DataFrame, items: DataFrame, extra: DataFrame,
                    dates: Sequence[str | dt.date]) -> DataFrame:
    """The rows runs on each of ``dates`` would have written, computed in one pass.

    Equals the union of :func:`build_snapshot` over the dates. Instead of
    re-reading and re-deduplicating the logs per date, the logs are turned once
    into the periods in which each state held, and only those are expanded onto
    the listed dates.
    """
    days = distinct_sorted(dates)
    return snapshots_on(eligible_periods(purchases, items, extra, days[-1] if days else dt.date(1970, 1, 1)), days)


def run_daily_snapshot(spark: SparkSession, purchases: DataFrame, items: DataFrame, extra: DataFrame,
                       snapshot_date: str | dt.date, path: str, table: str | None = None,
                       quality_path: str | None = None) -> bool:
    """The daily job: build one snapshot, append it once, make the partitions visible.

    Reruns of a date add no rows and never touch stored ones. With
    ``quality_path`` the run also records, beside its snapshot date, how many
    events of each log it saw, rejected and superseded. Returns True when this call wrote the run.
    """
    day = to_date(snapshot_date)
    pending = day not in H.committed_runs(spark, path)
    if pending and quality_path is not None:
        record_run_quality(spark, {S.PURCHASE: purchases, S.PRODUCT_ITEM: items, S.EXTRA_INFO: extra}, [day], quality_path)
    written = pending and bool(H.append_snapshot_once(build_snapshot(purchases, items, extra, day), path, [day]))
    if table is not None:
        H.create_snapshot_table(spark, table, path)
        H.recover_partitions(spark, table)
    return bool(written)


def backfill_snapshots(spark: SparkSession, purchases: DataFrame, items: DataFrame, extra: DataFrame,
                       dates: Sequence[str | dt.date], path: str, table: str | None = None,
                       dates_per_job: int = 26) -> list[dt.date]:
    """Write the history daily runs on ``dates`` would have written; resumable.

    Dates whose append completed are skipped, so a backfill stopped part way
    resumes where it left off, and a date cut short is finished without
    duplicates. The periods of each state are computed once and stored in
    the shared checkpoint folder; dates are then appended in groups of
    ``dates_per_job``, each committing on its own, which bounds the work lost
    to a failure. Periods are brought together by order date before they are
    expanded, so the many rows of the runs are written where they are made.
    Returns the dates written by this call.
    """
    days = [d for d in distinct_sorted(dates) if d not in H.committed_runs(spark, path)]
    written: list[dt.date] = []
    if days:
        periods = stored(eligible_periods(purchases, items, extra, days[-1]))
        for start in range(0, len(days), dates_per_job):
            group = days[start:start + dates_per_job]
            seen = periods.where((F.col("valid_from") <= F.lit(group[-1]))
                                 & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(group[0]))))
            tasks = max(spark.sparkContext.defaultParallelism, -(-seen.count() * len(group) // ROWS_PER_TASK))
            by_date = seen.repartitionByRange(tasks, "order_date", "purchase_id").sortWithinPartitions("order_date", "purchase_id")
            written += H.append_snapshot_once(snapshots_on(by_date, group), path, group, clustered=True)
    if table is not None and H.is_committed(spark, path):
        H.create_snapshot_table(spark, table, path)
        H.recover_partitions(spark, table)
    return written


def purchase_state_periods(purchases: DataFrame, items: DataFrame, extra: DataFrame) -> DataFrame:
    """Every purchase's states as spans of days, ``valid_from`` to ``valid_to`` (the last day; NULL if still valid).

    On any day inside a span, the state is what ``purchase_state`` gives for that day as cutoff. Versions of the three
    logs are joined where their days overlap, and neighbouring spans with equal states are merged.
    """
    def spans(df: DataFrame, table: str) -> DataFrame:
        arrived = df.where(is_valid(table) & F.col(S.ARRIVAL_DATE).isNotNull())
        return version_intervals(arrived, S.BUSINESS_KEYS[table], S.ARRIVAL_DATE, S.ARRIVAL_TS, S.tiebreak_columns(table))

    def overlay(state: DataFrame, versions: DataFrame, key: str, value: str) -> DataFrame:
        """Cut the state's spans where a value changes; before its first version it is NULL."""
        known = versions.select(F.col(key).alias("_key"), F.col(value).alias("_value"), F.col("valid_from").alias("_from"),
                                F.col("valid_to").alias("_to"))
        pending = known.groupBy("_key").agg(F.min("_from").alias("_to")).select(
            "_key", F.lit(None).cast(known.schema["_value"].dataType).alias("_value"),
            F.lit(None).cast("date").alias("_from"), "_to")
        overlap = ((F.col(key) == F.col("_key"))
                   & (F.col("_from").isNull() | F.col("valid_to").isNull() | (F.col("_from") < F.col("valid_to")))
                   & (F.col("_to").isNull() | (F.col("_to") > F.col("valid_from"))))
        return (state.join(known.unionByName(pending), overlap, "left")
                .withColumns({"valid_from": F.greatest("valid_from", "_from"), "valid_to": F.least("valid_to", "_to"),
                              value: F.col("_value")})
                .drop("_key", "_value", "_from", "_to"))

    state = spans(purchases, S.PURCHASE).select("purchase_id", "prod_item_id", "order_date", "release_date",
                                                "purchase_status", "valid_from", "valid_to")
    state = overlay(state, spans(extra, S.EXTRA_INFO), "purchase_id", "subsidiary")
    state = overlay(state, spans(items, S.PRODUCT_ITEM), "prod_item_id", "purchase_value")
    fields = ("order_date", "release_date", "purchase_status", "purchase_value", "subsidiary")
    days = Window.partitionBy("purchase_id").orderBy("valid_from")
    packed = state.select("purchase_id", "valid_from", F.struct(
        *(round_money(c).alias(c) if c == "purchase_value" else F.col(c) for c in fields)).alias("_state"))
    changed = (packed.withColumn("_before", F.lag("_state").over(days))
               .where(F.col("_before").isNull() | ~F.col("_state").eqNullSafe(F.col("_before"))))
    return changed.select("purchase_id", "valid_from", F.date_sub(F.lead("valid_from").over(days), 1).alias("valid_to"),
                          *(F.col(f"_state.{c}").alias(c) for c in fields))


def last_rows_of_series(purchases: DataFrame, items: DataFrame, extra: DataFrame, dates: Sequence[str | dt.date]) -> DataFrame:
    """Of the rows that runs on ``dates`` would have written, the last one of each unbroken state of a purchase.

    Reports that take a purchase's newest row need no other. There is at most one row for each change of a purchase,
    however many runs the calendar has.
    """
    days = distinct_sorted(dates)
    until = days[-1] if days else dt.date(1970, 1, 1)
    periods = purchase_state_periods(*(arrived_by(df, until) for df in (purchases, items, extra)))
    rows = periods.where(gmv_eligible()).withColumn("snapshot_date", last_date_within(days, F.col("valid_from"), F.col("valid_to")))
    return project_snapshot(rows.where(F.col("snapshot_date").isNotNull()), None)


def changed_snapshot_rows(purchases: DataFrame, items: DataFrame, extra: DataFrame, history: DataFrame,
                          snapshot_date: str | dt.date) -> DataFrame:
    """Rows a change-only run stores: eligible purchases whose state differs from their last stored row.

    A purchase with no earlier stored row is new and stored. Compared fields
    are order date, release date, status, value and subsidiary, NULL equal to
    NULL. The comparison reads each purchase's newest row stored before the run.
    """
    day = to_date(snapshot_date)
    rows = build_snapshot(purchases, items, extra, day)
    before = history.select(*S.SNAPSHOT_COLUMNS).where(F.col("snapshot_date") < F.lit(day))
    last = latest_snapshot(before).select(
        "purchase_id", *[F.col(c).alias(f"_last_{c}") for c in S.SNAPSHOT_TIEBREAK[:-1]],
        F.lit(True).alias("_stored"))
    joined = rows.join(last, "purchase_id", "left")
    differs = F.col("_stored").isNull()
    for c in S.SNAPSHOT_TIEBREAK[:-1]:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_last_{c}"))
    return joined.where(differs).select(*S.SNAPSHOT_COLUMNS)


def run_change_only_snapshot(spark: SparkSession, purchases: DataFrame, items: DataFrame, extra: DataFrame,
                             snapshot_date: str | dt.date, path: str, given: DataFrame | None = None) -> None:
    """Append only the purchases whose state changed since their last stored row; rerun-safe.

    Rows are compared with all that ``path`` stores and, if there is one, with the ``given`` history too.
    """
    day = to_date(snapshot_date)
    history = H.read_snapshots(spark, path) if path_exists(spark, path) else None
    if given is not None:
        history = given if history is None else given.unionByName(history)
    if history is None:
        rows = build_snapshot(purchases, items, extra, day)
    else:
        rows = changed_snapshot_rows(purchases, items, extra, history, day)
    H.append_snapshot_once(rows, path, [day])


def history_corrections(purchases: DataFrame, items: DataFrame, extra: DataFrame, history: DataFrame,
                        snapshot_date: str | dt.date) -> DataFrame:
    """Current rows, stamped ``snapshot_date``, of stored purchases whose state in the logs has changed since.

    Compared are the newest row stored before that date and the state of that day, eligible for GMV or not: a refund is
    what a daily run never stores. Purchases that were never stored or that the logs don't know give no row.
    """
    day = to_date(snapshot_date)
    before = history.select(*S.SNAPSHOT_COLUMNS).where(F.col("snapshot_date") < F.lit(day))
    stored = latest_snapshot(before).select("purchase_id", *[F.col(c).alias(f"_stored_{c}") for c in S.SNAPSHOT_TIEBREAK[:-1]])
    differs = F.lit(False)
    for c in S.SNAPSHOT_TIEBREAK[:-1]:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_stored_{c}"))
    current = project_snapshot(purchase_state(purchases, items, extra, day), day)
    return current.join(stored, "purchase_id").where(differs).select(*S.SNAPSHOT_COLUMNS)


def run_history_corrections(purchases: DataFrame, items: DataFrame, extra: DataFrame, snapshot_date: str | dt.date,
                            path: str) -> None:
    """Append ``history_corrections`` to the history at ``path``, once for each date; stored rows stay as they are.

    A daily run of the same date may have stored some of these rows already; they aren't stored again.
    """
    history = H.read_snapshots(purchases.sparkSession, path)
    rows = history_corrections(purchases, items, extra, history, snapshot_date)
    H.append_snapshot_once(rows, path, [to_date(snapshot_date)], job="corrections")
