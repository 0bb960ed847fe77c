"""Data-quality reports over the CDC logs: validation, duplicates, keys and lateness.

Each report is a handful of aggregates per log. Per-log results are tiny
(one row per log, per day or per check) and are stacked with ``unionByName``;
the heavy work is always a grouped aggregate that combines map-side, so a key
or a group of copies holding a large share of a log never lands whole in one
task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.functions.dates import distinct_sorted
from lakegmv.functions.money import round_money, sum_rounded_money
from lakegmv.functions.validation import exclusion_reason, gmv_eligible, is_valid, reject_reason
from lakegmv.plans.gmv import latest_snapshot
from lakegmv.plans.state import latest_events, purchase_state, valid_events
from lakegmv.session import path_exists

Tables = Mapping[str, DataFrame]

COPIES_PER_PART = 1_000_000  # copies of one event that a task writes out at once
RUN_COUNTS = "snapshot_date date, source_table string, received bigint, rejected bigint, superseded bigint"


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quality_counts(logs: Tables) -> DataFrame:
    """Per log: rows received, kept and rejected by validation, and the percentage invalid.

    ``record_run_quality`` stores what single runs saw, so each run's intake can be compared with the last.
    """
    frames = []
    for table in S.CDC_LOGS:
        counts = logs[table].agg(F.count(F.lit(1)).alias("received"),
                                 F.count_if(~is_valid(table)).alias("rejected"))
        frames.append(counts.select(
            F.lit(table).alias("source_table"), "received",
            (F.col("received") - F.col("rejected")).alias("kept"), "rejected",
            F.when(F.col("received") > 0, F.col("rejected") * 100.0 / F.col("received")).alias("pct_invalid")))
    return _stack(frames)


def run_quality(logs: Tables, dates: Sequence[str | dt.date]) -> DataFrame:
    """Per run date and log: events that had arrived by then, those rejected, and those superseded.

    All dates are answered in one pass. Each log is reduced to counts per arrival day, with a key counted on
    the day of its first valid event, and the days are added up onto the run dates after them. Events without an
    arrival date belong to no run.
    """
    days = distinct_sorted(dates)
    spark = logs[S.PURCHASE].sparkSession
    frames = [spark.createDataFrame([(d, t, 0, 0, 0) for d in days for t in S.CDC_LOGS], RUN_COUNTS)]
    later_runs = F.explode(F.filter(F.array(*map(F.lit, days)).cast("array<date>"), lambda d: d >= F.col(S.ARRIVAL_DATE)))
    for table in S.CDC_LOGS:
        volume = logs[table].groupBy(S.ARRIVAL_DATE).agg(F.count(F.lit(1)).alias("received"),
                                                         F.count_if(~is_valid(table)).alias("rejected"))
        keys = (valid_events(logs[table], table).groupBy(S.BUSINESS_KEYS[table])
                .agg(F.min(S.ARRIVAL_DATE).alias(S.ARRIVAL_DATE)).groupBy(S.ARRIVAL_DATE).agg(F.count(F.lit(1)).alias("keys")))
        for counts, superseded in ((volume, F.col("received") - F.col("rejected")), (keys, -F.col("keys"))):
            frames.append(counts.select(
                later_runs.alias("snapshot_date"), F.lit(table).alias("source_table"),
                *(F.col(c) if c in counts.columns else F.lit(0).cast("long").alias(c) for c in ("received", "rejected")),
                superseded.alias("superseded")))
    return (_stack(frames).groupBy("snapshot_date", "source_table")
            .agg(*(F.sum(c).alias(c) for c in ("received", "rejected", "superseded"))))


def record_run_quality(spark: SparkSession, logs: Tables, dates: Sequence[str | dt.date], path: str) -> None:
    """Store the counts of each run beside its date, unless they are there already.

    One call adds one file, with all counts or, if it is cut short, none.
    """
    stored = set()
    if path_exists(spark, path):
        stored = {r.snapshot_date for r in spark.read.schema(RUN_COUNTS).parquet(path)
                  .select("snapshot_date").distinct().collect()}
    if new := [d for d in distinct_sorted(dates) if d not in stored]:
        run_quality(logs, new).coalesce(1).write.mode("append").parquet(path)


def recorded_run_quality(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts of all runs, one row per run and log, with the share invalid."""
    return spark.read.schema(RUN_COUNTS).parquet(path).select(
        "snapshot_date", "source_table", "received", (F.col("received") - F.col("rejected")).alias("kept"), "rejected",
        "superseded", F.when(F.col("received") > 0, F.col("rejected") * 100.0 / F.col("received")).alias("pct_invalid"))


def daily_arrival_volume(logs: Tables) -> DataFrame:
    """Rows received and rejected per log and arrival day; days without arrivals have no row."""
    frames = [logs[t].groupBy(F.lit(t).alias("source_table"), S.ARRIVAL_DATE)
              .agg(F.count(F.lit(1)).alias("received"), F.count_if(~is_valid(t)).alias("rejected"))
              for t in S.CDC_LOGS]
    return _stack(frames)


def reject_rise_anomalies(logs: Tables, threshold: float = 0.3) -> DataFrame:
    """Arrival days whose reject share rises, or whose volume drops, against the previous arrival day.

    The window runs over one row per log and day, a calendar's worth of rows.
    """
    daily = daily_arrival_volume(logs).withColumn(
        "reject_share", F.col("rejected").cast("double") / F.col("received"))
    w = Window.partitionBy("source_table").orderBy(S.ARRIVAL_DATE)
    paired = daily.select(
        "source_table", S.ARRIVAL_DATE, "reject_share", "received",
        F.lag(S.ARRIVAL_DATE).over(w).alias("previous_date"),
        F.lag("reject_share").over(w).alias("previous_share"),
        F.lag("received").over(w).alias("_prev_received"),
    ).where(F.col("previous_date").isNotNull())
    ratio = F.col("received").cast("double") / F.col("_prev_received")
    return paired.select(
        "source_table", S.ARRIVAL_DATE, "previous_date", "reject_share", "previous_share",
        ratio.alias("volume_ratio"),
        ((F.col("reject_share") > F.col("previous_share") * (1 + threshold))
         & (F.col("reject_share") > 0)).alias("reject_rise"),
        (ratio < 1 - threshold).alias("volume_drop"))


def required_null_counts(tables: Tables) -> DataFrame:
    """NULL count of every column declared NOT NULL, per source table, zeros included."""
    frames = []
    for table in S.SOURCE_TABLES:
        cols = S.REQUIRED_COLUMNS[table]
        counts = tables[table].agg(F.count(F.lit(1)).alias("_total"),
                                   *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("source_table"), F.lit(c).alias("column_name"),
                     F.col(c).alias("null_rows"), F.col("_total").alias("total_rows"))
            for c in cols])).alias("r")).select("r.*"))
    return _stack(frames)


def dedup_counts(logs: Tables) -> DataFrame:
    """Per log: valid rows, distinct business keys among them, and the valid rows superseded."""
    frames = []
    for table in S.CDC_LOGS:
        valid = valid_events(logs[table], table)
        counts = valid.agg(F.count(F.lit(1)).alias("valid_rows"),
                           F.count_distinct(S.BUSINESS_KEYS[table]).alias("current_keys"))
        frames.append(counts.select(F.lit(table).alias("source_table"), "valid_rows", "current_keys",
                                    (F.col("valid_rows") - F.col("current_keys")).alias("superseded")))
    return _stack(frames)


def exact_duplicate_events(tables: Tables) -> DataFrame:
    """Per source table: rows, distinct rows (NULLs equal) and the exact resends among them."""
    frames = []
    for table in S.SOURCE_TABLES:
        df = tables[table].select(*S.columns(table))
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        counts = per_row.agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(counts.select(
            F.lit(table).alias("source_table"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.col("distinct_rows"),
            (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).cast("bigint")
            .alias("repeated_copies")))
    return _stack(frames)


def conflicting_events(logs: Tables) -> DataFrame:
    """Keys with two or more different valid events at the very same arrival instant."""
    frames = []
    for table in S.CDC_LOGS:
        key = S.BUSINESS_KEYS[table]
        df = valid_events(logs[table], table).select(*S.columns(table))
        distinct_rows = df.distinct()
        frames.append(distinct_rows.groupBy(F.lit(table).alias("source_table"),
                                            F.col(key).alias("event_key"), S.ARRIVAL_TS)
                      .agg(F.count(F.lit(1)).alias("versions"))
                      .where(F.col("versions") >= 2))
    return _stack(frames)


def superseded_events(logs: Tables) -> DataFrame:
    """Valid events that lost to a newer version of their key, or are extra copies of the winner.

    A key's winner arrived at the key's newest time, so all rows but one of that time are superseded, and all
    rows of earlier times. Rows are counted per key and time and written out again from the counts, in
    parts of ``COPIES_PER_PART``. Keys, times and parts are shuffled together, so neither a key nor a group
    of copies that holds a third of a log meets in one task.
    """
    frames = []
    for table in S.CDC_LOGS:
        counts = (valid_events(logs[table], table).groupBy(F.col(S.BUSINESS_KEYS[table]).alias("event_key"), S.ARRIVAL_TS)
                  .agg(F.count(F.lit(1)).alias("_n")))
        newest = (counts.groupBy(F.col("event_key").alias("_key")).agg(F.max(F.struct(S.ARRIVAL_TS, "_n")).alias("_newest"))
                  .select("_key", F.col(f"_newest.{S.ARRIVAL_TS}").alias("_time"), _last_part("_newest._n").alias("_winner_part")))
        parts = counts.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), _last_part("_n"))))
        winner = ((F.col("event_key") == F.col("_key")) & F.col(S.ARRIVAL_TS).eqNullSafe(F.col("_time"))
                  & (F.col("_part") == F.col("_winner_part")))
        rows = F.least(F.col("_n") - F.col("_part") * COPIES_PER_PART, F.lit(COPIES_PER_PART))
        lost = rows - F.when(F.col("_key").isNotNull(), 1).otherwise(0)
        frames.append(parts.join(newest, winner, "left")
                      .select(F.lit(table).alias("source_table"), "event_key", S.ARRIVAL_TS,
                              F.explode(F.array_repeat(F.lit(1), lost.cast("int"))).alias("_one")).drop("_one"))
    return _stack(frames)


def _last_part(rows: str) -> Column:
    return F.floor((F.col(rows) - 1) / COPIES_PER_PART)


def rejected_events(logs: Tables) -> DataFrame:
    """Every rejected log row, repeats kept, with its table and the first rule it breaks."""
    frames = [logs[t].where(~is_valid(t)).select(
        F.lit(t).alias("source_table"), reject_reason(t).alias("reason"),
        F.col(S.BUSINESS_KEYS[t]).alias("event_key"), S.ARRIVAL_TS) for t in S.CDC_LOGS]
    return _stack(frames)


def quarantine_rows(log: DataFrame, table: str) -> DataFrame:
    """The rejected rows of one log, whole, with their reason: what a quarantine table stores."""
    return log.where(~is_valid(table)).select(*log.columns, reject_reason(table).alias("reject_reason"))


def _orphans(tables: Tables, child: str, col: str, parent: str, parent_col: str) -> DataFrame:
    """Referring values of one foreign key that no row of the parent has, with their row counts.

    The referring side is counted per value first (map-side combined), so a
    value repeated across a large share of rows reaches the anti-join once.
    """
    refs = (tables[child].where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("event_key")).agg(F.count(F.lit(1)).alias("row_count")))
    parents = (tables[parent].select(F.col(parent_col).alias("event_key")).where(F.col("event_key").isNotNull())
               .distinct())
    return refs.join(parents, "event_key", "left_anti")


def orphan_events(tables: Tables) -> DataFrame:
    """Foreign-key values that point at nothing, with the number of referring rows."""
    return _stack([_orphans(tables, child, col, parent, parent_col)
                   .select(F.lit(child).alias("source_table"), "event_key", "row_count")
                   for _name, child, col, parent, parent_col in S.FOREIGN_KEYS])


def constraint_violations(tables: Tables) -> DataFrame:
    """Counts of broken declared constraints, one row per check, zeros included."""
    checks = []
    for table, key in S.PRIMARY_KEYS.items():
        repeated = (tables[table].where(F.col(key).isNotNull()).groupBy(key)
                    .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
        checks.append(repeated.agg(F.count(F.lit(1)).alias("offending_keys"),
                                   F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("offending_rows"))
                      .select(F.lit(f"pk_{table}").alias("check_name"), "offending_keys", "offending_rows"))
    for name, child, col, parent, parent_col in S.FOREIGN_KEYS:
        checks.append(_orphans(tables, child, col, parent, parent_col)
                      .agg(F.count(F.lit(1)).alias("offending_keys"),
                           F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("offending_rows"))
                      .select(F.lit(name).alias("check_name"), "offending_keys", "offending_rows"))
    for table in S.SOURCE_TABLES:
        cols = S.REQUIRED_COLUMNS[table]
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        counts = tables[table].agg(F.count_if(any_null).alias("offending_rows"),
                                   *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        with_null = sum((F.when(F.col(c) > 0, 1).otherwise(0) for c in cols), F.lit(0))
        checks.append(counts.select(F.lit(f"not_null_{table}").alias("check_name"),
                                    with_null.cast("bigint").alias("offending_keys"), "offending_rows"))
    return _stack(checks)


def late_arrival_profile(logs: Tables) -> DataFrame:
    """How many days after the order the item and the subsidiary first arrive, per lag."""
    current = latest_events(logs[S.PURCHASE], S.PURCHASE, only=("purchase_id", "prod_item_id", "order_date"))
    item_first = (valid_events(logs[S.PRODUCT_ITEM], S.PRODUCT_ITEM)
                  .groupBy("prod_item_id").agg(F.min(S.ARRIVAL_DATE).alias("_first")))
    extra_first = (valid_events(logs[S.EXTRA_INFO], S.EXTRA_INFO)
                   .groupBy("purchase_id").agg(F.min(S.ARRIVAL_DATE).alias("_first")))
    item_lag = current.join(item_first, "prod_item_id").select(
        F.lit(S.PRODUCT_ITEM).alias("source_table"), F.datediff("_first", "order_date").alias("lag_days"))
    extra_lag = current.join(extra_first, "purchase_id").select(
        F.lit(S.EXTRA_INFO).alias("source_table"), F.datediff("_first", "order_date").alias("lag_days"))
    return (item_lag.unionByName(extra_lag).groupBy("source_table", "lag_days")
            .agg(F.count(F.lit(1)).alias("purchases")))


def business_indicators(logs: Tables, cutoff: str | dt.date | None = None) -> DataFrame:
    """One-row summary of the state: purchases, approved, eligible, excluded and GMV."""
    state = purchase_state(logs[S.PURCHASE], logs[S.PRODUCT_ITEM], logs[S.EXTRA_INFO], cutoff)
    eligible = gmv_eligible()
    summary = state.agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("purchase_status") == S.STATUS_APPROVED).alias("approved"),
        F.count_if(eligible).alias("eligible"),
        sum_rounded_money(F.when(eligible, F.col("purchase_value"))).alias("gmv"))
    return summary.select("purchases", "approved", "eligible",
                          (F.col("purchases") - F.col("eligible")).alias("excluded"), "gmv")


def gmv_exclusion_reasons(logs: Tables, cutoff: str | dt.date | None = None) -> DataFrame:
    """Every purchase of the state left out of GMV, with the first rule it fails."""
    state = purchase_state(logs[S.PURCHASE], logs[S.PRODUCT_ITEM], logs[S.EXTRA_INFO], cutoff)
    return (state.withColumn("reason", exclusion_reason()).where(F.col("reason").isNotNull())
            .select("purchase_id", "reason", "purchase_status", "order_date"))


def stale_gmv_purchases(history: DataFrame, logs: Tables) -> DataFrame:
    """Stored purchases whose newest stored GMV state disagrees with the logs' current state."""
    stored = latest_snapshot(history.select(*S.SNAPSHOT_COLUMNS)).select(
        "purchase_id", F.col("snapshot_date").alias("stored_snapshot_date"),
        F.col("order_date").alias("_s_order_date"), F.col("subsidiary").alias("_s_subsidiary"),
        F.col("purchase_value").alias("_s_value"))
    current = purchase_state(logs[S.PURCHASE], logs[S.PRODUCT_ITEM], logs[S.EXTRA_INFO]).select(
        "purchase_id", F.lit(True).alias("_present"), "order_date", "release_date", "purchase_status",
        "subsidiary", round_money("purchase_value").alias("_value"))
    both = stored.join(current, "purchase_id", "left")
    reason = (F.when(F.col("_present").isNull(), F.lit("not_in_logs"))
              .when(~gmv_eligible(), F.lit("no_longer_eligible"))
              .when(~F.col("order_date").eqNullSafe(F.col("_s_order_date")), F.lit("order_date_changed"))
              .when(~F.col("subsidiary").eqNullSafe(F.col("_s_subsidiary")), F.lit("subsidiary_changed"))
              .when(~F.col("_value").eqNullSafe(F.col("_s_value")), F.lit("value_changed")))
    return (both.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("purchase_id", "reason", "stored_snapshot_date",
                    F.col("purchase_status").alias("current_status")))


__all__ = [
    "business_indicators", "conflicting_events", "constraint_violations", "daily_arrival_volume",
    "dedup_counts", "exact_duplicate_events", "gmv_exclusion_reasons", "late_arrival_profile", "orphan_events",
    "quality_counts", "quarantine_rows", "record_run_quality", "recorded_run_quality", "run_quality", "reject_rise_anomalies", "rejected_events", "required_null_counts",
    "stale_gmv_purchases", "superseded_events", "validation_counts_by_run",
]


def validation_counts_by_run(logs: Tables, calendar) -> DataFrame:
    """Per scheduled run date and log: events that had arrived by that date, and how many were rejected.

    What each daily run saw of each log, without re-reading the logs per date:
    per-day arrival counts (one row per log and day) are expanded onto the run
    dates on or after that day, inside the plan, and summed.
    """
    days = distinct_sorted(calendar)
    listed = F.array(*[F.lit(d) for d in days])
    daily = daily_arrival_volume(logs)
    onto_runs = daily.withColumn(
        "snapshot_date", F.explode(F.filter(listed, lambda d: d >= F.col(S.ARRIVAL_DATE))))
    totals = onto_runs.groupBy("snapshot_date", "source_table").agg(
        F.sum("received").cast("bigint").alias("received"), F.sum("rejected").cast("bigint").alias("rejected"))
    return totals.select(
        "snapshot_date", "source_table", "received", (F.col("received") - F.col("rejected")).alias("kept"),
        "rejected", F.when(F.col("received") > 0, F.col("rejected") * 100.0 / F.col("received")).alias("pct_invalid"))
