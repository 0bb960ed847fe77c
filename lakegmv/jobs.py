"""Ready-to-run jobs: each takes a session and a lake root and returns a DataFrame.

A lake root is a folder holding one Parquet dataset per table
(``<root>/purchase.parquet``, ``<root>/gmv_purchase_snapshot.parquet`` and so
on). Defaults are the business's usual parameters: revenue year 2021, the
January 2021 close as known on 2021-01-31, weekly Sunday runs. Jobs that write
(snapshots, table registration, quarantine, streams) write under the shared
checkpoint folder of the session, in a folder derived from the lake root, so
running a job again finds its own earlier output instead of duplicating it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegmv import __version__
from lakegmv import schemas as S
from lakegmv.functions.dates import monthly, weekly
from lakegmv.plans import buyers as B
from lakegmv.plans import divergence
from lakegmv.plans import gmv as G
from lakegmv.plans import history as Hr
from lakegmv.plans import lifecycle as L
from lakegmv.plans import quality as Q
from lakegmv.plans import revenue as R
from lakegmv.plans import revisions as Rv
from lakegmv.plans import runs
from lakegmv.plans import snapshot as Sn
from lakegmv.plans import state as St
from lakegmv.session import checkpoint_root, fingerprint, finished_copy, new_copy
from lakegmv.sources import cdc, compaction
from lakegmv.sources import history as H
from lakegmv.streaming import cdc_stream as stream

DAILY_SNAPSHOT_DATE = dt.date(2022, 10, 5)
AS_OF = dt.date(2021, 1, 31)
PERIOD_START = dt.date(2021, 1, 1)
PERIOD_END = dt.date(2021, 1, 31)
RESTATED_AS_OF = dt.date(2022, 9, 25)
KNOWN_AS_OF = dt.date(2021, 6, 30)
REVENUE_YEAR = 2021
TOP_PRODUCERS = 50
TOP_PRODUCTS = 2
ANOMALY_THRESHOLD = 0.3
DRIFT_THRESHOLD = 0.1
BUYER_PERIODS = (1, 7, 30, 365)


def weekly_runs() -> list[dt.date]:
    """The default run calendar: every Sunday from 2020-10-04 to 2022-09-25."""
    return weekly(dt.date(2020, 10, 4), dt.date(2022, 9, 25))


def _logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return cdc.Logs.read(spark, root).by_table()


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: cdc.read_cdc_events(spark, root, t) for t in S.SOURCE_TABLES}


def _history(spark: SparkSession, root: str) -> DataFrame:
    return H.read_snapshots(spark, cdc.table_path(root, S.SNAPSHOT))


def _tag(*parts: str) -> str:
    return hashlib.sha1("|".join((*parts, __version__)).encode()).hexdigest()[:12]


def work_folder(spark: SparkSession, root: str, purpose: str) -> str:
    """A folder for one job's output over one lake root, under the checkpoint folder.

    It depends on the root alone. When new log files land, a job therefore goes on where it stopped
    and adds to what it stored. Logs only grow: if a file that was already read
    is replaced, point the jobs at a new root.
    """
    return f"{checkpoint_root(spark)}/lakegmv/{purpose}/{_tag(root.rstrip('/'))}"


def copy_folder(spark: SparkSession, root: str, purpose: str, tables: Sequence[str]) -> str:
    """A folder for a copy of tables as they are now; once their files change, there is another one."""
    state = fingerprint(spark, [cdc.table_path(root, t) for t in tables])
    return f"{checkpoint_root(spark)}/lakegmv/{purpose}/{_tag(root.rstrip('/'), state)}"


def work_database(spark: SparkSession, *owner: str) -> str:
    """A catalog database private to one lake root (and one job, if given), so tables never collide."""
    name = f"lakegmv_{_tag(*(part.rstrip('/') for part in owner))}"
    location = f"{checkpoint_root(spark)}/lakegmv/warehouse/{name}".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


# --- sources --------------------------------------------------------------------------

def conform_purchase_log(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase event as stored, with the declared columns, order and types."""
    return cdc.read_cdc_events(spark, root, S.PURCHASE)


def conform_product_item_log(spark: SparkSession, root: str) -> DataFrame:
    """Every item event as stored, with the declared columns, order and types."""
    return cdc.read_cdc_events(spark, root, S.PRODUCT_ITEM)


def conform_extra_info_log(spark: SparkSession, root: str) -> DataFrame:
    """Every extra-info event as stored, with the declared columns, order and types."""
    return cdc.read_cdc_events(spark, root, S.EXTRA_INFO)


def conform_transaction_cost_log(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction-cost row as stored, with the declared columns, order and types."""
    return cdc.read_cdc_events(spark, root, S.TRANSACTION_COST)


# --- validation and current versions ----------------------------------------------------

def valid_purchase_events(spark: SparkSession, root: str) -> DataFrame:
    """Purchase events fit for processing (key, order date and status present), repeats kept."""
    return St.valid_purchases(conform_purchase_log(spark, root))


def valid_item_events(spark: SparkSession, root: str) -> DataFrame:
    """Item events fit for processing (item key present, value positive), repeats kept."""
    return St.valid_items(conform_product_item_log(spark, root))


def valid_extra_info_events(spark: SparkSession, root: str) -> DataFrame:
    """Extra-info events with a purchase key; a NULL subsidiary stays valid."""
    return St.valid_extra_info(conform_extra_info_log(spark, root))


def latest_purchase_events(spark: SparkSession, root: str) -> DataFrame:
    """The current version of each purchase: its newest valid event, whole."""
    return St.latest_events(conform_purchase_log(spark, root), S.PURCHASE)


def latest_item_events(spark: SparkSession, root: str) -> DataFrame:
    """The current version of each item: its newest valid event, whole."""
    return St.latest_events(conform_product_item_log(spark, root), S.PRODUCT_ITEM)


def latest_extra_info_events(spark: SparkSession, root: str) -> DataFrame:
    """The current subsidiary event of each purchase: its newest valid event, whole."""
    return St.latest_events(conform_extra_info_log(spark, root), S.EXTRA_INFO)


def purchase_state_as_of(spark: SparkSession, root: str, cutoff: dt.date | None = None) -> DataFrame:
    """Each purchase as known at ``cutoff`` (default: all events), item and subsidiary NULL while pending."""
    logs = _logs(spark, root)
    return St.purchase_state(logs[S.PURCHASE], logs[S.PRODUCT_ITEM], logs[S.EXTRA_INFO], cutoff)


# --- snapshots ------------------------------------------------------------------------

def gmv_daily_snapshot(spark: SparkSession, root: str,
                       snapshot_date: dt.date = DAILY_SNAPSHOT_DATE) -> DataFrame:
    """Run the daily job for ``snapshot_date`` into this root's history and read that run back."""
    logs = _logs(spark, root)
    path = work_folder(spark, root, "daily_history")
    table = f"{work_database(spark, root)}.{S.SNAPSHOT}"
    Sn.run_daily_snapshot(spark, logs[S.PURCHASE], logs[S.PRODUCT_ITEM], logs[S.EXTRA_INFO],
                          snapshot_date, path, table, quality_path=work_folder(spark, root, "run_quality"))
    return spark.table(table).where(F.col("snapshot_date") == F.lit(snapshot_date))


def snapshot_run_at_clock_time(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """The run as a clock-driven scheduler launches it: stamped D-1 of the run's date, every event
    that has arrived by the run's moment read."""
    logs = _logs(spark, root)
    return Sn.clock_snapshot(logs[S.PURCHASE], logs[S.PRODUCT_ITEM], logs[S.EXTRA_INFO],
                             now or dt.datetime.now())


def gmv_snapshot_backfill(spark: SparkSession, root: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Backfill this root's history for the run calendar (resuming if stopped) and read it back."""
    logs = _logs(spark, root)
    days = weekly_runs() if dates is None else dates
    path = work_folder(spark, root, "backfill_history")
    table = f"{work_database(spark, root)}.gmv_purchase_snapshot_backfill"
    Sn.backfill_snapshots(spark, logs[S.PURCHASE], logs[S.PRODUCT_ITEM], logs[S.EXTRA_INFO], days, path, table)
    return spark.table(table).where(F.col("snapshot_date").isin(*[F.lit(d) for d in days]))


def gmv_change_only_snapshot(spark: SparkSession, root: str,
                             snapshot_date: dt.date = DAILY_SNAPSHOT_DATE) -> DataFrame:
    """Run a change-only snapshot for ``snapshot_date`` and read its rows.

    It stores only purchases whose state changed since their newest earlier row, in the given history or in this
    job's own runs, and a rerun stores nothing more. The given history is left as it is.
    """
    logs = _logs(spark, root)
    path = work_folder(spark, root, "change_only_history")
    Sn.run_change_only_snapshot(spark, logs[S.PURCHASE], logs[S.PRODUCT_ITEM], logs[S.EXTRA_INFO],
                                snapshot_date, path, _history(spark, root))
    return H.read_snapshots(spark, path).where(F.col("snapshot_date") == F.lit(snapshot_date))


def partitioned_history(spark: SparkSession, root: str, purpose: str) -> str:
    """Where a copy of the given history lies, laid out by order date for one purpose; made if there is none yet."""
    folder = copy_folder(spark, root, purpose, [S.SNAPSHOT])
    path = finished_copy(spark, folder)
    if path is None:
        path = new_copy(folder)
        H.append_snapshot(_history(spark, root), path)
    return path


def snapshot_table_register(spark: SparkSession, root: str) -> DataFrame:
    """Lay the given history out by order date, declare it as a table, register partitions, read it.

    The table is named ``gmv_purchase_snapshot``, in a database of its own.
    """
    path = partitioned_history(spark, root, "registered_history")
    table = f"{work_database(spark, root, path)}.{S.SNAPSHOT}"
    H.create_snapshot_table(spark, table, path)
    H.recover_partitions(spark, table)
    return spark.table(table)


def gmv_history_corrections(spark: SparkSession, root: str, snapshot_date: dt.date = DAILY_SNAPSHOT_DATE) -> DataFrame:
    """Append what changed in stored purchases by ``snapshot_date``, refunds included, to a copy of the given history."""
    logs = cdc.Logs.read(spark, root)
    path = partitioned_history(spark, root, "corrected_history")
    Sn.run_history_corrections(logs.purchases, logs.items, logs.extra, snapshot_date, path)
    return Sn.history_corrections(logs.purchases, logs.items, logs.extra, H.read_snapshots(spark, path), snapshot_date)


# --- GMV reports ------------------------------------------------------------------------

def current_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored history row of every purchase."""
    return Hr.current_snapshot_rows(_history(spark, root))


def snapshot_rows_known_as_of(spark: SparkSession, root: str, as_of: dt.date = KNOWN_AS_OF) -> DataFrame:
    """Each purchase's newest history row among those stored on or before ``as_of``."""
    return Hr.snapshot_rows_known_as_of(_history(spark, root), as_of)


def gmv_current_daily(spark: SparkSession, root: str) -> DataFrame:
    """Current GMV per order date and subsidiary from each purchase's newest stored row."""
    return G.gmv_current(_history(spark, root))


def gmv_current_retractions(spark: SparkSession, root: str) -> DataFrame:
    """Current daily GMV where a purchase whose newest stored state is not eligible leaves GMV."""
    return G.gmv_current(_history(spark, root), retractions=True)


def gmv_as_of_period(spark: SparkSession, root: str, as_of: dt.date = AS_OF, start: dt.date = PERIOD_START,
                     end: dt.date = PERIOD_END) -> DataFrame:
    """GMV per day and subsidiary of an order-date period, as it was known on ``as_of``."""
    return G.gmv_as_of(_history(spark, root), as_of, start, end)


def gmv_as_of_retractions(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                          start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """A period's daily GMV as known on ``as_of``; later refunds and moved order dates take purchases out."""
    return G.gmv_as_of(_history(spark, root), as_of, start, end, retractions=True)


def gmv_restatement_diff(spark: SparkSession, root: str, start: dt.date = PERIOD_START,
                         end: dt.date = PERIOD_END, as_of_a: dt.date = AS_OF,
                         as_of_b: dt.date = RESTATED_AS_OF) -> DataFrame:
    """How a period's daily GMV known at close (``as_of_a``) differs from what is known on ``as_of_b``."""
    return G.gmv_restatement(_history(spark, root), start, end, as_of_a, as_of_b)


def gmv_as_of_rebuilt(spark: SparkSession, root: str, dates: list[dt.date] | None = None,
                      as_of: dt.date = AS_OF, start: dt.date = PERIOD_START,
                      end: dt.date = PERIOD_END) -> DataFrame:
    """What the period's report showed on ``as_of``, rebuilt from the logs and the run calendar.

    Only runs on or before ``as_of`` can matter, so the calendar is cut there
    before the history is rebuilt (lazily, never written).
    """
    logs = _logs(spark, root)
    days = [d for d in (weekly_runs() if dates is None else dates) if d <= as_of]
    rebuilt = Sn.last_rows_of_series(logs[S.PURCHASE], logs[S.PRODUCT_ITEM], logs[S.EXTRA_INFO], days)
    return G.gmv_as_of(rebuilt, as_of, start, end)


def gmv_from_logs(spark: SparkSession, root: str, cutoff: dt.date | None = None) -> DataFrame:
    """Daily GMV per subsidiary straight from the logs' state at ``cutoff``, refunds removed."""
    logs = _logs(spark, root)
    return G.gmv_from_logs(logs[S.PURCHASE], logs[S.PRODUCT_ITEM], logs[S.EXTRA_INFO], cutoff)


# --- history reports ------------------------------------------------------------------

def purchase_audit_trail(spark: SparkSession, root: str, purchase_ids: list[int] | None = None,
                         as_of: dt.date | None = None) -> DataFrame:
    """Every distinct stored state of the given purchases (default: all) up to ``as_of``, in order."""
    return Hr.purchase_history(_history(spark, root), purchase_ids, as_of)


def purchase_changes_between_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Where a purchase's stored state changed between consecutive runs, and which fields."""
    return Hr.purchase_changes_between_snapshots(_history(spark, root))


def snapshot_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stored run: rows written, purchases and the GMV they carry."""
    return Hr.snapshot_run_summary(_history(spark, root))


def run_anomalies(spark: SparkSession, root: str, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Each stored run against the previous one: volume drops and GMV shifts beyond ``threshold``."""
    return Hr.run_anomalies(_history(spark, root), threshold)


def duplicate_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Purchases stored more than once for one run date, with copies and distinct versions."""
    return Hr.duplicate_snapshot_rows(_history(spark, root))


def snapshot_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    """One count per rule the stored history must keep, zeros included."""
    return Hr.snapshot_integrity_checks(_history(spark, root))


def subsidiary_distribution(spark: SparkSession, root: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """Purchases and share per subsidiary in one stored run (default: the latest)."""
    return Hr.subsidiary_distribution(_history(spark, root), snapshot_date)


def stale_gmv_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Stored GMV states that disagree with the logs now, with the first reason."""
    return Q.stale_gmv_purchases(_history(spark, root), _logs(spark, root))


# --- revenue --------------------------------------------------------------------------

def paid_purchases_in_year(spark: SparkSession, root: str, year: int = REVENUE_YEAR) -> DataFrame:
    """Current purchases whose payment was released in ``year``, whatever their status."""
    return R.paid_purchases_in_year(conform_purchase_log(spark, root), year)


def revenue_lines(spark: SparkSession, root: str) -> DataFrame:
    """Paid current purchases matched to their current item on item id and lake partition."""
    return R.revenue_lines(conform_purchase_log(spark, root), conform_product_item_log(spark, root))


def revenue_by_producer(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue and revenue lines of every producer, over all years."""
    return R.revenue_by_producer(revenue_lines(spark, root))


def revenue_by_producer_product(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue and revenue lines per producer and product, over all years."""
    return R.revenue_by_producer_product(revenue_lines(spark, root))


def producer_revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per producer and release year, ranked within the year."""
    return R.producer_revenue_by_year(revenue_lines(spark, root))


def top_producers_by_year(spark: SparkSession, root: str, year: int = REVENUE_YEAR,
                          k: int = TOP_PRODUCERS) -> DataFrame:
    """The ``k`` producers with the most revenue from purchases released in ``year``."""
    return R.top_producers(conform_purchase_log(spark, root), conform_product_item_log(spark, root), year, k)


def top_products_per_producer(spark: SparkSession, root: str, n: int = TOP_PRODUCTS) -> DataFrame:
    """Each producer's ``n`` products with the most revenue, over all years."""
    return R.top_products_per_producer(conform_purchase_log(spark, root),
                                       conform_product_item_log(spark, root), n)


# --- data quality ----------------------------------------------------------------------

def quality_counts(spark: SparkSession, root: str, snapshot_date: dt.date = DAILY_SNAPSHOT_DATE) -> DataFrame:
    """Per log: rows received, kept and rejected by validation, and the share invalid.

    What the run of ``snapshot_date`` saw of the logs is recorded beside that date, once.
    """
    logs = _logs(spark, root)
    Q.record_run_quality(spark, logs, [snapshot_date], work_folder(spark, root, "run_quality"))
    return Q.quality_counts(logs)


def recorded_run_quality(spark: SparkSession, root: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Validation and deduplication counts of each run (default: weekly), stored with its date and read back."""
    days = weekly_runs() if dates is None else dates
    path = work_folder(spark, root, "run_quality")
    Q.record_run_quality(spark, _logs(spark, root), days, path)
    return Q.recorded_run_quality(spark, path).where(F.col("snapshot_date").isin(*map(F.lit, days)))


def daily_arrival_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows received and rejected per log and arrival day."""
    return Q.daily_arrival_volume(_logs(spark, root))


def reject_rise_anomalies(spark: SparkSession, root: str, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Arrival days whose reject share jumps, or whose volume drops, against the previous day."""
    return Q.reject_rise_anomalies(_logs(spark, root), threshold)


def required_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every column declared NOT NULL, per source table."""
    return Q.required_null_counts(_sources(spark, root))


def dedup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per log: valid rows, current keys, and the valid rows deduplication replaces."""
    return Q.dedup_counts(_logs(spark, root))


def exact_duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Per source table: rows, distinct rows and exact resends."""
    return Q.exact_duplicate_events(_sources(spark, root))


def conflicting_events(spark: SparkSession, root: str) -> DataFrame:
    """Keys with two or more different valid events at the same arrival instant."""
    return Q.conflicting_events(_logs(spark, root))


def superseded_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid events that lost to a newer version of their key, or extra copies of the winner."""
    return Q.superseded_events(_logs(spark, root))


def rejected_events_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write each log's rejected rows to its quarantine table, going on with files not read yet, and list them all."""
    return stream.run_quarantine_stream(spark, root, work_folder(spark, root, "quarantine"))


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values with no parent row, and how many rows refer to each."""
    return Q.orphan_events(_sources(spark, root))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Broken declared constraints: repeated keys, orphan references, NULL required columns."""
    return Q.constraint_violations(_sources(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many days after the order each purchase's item and subsidiary first arrived."""
    return Q.late_arrival_profile(_logs(spark, root))


def business_indicators(spark: SparkSession, root: str, cutoff: dt.date | None = None) -> DataFrame:
    """One-row summary of the state: purchases, approved, eligible, excluded and GMV."""
    return Q.business_indicators(_logs(spark, root), cutoff)


def gmv_exclusion_reasons(spark: SparkSession, root: str, cutoff: dt.date | None = None) -> DataFrame:
    """Every purchase of the state left out of GMV, with the first rule it fails."""
    return Q.gmv_exclusion_reasons(_logs(spark, root), cutoff)


# --- streams --------------------------------------------------------------------------

def purchase_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream every CDC event into this root's current-state tables (resuming) and read the state."""
    return stream.run_purchase_state_stream(spark, root, work_folder(spark, root, "purchase_state_stream"))


def gmv_from_logs_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream every CDC event into this root's maintained daily GMV (resuming) and read it."""
    return stream.run_gmv_stream(spark, root, work_folder(spark, root, "gmv_stream"))


def quality_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream every CDC event through validation, quarantining rejects, and read the running counts."""
    return stream.run_quality_stream(spark, root, work_folder(spark, root, "quality_stream"))


# --- further reports ------------------------------------------------------------------

def gmv_current_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Current GMV per order month and subsidiary from each purchase's newest stored row."""
    return G.gmv_current_monthly(_history(spark, root))


def missing_snapshot_runs(spark: SparkSession, root: str, calendar: list[dt.date] | None = None) -> DataFrame:
    """Scheduled run dates (default: weekly Sundays) with no row in the history."""
    return Hr.missing_snapshot_runs(_history(spark, root), weekly_runs() if calendar is None else calendar)


def validation_counts_by_run(spark: SparkSession, root: str, calendar: list[dt.date] | None = None) -> DataFrame:
    """Per scheduled run date and log: events arrived by then, and how many were rejected."""
    return Q.validation_counts_by_run(_logs(spark, root), weekly_runs() if calendar is None else calendar)


def purchase_state_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every state each purchase ever had, with its first and last day."""
    logs = _logs(spark, root)
    return Sn.purchase_state_periods(logs[S.PURCHASE], logs[S.PRODUCT_ITEM], logs[S.EXTRA_INFO])


def snapshot_history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Write the given history anew with one row per purchase and run date (once), and read the new one."""
    folder = copy_folder(spark, root, "compacted_history", [S.SNAPSHOT])
    path = finished_copy(spark, folder)
    if path is None:
        path = new_copy(folder)
        H.append_snapshot(Hr.one_row_per_run(_history(spark, root)), path)
    return H.read_snapshots(spark, path)


def gmv_current_rebuilt(spark: SparkSession, root: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Current daily GMV of the history that runs on the given dates (default: weekly) should have written."""
    logs = _logs(spark, root)
    days = weekly_runs() if dates is None else dates
    return G.gmv_current(Sn.last_rows_of_series(logs[S.PURCHASE], logs[S.PRODUCT_ITEM], logs[S.EXTRA_INFO], days))


def gmv_by_producer_month(spark: SparkSession, root: str) -> DataFrame:
    """GMV per producer and order month, now and at the month's close."""
    return Hr.gmv_by_producer_month(_history(spark, root), conform_purchase_log(spark, root))


def item_value_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Item values that changed after their purchase was first stored in the history."""
    return Hr.item_value_corrections(_history(spark, root), conform_purchase_log(spark, root),
                                     conform_product_item_log(spark, root))


def gmv_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish daily GMV with the dates between which each figure was the known one, as table ``gmv_revision_history``."""
    folder = copy_folder(spark, root, "gmv_revisions", [S.SNAPSHOT])
    path = finished_copy(spark, folder)
    if path is None:
        path = new_copy(folder)
        Rv.gmv_revisions(_history(spark, root)).write.parquet(path)
    table = f"{work_database(spark, root)}.gmv_revision_history"
    H.publish_table(spark, table, path)
    return spark.table(table)


def instalments_due_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Instalment money falling due per month and subsidiary, of purchases that count in GMV now."""
    return G.instalments_due(conform_transaction_cost_log(spark, root), conform_purchase_log(spark, root),
                             conform_extra_info_log(spark, root))


def gmv_completion_forecast(spark: SparkSession, root: str, first_month: dt.date = dt.date(2020, 10, 1),
                            last_month: dt.date = dt.date(2022, 3, 1)) -> DataFrame:
    """What each month's GMV was forecast to become at each month's end, beside what it has become."""
    return Rv.gmv_completion_forecast(purchase_state_periods(spark, root), monthly(first_month, last_month))


def history_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Where the stored history differs from what its runs should have written according to the logs."""
    logs = cdc.Logs.read(spark, root)
    return divergence.history_divergence(_history(spark, root), logs.purchases, logs.items, logs.extra)


def status_path_violations(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose status took a step that it mustn't, such as from refunded back to approved."""
    return L.status_path_violations(conform_purchase_log(spark, root))


def pending_wait_profile(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """How long purchases wait for their item and their subsidiary, counting those still waiting."""
    logs = cdc.Logs.read(spark, root)
    return L.pending_wait_profile(logs.purchases, logs.items, logs.extra, as_of)


def gmv_change_causes(spark: SparkSession, root: str) -> DataFrame:
    """Why each order month's GMV differs now from its value at close."""
    return Rv.gmv_change_causes(purchase_state_periods(spark, root))


def cdc_log_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Write the three logs anew with only the events that can still affect a day's state (once), and list those."""
    new = compaction.compact_logs(spark, root, copy_folder(spark, root, "compacted_logs", S.CDC_LOGS))
    return compaction.logged_events(spark, new)


def buyers_by_period(spark: SparkSession, root: str, lengths: Sequence[int] = BUYER_PERIODS) -> DataFrame:
    """Purchases and active buyers of the 1, 7, 30 and 365 days up to each order date, from stored daily summaries."""
    folder = copy_folder(spark, root, "daily_buyers", [S.PURCHASE, S.EXTRA_INFO])
    path = finished_copy(spark, folder)
    if path is None:
        path = new_copy(folder)
        B.daily_buyers(conform_purchase_log(spark, root), conform_extra_info_log(spark, root)).write.parquet(path)
    return B.buyers_by_period(spark.read.parquet(path), lengths)


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many buyers come back, and what they spend, in the months after their first purchase."""
    logs = cdc.Logs.read(spark, root)
    return B.buyer_cohort_retention(logs.purchases, logs.items, logs.extra)


def value_drift_between_runs(spark: SparkSession, root: str, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Stored runs whose spread of purchase values shifted against the previous run."""
    summaries = runs.stored_value_summaries(spark, _history(spark, root), work_folder(spark, root, "run_values"))
    return runs.value_drift(summaries, threshold)


def run_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Slow drifts in the volume or GMV of stored runs."""
    return runs.run_level_shifts(_history(spark, root))
