"""GMV reports over the snapshot history: current, as of a date, and their variants.

The history is bitemporal: ``order_date`` (also the partition column
``transaction_date``) is business time, ``snapshot_date`` is knowledge time.
Every report first takes one row per purchase (its newest stored state) and
only then aggregates, so a purchase is summed once however many runs stored it.
Runs may be sparse, so "newest" is always per purchase, never "the rows of the
latest run".
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.functions.dates import to_date
from lakegmv.functions.money import exact_money, sum_money, sum_rounded_money
from lakegmv.functions.validation import gmv_eligible
from lakegmv.operators.latest import latest_per_key
from lakegmv.plans.state import latest_events, purchase_state

REPORT_ORDER = ("transaction_date", "subsidiary")


def known_as_of(history: DataFrame, as_of: str | dt.date | None) -> DataFrame:
    """History rows known on ``as_of`` (inclusive); all rows when None."""
    if as_of is None:
        return history
    return history.where(F.col("snapshot_date") <= F.lit(to_date(as_of)))


def in_period(history: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows whose order date (the partition column) lies in ``[start, end]``; prunes partitions."""
    return history.where(F.col("transaction_date").between(F.lit(to_date(start)), F.lit(to_date(end))))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Each purchase's newest stored row: greatest snapshot_date, rerun ties by the other columns."""
    return latest_per_key(history, "purchase_id", "snapshot_date", S.SNAPSHOT_TIEBREAK)


def order_report(df: DataFrame, keys: Sequence[str] = REPORT_ORDER) -> DataFrame:
    """Ascending order on the report keys, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def daily_gmv(state: DataFrame, with_last_processed: bool = True,
              value_sum: Column | None = None) -> DataFrame:
    """GMV per (order date, subsidiary) over one row per purchase.

    ``gmv`` is the exact sum rounded half-up to 2 places, NULL when every value
    is NULL; ``purchase_count`` counts purchases including those with no value.
    Subsidiaries are grouped exactly as stored, NULL as its own group.
    """
    aggs = [(value_sum if value_sum is not None else sum_money("purchase_value")).alias("gmv"),
            F.count("purchase_id").alias("purchase_count")]
    if with_last_processed:
        aggs.append(F.max("snapshot_date").alias("last_processed_at"))
    return (state.groupBy(F.col("order_date").alias("transaction_date"), "subsidiary")
            .agg(*aggs))


def gmv_current(history: DataFrame, retractions: bool = False) -> DataFrame:
    """Current daily GMV: each purchase's newest stored row, grouped by order date and subsidiary.

    By default a stored row counts whatever its status, so a purchase approved
    and later refunded stays in GMV once it was stored. ``retractions=True``
    drops purchases whose newest stored state is no longer eligible.
    """
    newest = latest_snapshot(history.select(*S.SNAPSHOT_COLUMNS))
    if retractions:
        newest = newest.where(gmv_eligible())
    return order_report(daily_gmv(newest))


def gmv_as_of(history: DataFrame, as_of: str | dt.date, start: str | dt.date, end: str | dt.date,
              retractions: bool = False) -> DataFrame:
    """A period's daily GMV as it was known on ``as_of``.

    By default the period filter runs before the newest-row step, which lets it
    prune partitions; a purchase whose order date later moved out of the
    period still counts there with its last in-period row. ``retractions=True``
    takes the newest row first and then filters by eligibility and period, so
    refunds and moved order dates leave the period.
    """
    return order_report(_gmv_as_of_groups(history, as_of, start, end, retractions))


def _gmv_as_of_groups(history: DataFrame, as_of: str | dt.date, start: str | dt.date, end: str | dt.date,
                      retractions: bool = False) -> DataFrame:
    """The as-of report's rows, unordered (for callers that join or aggregate them further)."""
    known = known_as_of(history.select(*S.SNAPSHOT_COLUMNS), as_of)
    if retractions:
        newest = in_period(latest_snapshot(known).where(gmv_eligible()), start, end)
    else:
        newest = latest_snapshot(in_period(known, start, end))
    return daily_gmv(newest, with_last_processed=False)


def gmv_restatement(history: DataFrame, start: str | dt.date, end: str | dt.date,
                    as_of_a: str | dt.date, as_of_b: str | dt.date) -> DataFrame:
    """How a period's daily GMV known on ``as_of_a`` compares with what is known on ``as_of_b``.

    One row per (day, subsidiary) present in either; ``gmv_change`` treats a
    missing side as 0. Both reports read the period's partitions only.
    """
    a = _gmv_as_of_groups(history, as_of_a, start, end).select(
        F.col("transaction_date").alias("_a_date"), F.col("subsidiary").alias("_a_sub"),
        F.col("gmv").alias("gmv_a"), F.col("purchase_count").alias("count_a"))
    b = _gmv_as_of_groups(history, as_of_b, start, end).select(
        F.col("transaction_date").alias("_b_date"), F.col("subsidiary").alias("_b_sub"),
        F.col("gmv").alias("gmv_b"), F.col("purchase_count").alias("count_b"))
    keys = (F.col("_a_date") == F.col("_b_date")) & F.col("_a_sub").eqNullSafe(F.col("_b_sub"))
    both = a.join(b, keys, "full_outer")
    change = F.round(F.coalesce(F.col("gmv_b"), F.lit(0.0)).cast("decimal(28,10)")
                     - F.coalesce(F.col("gmv_a"), F.lit(0.0)).cast("decimal(28,10)"), 2).cast("double")
    return order_report(both.select(
        F.coalesce("_a_date", "_b_date").alias("transaction_date"),
        F.when(F.col("_a_date").isNotNull(), F.col("_a_sub")).otherwise(F.col("_b_sub")).alias("subsidiary"),
        "gmv_a", "gmv_b", "count_a", "count_b", change.alias("gmv_change")))


def gmv_from_logs(purchases: DataFrame, items: DataFrame, extra: DataFrame,
                  cutoff: str | dt.date | None = None) -> DataFrame:
    """Daily GMV straight from the logs' state at ``cutoff``, without the stored history.

    Each value is rounded half-up to 2 places as a snapshot would store it,
    then summed exactly; refunded purchases are absent.
    """
    state = purchase_state(purchases, items, extra, cutoff).where(gmv_eligible())
    return order_report(daily_gmv(state, with_last_processed=False,
                                  value_sum=sum_rounded_money("purchase_value")))


def gmv_current_monthly(history: DataFrame) -> DataFrame:
    """Current GMV per order month and subsidiary, from each purchase's newest stored row.

    The monthly roll-up finance closes on; the same newest-row rule as the
    daily report, so the months add up to the days.
    """
    newest = latest_snapshot(history.select(*S.SNAPSHOT_COLUMNS))
    monthly = (newest.groupBy(F.trunc("order_date", "month").alias("order_month"), "subsidiary")
               .agg(sum_money("purchase_value").alias("gmv"), F.count("purchase_id").alias("purchase_count")))
    return order_report(monthly, ("order_month", "subsidiary"))


def instalments_due(costs: DataFrame, purchases: DataFrame, extra: DataFrame) -> DataFrame:
    """Instalment money falling due per month and subsidiary, of purchases that count in GMV now.

    Exact repeats of an instalment count once. Instalments without a date form a month of their own, and those without
    a value are counted but add nothing. Instalments are summed per purchase first, which makes the purchases distinct.
    """
    counted = (latest_events(purchases, S.PURCHASE).select("purchase_id", "release_date", "purchase_status")
               .join(latest_events(extra, S.EXTRA_INFO).select("purchase_id", "subsidiary"), "purchase_id")
               .where(gmv_eligible()).select("purchase_id", "subsidiary"))
    value = exact_money("order_transaction_cost_installment_value")
    per_purchase = (costs.select(*S.columns(S.TRANSACTION_COST)).distinct()
                    .groupBy("purchase_id", F.trunc("order_transaction_cost_date", "month").alias("due_month"))
                    .agg(F.sum(value).alias("_value"), F.count(F.lit(1)).alias("_instalments")))
    due = (per_purchase.join(counted, "purchase_id").groupBy("due_month", "subsidiary")
           .agg(F.round(F.sum("_value"), 2).cast("double").alias("amount_due"), F.sum("_instalments").alias("instalments"),
                F.count(F.lit(1)).alias("purchases")))
    return order_report(due, ("due_month", "subsidiary"))
