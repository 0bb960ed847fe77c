"""Validity intervals of CDC versions, for answering many cutoff dates in one pass.

For a cutoff date D the current version of a key is its newest event among
those that arrived on or before D. As D moves forward the winner changes only
on days an event arrives, so each key needs one row per arrival day: the
running newest event up to that day, valid from that day until the next
arrival day. A date list is then expanded onto these intervals instead of
re-reading and re-deduplicating the logs once per date.

Events are first reduced to one per (key, arrival day), a map-side combined
aggregate, so even a key holding a third of all rows brings at most one row per
calendar day into the per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegmv.operators.latest import newest_struct

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
_PACK = "_newest"


def version_intervals(df: DataFrame, keys: str | Sequence[str],
                      visible_from: str = "transaction_date",
                      order_by: str | Sequence[str] = "transaction_datetime",
                      tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Per key and arrival day, the current whole row and its ``[valid_from, valid_to)`` days.

    ``valid_to`` is NULL for the interval still open. Columns: the input
    columns in order, then ``valid_from`` and ``valid_to``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    packed = newest_struct(df, keys, order_by, tiebreak)
    per_day = df.groupBy(*keys, F.col(visible_from).alias(VALID_FROM)).agg(F.max(packed).alias(_PACK))
    by_key = Window.partitionBy(*keys).orderBy(VALID_FROM)
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = per_day.select(
        *keys, VALID_FROM,
        F.lead(VALID_FROM).over(by_key).alias(VALID_TO),
        F.max(_PACK).over(running).alias(_PACK),
    )
    return spans.select(*[F.col(c) if c in keys else F.col(f"{_PACK}.{c}").alias(c) for c in df.columns],
                        VALID_FROM, VALID_TO)


def valid_on(day: Column, valid_from: Column | None = None, valid_to: Column | None = None) -> Column:
    """TRUE when ``day`` falls inside a version's interval."""
    start = F.col(VALID_FROM) if valid_from is None else valid_from
    end = F.col(VALID_TO) if valid_to is None else valid_to
    return (day >= start) & (end.isNull() | (day < end))


def _regular_step(days: list) -> int | None:
    """The common gap in days between consecutive dates, or None when the gaps differ."""
    gaps = {(b - a).days for a, b in zip(days, days[1:])}
    return gaps.pop() if len(gaps) == 1 else None


def explode_onto_dates(intervals: DataFrame, dates: Sequence, date_col: str = "snapshot_date") -> DataFrame:
    """One row per interval and listed date inside it.

    The date list is a driver-side parameter (a run calendar), so it travels
    inside the plan: no join and no shuffle, and each row keeps its
    partitioning. For a regular calendar (one run every ``step`` days, the
    usual case) the first and last run date inside each interval are computed
    arithmetically and generated with ``sequence``, so the work per row is the
    rows it produces. An irregular calendar is filtered element by element.
    """
    days = sorted(set(dates))
    step = _regular_step(days) if len(days) > 1 else None
    if step is None:
        listed = F.array(*[F.lit(d) for d in days])
        inside = F.filter(listed, lambda d: valid_on(d))
        return intervals.withColumn(date_col, F.explode(inside))
    first, last = F.lit(days[0]), F.lit(days[-1])
    start = F.greatest(F.col(VALID_FROM), first)
    # Exclusive upper bound: the next version's first day, or just past the last run.
    stop = F.least(F.coalesce(F.col(VALID_TO), F.date_add(last, 1)), F.date_add(last, 1))
    lo = F.ceil(F.datediff(start, first) / step).cast("int")
    hi = (F.ceil(F.datediff(stop, first) / step) - 1).cast("int")
    runs = F.when(lo <= hi, F.sequence(F.date_add(first, lo * step), F.date_add(first, hi * step),
                                       F.expr(f"INTERVAL {step} DAYS")))
    return intervals.withColumn(date_col, F.explode(runs))


def last_date_within(dates: Sequence, start: Column, end: Column) -> Column:
    """The last of the listed dates from ``start`` to ``end``, both included, or NULL; an ``end`` of NULL is open.

    For a regular calendar it is computed, so its length doesn't matter.
    """
    days = sorted(set(dates))
    if not days:
        return F.lit(None).cast("date")
    step = _regular_step(days) if len(days) > 1 else 1
    if step is None:
        return F.array_max(F.filter(F.array(*[F.lit(d) for d in days]), lambda d: (d >= start) & (end.isNull() | (d <= end))))
    first, last = F.lit(days[0]), F.lit(days[-1])
    runs = F.floor(F.datediff(F.least(F.coalesce(end, last), last), first) / step).cast("int")
    found = F.date_add(first, runs * step)
    return F.when((runs >= 0) & (found >= start), found)
