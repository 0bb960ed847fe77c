"""Current state of each purchase, assembled from the three CDC logs.

Order of steps matters and is fixed: cut by arrival date, validate, then keep
the newest valid event per key, then join. Validating first means an invalid
newest event falls back to the previous valid one; deduplicating before the
eligibility filter means an old approval can never outlive a later refund.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.functions.dates import to_date
from lakegmv.functions.validation import is_valid
from lakegmv.operators.latest import latest_per_key


def arrived_by(df: DataFrame, cutoff: str | dt.date | None) -> DataFrame:
    """Events that reached the lake on or before ``cutoff`` (all events when None)."""
    if cutoff is None:
        return df
    return df.where(F.col(S.ARRIVAL_DATE) <= F.lit(to_date(cutoff)))


def valid_events(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` that pass its validation rule, repeats kept."""
    return df.where(is_valid(table))


def valid_purchases(df: DataFrame) -> DataFrame:
    """Purchase events with purchase_id, order_date and purchase_status all present."""
    return valid_events(df, S.PURCHASE)


def valid_items(df: DataFrame) -> DataFrame:
    """Item events with an item key and a positive value."""
    return valid_events(df, S.PRODUCT_ITEM)


def valid_extra_info(df: DataFrame) -> DataFrame:
    """Extra-info events with a purchase key; a NULL subsidiary is a valid event."""
    return valid_events(df, S.EXTRA_INFO)


def latest_events(df: DataFrame, table: str, cutoff: str | dt.date | None = None,
                  only: Sequence[str] | None = None) -> DataFrame:
    """Newest valid event per business key of ``table``, taken whole.

    Newest means greatest ``transaction_datetime``; equal times are broken by
    the other columns in table order, each descending, NULLs last.

    With ``only``, just these columns of it. Ties are then broken no further than the last of them, as what follows
    can't change them, so the rows to sort are shorter.
    """
    key, ties = S.BUSINESS_KEYS[table], S.tiebreak_columns(table)
    events = valid_events(arrived_by(df, cutoff), table)
    if only is not None:
        ties = ties[:max((ties.index(c) + 1 for c in only if c in ties), default=0)]
        events = events.select(key, S.ARRIVAL_TS, *ties)
    newest = latest_per_key(events, key, S.ARRIVAL_TS, ties)
    return newest if only is None else newest.select(*only)


def attach_subsidiary(purchases: DataFrame, extra: DataFrame) -> DataFrame:
    """Left join on ``purchase_id``: a purchase survives while its subsidiary is pending."""
    return purchases.join(extra, "purchase_id", "left")


def attach_item(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Left join on ``prod_item_id`` alone (the lake partition is ignored): a purchase survives
    while its item is pending."""
    return purchases.join(items, "prod_item_id", "left")


def purchase_state(purchases: DataFrame, items: DataFrame, extra: DataFrame,
                   cutoff: str | dt.date | None = None) -> DataFrame:
    """One row per purchase as known at ``cutoff``, item and subsidiary NULL while pending.

    Each side is projected before joining so the logs' shared arrival columns
    never collide. The subsidiary is joined first: both sides come out of their
    deduplication hash-partitioned by ``purchase_id``, so that join needs no
    extra shuffle. The item join then moves only the one-row-per-purchase
    state. Both joins are left joins, so a purchase survives while its item or
    subsidiary has not arrived.
    """
    p = latest_events(purchases, S.PURCHASE, cutoff).select(
        "purchase_id", "buyer_id", "prod_item_id", "producer_id", "order_date", "release_date",
        "purchase_status")
    i = latest_events(items, S.PRODUCT_ITEM, cutoff).select(
        "prod_item_id", "product_id", "item_quantity", "purchase_value")
    x = latest_events(extra, S.EXTRA_INFO, cutoff).select("purchase_id", "subsidiary")
    joined = attach_item(attach_subsidiary(p, x), i)
    return joined.select(*S.STATE_COLUMNS)
