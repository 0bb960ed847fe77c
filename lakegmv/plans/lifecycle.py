"""How purchases pass through their statuses, and how long they wait for what is still missing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.functions.dates import to_date
from lakegmv.operators.latest import newest_struct
from lakegmv.plans.state import arrived_by, valid_events

#: Statuses that may follow each other. A purchase that has been cancelled or refunded stays so.
ALLOWED_STEPS: dict[str, tuple[str, ...]] = {
    S.STATUS_STARTED: (S.STATUS_APPROVED, S.STATUS_CANCELLED),
    S.STATUS_APPROVED: (S.STATUS_CANCELLED, S.STATUS_REFUNDED),
}


def status_path_violations(purchases: DataFrame, allowed: Mapping[str, Sequence[str]] = ALLOWED_STEPS) -> DataFrame:
    """Changes of a purchase's status that ``allowed`` doesn't list, with their number among its changes.

    Events follow each other by arrival. Of several at one instant, the one that counts as the newest comes last. Resends are dropped
    before the shuffle, so only different events of a purchase meet. Statuses are compared exactly, so another spelling is
    another status.
    """
    order = [S.ARRIVAL_TS, *S.tiebreak_columns(S.PURCHASE)]
    events = valid_events(purchases, S.PURCHASE).select("purchase_id", *order).distinct()
    by_purchase = Window.partitionBy("purchase_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    changed = F.col("from_status").isNotNull() & (F.col("from_status") != F.col("purchase_status"))
    steps = (events.withColumn("from_status", F.lag("purchase_status").over(by_purchase))
             .withColumn("step", F.count_if(changed).over(by_purchase.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    is_allowed = reduce(lambda a, b: a | b, (
        (F.col("from_status") == before) & F.col("purchase_status").isin(*after) for before, after in allowed.items()), F.lit(False))
    return steps.where(changed & ~is_allowed).select(
        "purchase_id", F.col("step").cast("int").alias("step"), "from_status", F.col("purchase_status").alias("to_status"),
        F.col(S.ARRIVAL_TS).alias("changed_at"))


def pending_wait_profile(purchases: DataFrame, items: DataFrame, extra: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """How many purchases wait how many days for their item and their subsidiary, those still waiting included.

    ``share_waiting`` estimates the share of purchases that wait longer than ``wait_days`` (Kaplan and Meier). Leaving out
    those still waiting would make waits look too short. They count as at risk for as long as they have waited. ``as_of`` is
    the last day of events to count, by default the last in the logs. Waits are counted per day before they are put in order,
    so the windows see one row a day.
    """
    day = F.col(S.ARRIVAL_DATE)
    p, i, x = (valid_events(arrived_by(df, as_of), table) for df, table in ((purchases, S.PURCHASE), (items, S.PRODUCT_ITEM), (extra, S.EXTRA_INFO)))
    newest = newest_struct(p, ["purchase_id"], [S.ARRIVAL_TS], S.tiebreak_columns(S.PURCHASE))
    waiting = (p.groupBy("purchase_id").agg(F.min(day).alias("began"), F.max(newest).alias("_newest"))
               .select("purchase_id", "began", F.col("_newest.prod_item_id").alias("prod_item_id")))
    came = {
        S.PRODUCT_ITEM: (i, "prod_item_id"),
        S.EXTRA_INFO: (x.where(F.col("subsidiary").isNotNull()), "purchase_id"),
    }
    waits = reduce(DataFrame.unionByName, (
        waiting.join(events.groupBy(key).agg(F.min(day).alias("ended")), key, "left").select(F.lit(table).alias("source_table"), "began", "ended")
        for table, (events, key) in came.items()))
    if as_of is None:  # a single date passes through the driver
        as_of = reduce(DataFrame.unionByName, (df.agg(F.max(day).alias("last")) for df in (purchases, items, extra))).agg(F.max("last")).first()[0]
    until = F.lit(None if as_of is None else to_date(as_of)).cast("date")
    length = F.greatest(F.datediff(F.coalesce("ended", until), "began"), F.lit(0))
    days = waits.groupBy("source_table", length.alias("wait_days")).agg(
        F.count("ended").alias("arrived"), F.count_if(F.col("ended").isNull()).alias("still_waiting"))
    by_length = Window.partitionBy("source_table").orderBy("wait_days")
    longer = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = days.withColumn("at_risk", F.sum(F.col("arrived") + F.col("still_waiting")).over(longer))
    return at_risk.select("source_table", "wait_days", "at_risk", "arrived", "still_waiting",
                          F.product(1 - F.col("arrived") / F.col("at_risk")).over(by_length).alias("share_waiting"))
