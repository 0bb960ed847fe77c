"""How GMV figures change after they are first known, and how far recent ones have still to go.

Both reports follow changes instead of days. A state that holds from one day to another adds its value on its first day
and takes it away after its last. Running sums over these changes give the figures of every day between, so the work depends
on how often purchases change and not on how many days or runs there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.functions.dates import to_date
from lakegmv.functions.money import exact_money, round_money
from lakegmv.functions.validation import exclusion_reason, gmv_eligible
from lakegmv.operators.versions import version_intervals


def changes(spans: DataFrame, group: Sequence[str], value: Column, begins: Column, ends: Column) -> DataFrame:
    """Per group and day, by how much ``value`` (exact), ``valued`` (rows with a value) and ``rows`` change.

    ``begins`` is the first day of each row and ``ends`` the first day after it, or NULL.
    """
    steps = F.array(F.struct(begins.alias("day"), F.lit(1).alias("sign")), F.struct(ends.alias("day"), F.lit(-1).alias("sign")))
    amount = F.coalesce(exact_money(value), F.lit(0))
    each = spans.select(*group, amount.alias("_amount"), value.isNotNull().cast("int").alias("_valued"), F.explode(steps).alias("_step"))
    sign = F.col("_step.sign")
    return (each.where(F.col("_step.day").isNotNull()).groupBy(*group, F.col("_step.day").alias("day"))
            .agg(F.sum(F.when(sign > 0, F.col("_amount")).otherwise(-F.col("_amount"))).alias("value"),
                 F.sum(sign * F.col("_valued")).alias("valued"), F.sum(sign).alias("rows")))


def gmv_revisions(history: DataFrame) -> DataFrame:
    """Daily GMV per subsidiary with the days between which each figure was the known one.

    What was known on a day is what ``gmv_current`` gives for the rows stored by then. ``known_until`` is NULL while the
    figures hold. A group that loses all its purchases has no row until it gets some again.
    """
    versions = version_intervals(history.select(*S.SNAPSHOT_COLUMNS), "purchase_id", "snapshot_date", "snapshot_date",
                                 S.SNAPSHOT_TIEBREAK)
    group = ("order_date", "subsidiary")
    days = Window.partitionBy(*group).orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figures = (changes(versions, group, F.col("purchase_value"), F.col("valid_from"), F.col("valid_to"))
               .select(*group, "day", F.struct(
                   F.when(F.sum("valued").over(so_far) > 0, F.round(F.sum("value").over(so_far), 2).cast("double")).alias("gmv"),
                   F.sum("rows").over(so_far).alias("purchase_count")).alias("_now")))
    revised = figures.withColumn("_before", F.lag("_now").over(days)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    return (revised.withColumn("known_until", F.date_sub(F.lead("day").over(days), 1)).where("_now.purchase_count > 0")
            .select(F.col("order_date").alias("transaction_date"), "subsidiary", F.col("day").alias("known_from"), "known_until",
                    "_now.gmv", "_now.purchase_count"))


def gmv_development(periods: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """GMV of each listed order month (``month``, a number from 0) at the end of each listed month from its own on (``close``).

    ``periods`` holds the purchases' states with their days, as ``purchase_state_periods`` gives them. ``gmv_now`` is what all
    events so far make of the month. Purchases are first summed per order month and month of change; only these sums are
    joined to the calendar.
    """
    spark = periods.sparkSession
    eligible = periods.where(gmv_eligible()).withColumn("order_month", F.trunc("order_date", "month"))
    moves = changes(eligible, ["order_month"], round_money("purchase_value"), F.last_day("valid_from"),
                    F.last_day(F.date_add("valid_to", 1))).select("order_month", "day", "value")
    calendar = spark.createDataFrame([(i, c, m, e) for i, m in enumerate(months) for c, e in enumerate(months) if c >= i],
                                     "month int, close int, first_day date, close_month date")
    known = F.col("day") <= F.last_day("close_month")
    return (calendar.join(moves, F.col("first_day") == F.col("order_month"), "left").groupBy("month", "close", "first_day", "close_month")
            .agg(F.coalesce(F.sum(F.when(known, F.col("value"))), F.lit(0)).cast("double").alias("gmv"),
                 F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("gmv_now")))


def gmv_completion_forecast(periods: DataFrame, months: Sequence[str | dt.date]) -> DataFrame:
    """What each order month's GMV was forecast to become at the end of each listed month, and what it has become.

    Late arrivals and refunds move a month's GMV for a long time, by about as much each time after its close. The factor by which
    all months together grew from their nth to their next close is taken for those that have that step ahead
    (a chain ladder). Only closes already past on the day of the forecast give factors. ``months`` are the first days of
    neighbouring months; both the reports and the factors cover them alone.
    """
    gmv = gmv_development(periods, [to_date(m).replace(day=1) for m in months]).withColumn("age", F.col("close") - F.col("month"))
    after = gmv.select("month", (F.col("age") - 1).alias("age"), F.col("gmv").alias("_after"), F.col("close").alias("seen"))
    seen_by = Window.partitionBy("age").orderBy("seen")
    factor = F.coalesce(F.try_divide(F.sum("_after").over(seen_by), F.sum("gmv").over(seen_by)), F.lit(1.0))
    factors = (gmv.select("month", "age", "gmv").join(after, ["month", "age"])
               .select(F.col("seen").alias("_seen"), F.col("age").alias("_age"), factor.alias("_factor")))
    ahead = gmv.join(factors, (F.col("close") == F.col("_seen")) & (F.col("_age") >= F.col("age")), "left")
    steps = F.array_sort(F.collect_list(F.when(F.col("_age").isNotNull(), F.struct("_age", "_factor"))))
    forecast = (ahead.groupBy("month", "close", "first_day", "close_month", "gmv", "gmv_now").agg(steps.alias("_steps"))
                .withColumn("_forecast", F.aggregate("_steps", F.col("gmv"), lambda total, step: total * step["_factor"])))
    error = F.when(F.col("gmv_now") != 0, 100 * (F.col("_forecast") - F.col("gmv_now")) / F.col("gmv_now"))
    return forecast.select(F.last_day("close_month").alias("forecast_on"), F.col("first_day").alias("order_month"),
                           round_money("gmv").alias("known_gmv"), round_money("_forecast").alias("forecast_gmv"),
                           round_money("gmv_now").alias("gmv_now"), round_money(error).alias("error_pct"))


def gmv_change_causes(periods: DataFrame) -> DataFrame:
    """Why each order month's GMV differs now from its value at the end of the month.

    ``periods`` holds the purchases' states with their days, as ``purchase_state_periods`` gives them. A purchase that counts
    now and didn't then has ``entered``, with what kept it out then; one that no longer counts has ``left``, with what keeps
    it out now. One whose order date has moved to another month leaves one month and enters the other. The states
    of a purchase meet in one row, at most one for each day on which an event of it arrived.
    """
    state = F.struct("valid_from", "valid_to", "purchase_value", F.trunc("order_date", "month").alias("month"),
                     exclusion_reason().alias("reason"))
    states = periods.groupBy("purchase_id").agg(F.collect_list(state).alias("_states"))

    def holds_at_close(s: Column, month: Column) -> Column:
        close = F.last_day(month)
        return (s["valid_from"] <= close) & (s["valid_to"].isNull() | (s["valid_to"] >= close))

    counting = F.filter("_states", lambda s: s["reason"].isNull() & (s["valid_to"].isNull() | holds_at_close(s, s["month"])))
    month = F.col("order_month")
    both = (states.select("_states", F.explode(F.array_distinct(F.transform(counting, lambda s: s["month"]))).alias("order_month"))
            .select("order_month", F.get(F.filter("_states", lambda s: holds_at_close(s, month)), F.lit(0)).alias("_then"),
                    F.get(F.filter("_states", lambda s: s["valid_to"].isNull()), F.lit(0)).alias("_now")))

    def kept_out(side: str) -> Column:
        s = F.col(side)
        return (F.when(s.isNull(), "not_arrived").when(s["reason"].isNotNull(), s["reason"])
                .when(s["month"] != month, "other_month"))

    def value(side: str) -> Column:
        return F.when(F.col(f"{side}_out").isNull(), F.coalesce(exact_money(F.col(f"{side}.purchase_value")), F.lit(0))).otherwise(0)

    same_value = F.col("_then.purchase_value").eqNullSafe(F.col("_now.purchase_value"))
    then_out, now_out = F.col("_then_out"), F.col("_now_out")
    return (both.withColumns({"_then_out": kept_out("_then"), "_now_out": kept_out("_now")})
            .groupBy("order_month", F.when(then_out.isNotNull(), "entered").when(now_out.isNotNull(), "left").otherwise("stayed").alias("movement"),
                     F.coalesce(then_out, now_out, F.when(same_value, "unchanged").otherwise("value_changed")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.round(F.sum(value("_now") - value("_then")), 2).cast("double").alias("gmv_change")))
