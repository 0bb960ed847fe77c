"""How many buyers are active over a range of days, and how many come back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.functions.money import exact_money, round_money
from lakegmv.functions.validation import gmv_eligible
from lakegmv.plans.state import latest_events, purchase_state

#: Size of a day's buyer sketch as a power of two: about 16 KB a day, and counts within 1% most of the time.
SKETCH_LG_K = 14


def daily_buyers(purchases: DataFrame, extra: DataFrame) -> DataFrame:
    """Per order date, the number of purchases in GMV (exact) and a sketch of their buyers.

    Sketches of several days can be merged, and a buyer found in more than one of them counts once.
    """
    counted = (latest_events(purchases, S.PURCHASE).select("purchase_id", "buyer_id", "order_date", "release_date", "purchase_status")
               .join(latest_events(extra, S.EXTRA_INFO).select("purchase_id", "subsidiary"), "purchase_id").where(gmv_eligible()))
    return counted.groupBy("order_date").agg(F.count("purchase_id").alias("purchases"),
                                             F.hll_sketch_agg("buyer_id", SKETCH_LG_K).alias("buyers"))


def covering_blocks(first: Column, after: Column, levels: int) -> Column:
    """The fewest blocks that make up the day numbers from ``first`` to just before ``after``.

    Blocks of a level hold two neighbouring ones of the level below, level 0 being single days. On each
    level, only a block at either end can be left over, namely one whose neighbour lies outside.
    """
    found = []
    for level in range(levels):
        start, stop = F.shiftright(first + F.lit(2 ** level - 1), level), F.shiftright(after, level)
        for odd, block in ((start, start), (stop, stop - 1)):
            found.append(F.when((start < stop) & (odd % 2 != 0), F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*found))


def buyers_by_period(daily: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Purchases and distinct buyers (about) of the ``days`` days up to each order date, for every length given.

    ``daily`` is what ``daily_buyers`` gives. Its days are merged into blocks of 2, 4, 8 and more first, so a
    year takes some 15 sketches instead of 365.
    """
    levels = max(lengths).bit_length()
    day = F.unix_date("order_date")
    blocks = (daily.select("purchases", "buyers", F.explode(F.array(*(
        F.struct(F.lit(i).alias("level"), F.shiftright(day, i).alias("block")) for i in range(levels)))).alias("_in"))
        .groupBy("_in.level", "_in.block").agg(F.sum("purchases").alias("purchases"), F.hll_union_agg("buyers").alias("buyers")))
    after = F.unix_date("period_end") + 1
    periods = daily.select(F.col("order_date").alias("period_end"), F.explode(F.array(*map(F.lit, sorted(set(lengths))))).alias("days"))
    parts = periods.select("*", F.inline(covering_blocks(after - F.col("days"), after, levels)))
    return parts.join(blocks, ["level", "block"]).groupBy("period_end", "days").agg(
        F.sum("purchases").alias("purchases"), F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))


def buyer_cohort_retention(purchases: DataFrame, items: DataFrame, extra: DataFrame) -> DataFrame:
    """Of the buyers who first bought in a month, how many buy again in each later month, and for how much.

    Purchases are summed per buyer and month first, so a buyer with very many is no burden for any task.
    """
    months = (purchase_state(purchases, items, extra).where(gmv_eligible())
              .groupBy("buyer_id", F.trunc("order_date", "month").alias("_month"))
              .agg(F.count("purchase_id").alias("_purchases"), F.sum(exact_money(round_money("purchase_value"))).alias("_value")))
    since = F.months_between("_month", "cohort_month").cast("int")
    cohorts = (months.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("buyer_id")))
               .groupBy("cohort_month", since.alias("months_after"))
               .agg(F.count("buyer_id").alias("buyers"), F.sum("_purchases").alias("purchases"),
                    F.round(F.sum("_value"), 2).cast("double").alias("gmv")))
    at_first = F.first("buyers").over(Window.partitionBy("cohort_month").orderBy("months_after"))
    return cohorts.withColumn("retention", F.try_divide(F.col("buyers").cast("double"), at_first.cast("double")))
