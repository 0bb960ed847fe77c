"""Shifts between stored runs that totals compared from one run to the next don't show."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegmv.operators.latest import latest_per_key
from lakegmv.plans.history import one_row_per_run, snapshot_run_summary
from lakegmv.session import path_exists

#: Accuracy of a run's value sketch. With 2,000, shares are off by less than 0.002 and a sketch has at most about 50 KB.
SKETCH_K = 2000
#: Steps of equal share in which two runs are compared.
STEPS = 500
SUMMARY = "snapshot_date date, row_count bigint, value_count bigint, amounts binary"


def value_summaries(history: DataFrame) -> DataFrame:
    """Per run, its number of purchase values and a quantile sketch of them. Purchases that a rerun stored again count once."""
    return one_row_per_run(history).groupBy("snapshot_date").agg(
        F.count("purchase_value").alias("value_count"), F.kll_sketch_agg_double("purchase_value", F.lit(SKETCH_K)).alias("amounts"))


def stored_value_summaries(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """The summary of every run in ``history``, from ``path`` where one is stored; missing ones are made and added there.

    A run that has gained rows since, by a rerun, is summarised anew. For the other runs, only the date
    column is read. One row per run passes through the driver.
    """
    per_run = history.where(F.col("snapshot_date").isNotNull()).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("row_count"))
    runs = spark.createDataFrame(per_run.collect(), "snapshot_date date, row_count bigint")
    keys = ["snapshot_date", "row_count"]

    def stored() -> DataFrame:
        return spark.read.schema(SUMMARY).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SUMMARY)

    new = [r.snapshot_date for r in runs.join(stored(), keys, "left_anti").collect()]
    if new:
        rows = history.where(F.col("snapshot_date").isin(*map(F.lit, new)))
        (value_summaries(rows).join(runs, "snapshot_date").select("snapshot_date", "row_count", "value_count", "amounts")
         .write.mode("append").parquet(path))
    return latest_per_key(stored().join(runs, keys, "left_semi"), "snapshot_date", "value_count", []).drop("row_count")


def spread_distances(pairs: DataFrame) -> DataFrame:
    """Per run, the greatest difference between its and the previous run's shares of values up to any one amount.

    From each sketch come the amounts that ``STEPS`` equal shares of the values lie below. Going up through the amounts of both
    runs, one counts them upwards and the other downwards, so the running count is how far they are apart.
    """
    shares = F.lit([(i + 1) / STEPS for i in range(STEPS)])
    sides = F.array(*(F.struct(F.lit(sign).alias("_sign"), F.kll_sketch_get_quantile_double(side, shares).alias("_amounts"))
                      for sign, side in ((1, "amounts"), (-1, "_previous"))))
    steps = (pairs.select("snapshot_date", F.inline(sides)).select("snapshot_date", "_sign", F.explode("_amounts").alias("_amount"))
             .groupBy("snapshot_date", "_amount").agg(F.sum("_sign").alias("_steps")))
    so_far = F.sum("_steps").over(Window.partitionBy("snapshot_date").orderBy("_amount"))
    return (steps.select("snapshot_date", F.abs(so_far).alias("_apart")).groupBy("snapshot_date")
            .agg((F.max("_apart") / STEPS).alias("distance")))


def value_drift(summaries: DataFrame, threshold: float) -> DataFrame:
    """Each run's spread of values against that of the run before (the distance of Kolmogorov and Smirnov).

    ``drifted`` asks for a distance above ``threshold`` that is also too great to be chance (at about 0.1%)
    for so many values. ``distance`` is NULL if one of the runs has no values.
    """
    before = summaries.select("snapshot_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("previous_snapshot_date"))
    previous = summaries.select(F.col("snapshot_date").alias("previous_snapshot_date"), F.col("value_count").alias("previous_count"),
                                F.col("amounts").alias("_previous"))
    pairs = summaries.join(before, "snapshot_date").join(previous, "previous_snapshot_date")
    distances = spread_distances(pairs.where("value_count > 0 AND previous_count > 0"))
    chance = 1.95 * F.sqrt(F.try_divide(F.lit(1), "value_count") + F.try_divide(F.lit(1), "previous_count"))
    drifted = (F.col("distance") > threshold) & (F.col("distance") > chance)
    return pairs.join(distances, "snapshot_date", "left").select(
        "snapshot_date", "previous_snapshot_date", "value_count", "previous_count", "distance",
        F.coalesce(drifted, F.lit(False)).alias("drifted"))


def level_shifts(runs: Iterable[tuple[dt.date, float]], settle: int, allowance: float, limit: float) -> Iterator[tuple[str, dt.date, dt.date]]:
    """Direction, first and last day of every lasting departure from the usual level in one measure's runs, given by date.

    The first ``settle`` runs of a weekday set its usual level. Relative deviations beyond ``allowance`` add up, upwards and
    downwards apart, until a sum exceeds ``limit`` (cumulative sums). Then everything begins anew.
    """
    usual: dict[int, list[float]] = {}
    sums, since = {"rise": 0.0, "fall": 0.0}, {}
    for day, value in runs:
        level = usual.setdefault(day.weekday(), [])
        if len(level) < settle:
            level.append(value)
            continue
        mean = sum(level) / settle
        deviation = value / mean - 1 if mean else 0.0
        for direction, change in (("rise", deviation), ("fall", -deviation)):
            if not sums[direction]:
                since[direction] = day
            sums[direction] = max(0.0, sums[direction] + change - allowance)
        found = next((direction for direction, total in sums.items() if total > limit), None)
        if found:
            yield found, since[found], day
            usual, sums, since = {}, {"rise": 0.0, "fall": 0.0}, {}


def run_level_shifts(history: DataFrame, settle: int = 4, allowance: float = 0.05, limit: float = 0.5) -> DataFrame:
    """Slow drifts of the runs' purchases and GMV away from what is usual on their weekday.

    Spark sums up each run. What a task then goes through in order is one number per run. Later runs
    never change what was found in earlier ones.
    """
    def search(runs: pd.DataFrame) -> pd.DataFrame:
        ordered = runs.sort_values("snapshot_date")
        found = level_shifts(zip(ordered["snapshot_date"], ordered["value"]), settle, allowance, limit)
        rows = [(runs["measure"].iloc[0], direction, first, last) for direction, first, last in found]
        return pd.DataFrame(rows, columns=["measure", "direction", "started_on", "detected_on"])

    measures = F.array(*(F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value"))
                         for m in ("purchases", "gmv")))
    return (snapshot_run_summary(history).select("snapshot_date", F.inline(measures)).groupBy("measure")
            .applyInPandas(search, "measure string, direction string, started_on date, detected_on date"))
