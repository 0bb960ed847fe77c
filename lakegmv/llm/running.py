"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that each group's order is cut into. A group of a thousand million rows has ranges of a million.
RANGES = 1024


def with_running_total(rows: DataFrame, group: str, place: str, amount: Column, name: str,
                       ties: list[str]) -> DataFrame:
    """Add ``name``: the total of ``amount`` over the rows before each one in its group.

    Rows are ordered by ``place``, a 64-bit hash, then by ``ties``. A window over a whole
    group would sort it in one task. Here the hash range is cut into equal parts: each part
    is summed by itself, and a small table holds what lies before it. ``amount`` must
    not be null. A null group is a group like any other.
    """
    part = F.shiftrightunsigned(place, 64 - RANGES.bit_length() + 1).cast("int")
    rows = rows.withColumns({"_part": part, "_amount": amount.cast("long")})
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of"))
            .agg(F.sum("_amount").alias("_sum"))
            .select("_group", "_of", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = (Window.partitionBy(group, "_part").orderBy(place, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_part", "_amount", "_group", "_of", "_before", "_within"))
