"""Rankings: a global top-k and a bounded top-n inside each group.

Both break ties on explicit columns, so the same input always returns the same
rows. The global top-k keeps ``orderBy`` next to ``limit`` so Spark plans a
per-partition top-k and a single small merge. The per-group form filters a
``row_number`` so Spark inserts a group limit before the shuffle as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def top_k(df: DataFrame, measure: str, k: int = 50, ties: str | Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the greatest ``measure``, ties by ascending ``ties``; sorted that way."""
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in _list(ties)]
    return df.orderBy(*order).limit(k)


def rank_within(group: str | Sequence[str], measure: str, ties: str | Sequence[str] = ()):
    """Window ordering rows of a group by descending measure, ties by ascending columns."""
    return (Window.partitionBy(*_list(group))
            .orderBy(F.col(measure).desc_nulls_last(),
                     *[F.col(c).asc_nulls_last() for c in _list(ties)]))


def top_n_per_group(df: DataFrame, group: str | Sequence[str], measure: str, n: int = 2,
                    ties: str | Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group by descending measure; ties never add rows.

    The rank is kept in ``rank_col`` so callers can order by it and drop it.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(rank_within(group, measure, ties)))
    return ranked.where(F.col(rank_col) <= n)


def rank_in_bands(df: DataFrame, group: str, measure: str, ties: str | Sequence[str] = (), rank_col: str = "rank",
                  bands: int = 200) -> DataFrame:
    """Each row's position in its group, as by ``rank_within``, for groups too large for one task.

    Groups are cut into bands at percentiles of the measure. Rows are ranked inside their band, and the sizes
    of the higher bands are added. Rows of equal measure share a band. Percentiles and band sizes are sent to
    every task, so ``group`` must be a column of few values, such as a year.
    """
    of_group = F.col(group).eqNullSafe(F.col("_group"))
    cuts = df.groupBy(F.col(group).alias("_group")).agg(
        F.percentile_approx(measure, [i / bands for i in range(1, bands)]).alias("_cuts"))
    banded = (df.join(F.broadcast(cuts), of_group)
              .withColumn("_band", F.when(F.col(measure).isNull(), bands)
                          .otherwise(F.size(F.filter("_cuts", lambda cut: cut > F.col(measure))))).drop("_group", "_cuts"))
    higher = Window.partitionBy("_group").orderBy("_of_band").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (banded.groupBy(F.col(group).alias("_group"), F.col("_band").alias("_of_band")).agg(F.count(F.lit(1)).alias("_size"))
             .withColumn("_higher", F.coalesce(F.sum("_size").over(higher), F.lit(0))))
    place = F.row_number().over(rank_within([group, "_band"], measure, ties))
    return (banded.withColumn(rank_col, place)
            .join(F.broadcast(sizes), of_group & (F.col("_band") == F.col("_of_band")))
            .select(*df.columns, (F.col(rank_col) + F.col("_higher")).cast("int").alias(rank_col)))
