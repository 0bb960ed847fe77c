"""Keep the newest version of each key, whole.

The newest row per key is the first by "greatest timestamp, then every other
column descending, NULLs last". Ordering on every column makes the choice
deterministic: only exact copies can tie, and they are the same row. The
result is the same for any input order and any number of exact resends.

``latest_per_key`` filters ``row_number() == 1``; Spark plans it with a
group limit on each map task before the shuffle, so a key holding a third of
all rows reaches the shuffle as one row per map task. ``newest_struct`` is the
same order as a struct (structs compare field by field, NULL lowest), for
aggregates and running windows that need the newest row as one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_newest_rank"


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def ordering_columns(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                     tiebreak: Sequence[str] | None) -> list[str]:
    """Ordering columns followed by the tie-breakers (default: every other column, table order)."""
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c not in order_by]
    return list(order_by) + [c for c in tiebreak if c not in order_by]


def newest_struct(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  tiebreak: Sequence[str] | None = None) -> Column:
    """Struct of the ordering columns and then the rest of the row; ``max`` of it is the newest row."""
    order = ordering_columns(df, keys, order_by, tiebreak)
    rest = [c for c in df.columns if c not in keys and c not in order]
    return F.struct(*[F.col(c) for c in order + rest])


def latest_per_key(df: DataFrame, keys: str | Sequence[str],
                   order_by: str | Sequence[str] = "transaction_datetime",
                   tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the whole row that is greatest by ``order_by`` then ``tiebreak``.

    Rows keep their columns and column order; nothing is filled in from an
    older version.
    """
    keys = _as_list(keys)
    order_by = _as_list(order_by)
    order = ordering_columns(df, keys, order_by, tiebreak)
    newest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    ranked = df.withColumn(_RANK, F.row_number().over(newest_first))
    return ranked.where(F.col(_RANK) == 1).drop(_RANK)
