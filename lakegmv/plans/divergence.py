"""Where a stored history differs from what its runs should have written.

Both sides are cut into branches, by run date and then by key, and each branch is reduced to a row count and a hash that doesn't
depend on the order of rows. Only branches whose digests differ are compared row by row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.operators.versions import VALID_FROM, VALID_TO, explode_onto_dates, valid_on
from lakegmv.plans.history import one_row_per_run
from lakegmv.plans.snapshot import eligible_periods, snapshots_on
from lakegmv.session import ensure_checkpoint_dir
from lakegmv.session import stored as stored_table

COMPARED = S.SNAPSHOT_TIEBREAK
KEY_BRANCHES = 1024  # per run date
BRANCH = ("snapshot_date", "branch")


def with_branch(rows: DataFrame) -> DataFrame:
    return rows.withColumn("branch", F.pmod(F.xxhash64("purchase_id"), F.lit(KEY_BRANCHES)).cast("int"))


def differing_branches(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """``snapshot_date`` and ``branch`` of the branches that don't hold the same rows on both sides.

    Digests combine on every task before the shuffle, so hardly more than they are moves.
    """
    columns = ("purchase_id", *COMPARED)
    row = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))  # the hash passes over NULLs, so say where they are

    def digests(side: DataFrame) -> DataFrame:
        return with_branch(side).groupBy(*BRANCH).agg(F.count(F.lit(1)).alias("_rows"), F.bit_xor(row).alias("_hash"))

    both = digests(stored).unionByName(digests(rebuilt)).groupBy(*BRANCH).agg(
        F.count(F.lit(1)).alias("_sides"), F.count_distinct("_rows", "_hash").alias("_digests"))
    return both.where("_sides < 2 OR _digests > 1").select(*BRANCH)


def differing_rows(stored: DataFrame, rebuilt: DataFrame, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Row by row: what is stored only (``extra``), rebuilt only (``missing``) or on both sides but not alike (``changed``).

    With ``dates``, rebuilt rows are periods (``valid_from``, ``valid_to``) instead of runs, and each stands for the runs
    on those dates inside it. They are expanded last, so no more rows are moved than there are periods.
    """
    if dates is None:
        rebuilt = rebuilt.withColumns({VALID_FROM: F.col("snapshot_date"), VALID_TO: F.date_add("snapshot_date", 1)})
    runs = stored.select("purchase_id", "snapshot_date", F.struct(*COMPARED).alias("_stored"))
    periods = rebuilt.select(F.col("purchase_id").alias("_of"), VALID_FROM, VALID_TO, F.struct(*COMPARED).alias("_rebuilt"))

    names = F.concat_ws(",", *(F.when(~F.col(f"_stored.{c}").eqNullSafe(F.col(f"_rebuilt.{c}")), c) for c in COMPARED))
    known = F.col("_rebuilt").isNotNull()
    kept = (runs.join(periods, (F.col("purchase_id") == F.col("_of")) & valid_on(F.col("snapshot_date")), "left")
            .select("snapshot_date", "purchase_id", F.when(known, "changed").otherwise("extra").alias("difference"),
                    F.when(known, names).alias("changed_columns"), F.col("_stored.purchase_value").alias("stored_value"),
                    F.col("_rebuilt.purchase_value").alias("rebuilt_value"))
            .where("difference = 'extra' OR changed_columns <> ''"))

    on_dates = runs.groupBy("purchase_id").agg(F.collect_set("snapshot_date").alias("_runs"))
    beside = periods.join(on_dates, F.col("purchase_id") == F.col("_of"), "left")
    expanded = beside.withColumn("snapshot_date", F.col(VALID_FROM)) if dates is None else explode_onto_dates(beside, dates)
    missing = (expanded.where(F.col("_runs").isNull() | ~F.array_contains("_runs", F.col("snapshot_date")))
               .select("snapshot_date", F.col("_of").alias("purchase_id"), F.lit("missing").alias("difference"),
                       F.lit(None).cast("string").alias("changed_columns"), F.lit(None).cast("double").alias("stored_value"),
                       F.col("_rebuilt.purchase_value").alias("rebuilt_value")))
    return kept.unionByName(missing)


def history_divergence(history: DataFrame, purchases: DataFrame, items: DataFrame, extra: DataFrame) -> DataFrame:
    """One row for each purchase and stored run date where the history and the logs disagree.

    The periods in which each state held are stored once for both passes. The second expands only onto dates with a
    difference, and compares only differing branches. What reaches the driver is the run dates.
    """
    days = sorted(r.snapshot_date for r in history.select("snapshot_date").distinct().collect())
    no_run = dt.date(1970, 1, 1)
    ensure_checkpoint_dir(history.sparkSession)
    periods = stored_table(eligible_periods(purchases, items, extra, days[-1] if days else no_run))
    branches = differing_branches(one_row_per_run(history), snapshots_on(periods, days)).checkpoint()
    days = sorted(r.snapshot_date for r in branches.select("snapshot_date").distinct().collect())

    def only_differing(rows: DataFrame) -> DataFrame:
        """There are at most ``KEY_BRANCHES`` branches for each date, few enough to send everywhere."""
        return with_branch(rows).join(F.broadcast(branches), list(BRANCH), "left_semi").drop("branch")

    on_days = history.where(F.col("snapshot_date").isin(*[F.lit(d) for d in days]))
    rebuilt = periods.withColumn("transaction_date", F.col("order_date"))
    return only_differing(differing_rows(one_row_per_run(only_differing(on_days)), rebuilt, days or [no_run]))
