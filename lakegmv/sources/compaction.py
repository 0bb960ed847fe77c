"""Smaller copies of the CDC logs that give the same purchase states for every day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.operators.latest import latest_per_key
from lakegmv.plans.state import valid_events
from lakegmv.session import finished_copies, new_copy
from lakegmv.sources import cdc


def lasting_events(log: DataFrame, table: str) -> DataFrame:
    """The newest valid event of every key on every day it arrived, whole.

    No other event can be a key's current version at the end of a day. Resends and events replaced on the day they
    arrived are dropped before the shuffle.
    """
    return latest_per_key(valid_events(log, table), [S.BUSINESS_KEYS[table], S.ARRIVAL_DATE], S.ARRIVAL_TS, S.tiebreak_columns(table))


def compact_logs(spark: SparkSession, root: str, folder: str) -> str:
    """Write the logs under ``root`` anew with lasting events only, unless done before; returns the new lake root.

    It lies in ``folder`` and holds the logs under their usual names. Files are of a sensible size and ordered
    by arrival, so a read up to some day skips the rest of them. The old logs stay as they are.
    """
    last = S.CDC_LOGS[-1]  # written last, so where it is complete, all are
    for log in finished_copies(spark, f"{folder}/*"):
        if cdc.table_path(log.rsplit("/", 1)[0], last) == log:
            return log.rsplit("/", 1)[0]
    new = new_copy(folder)
    for table in S.CDC_LOGS:
        (lasting_events(cdc.read_cdc_events(spark, root, table), table).hint("rebalance", S.ARRIVAL_DATE)
         .sortWithinPartitions(S.ARRIVAL_DATE).write.parquet(cdc.table_path(new, table)))
    return new


def logged_events(spark: SparkSession, root: str) -> DataFrame:
    """Table, key and arrival of every event in the logs under ``root``."""
    return reduce(DataFrame.unionByName, (cdc.read_cdc_events(spark, root, t).select(
        F.lit(t).alias("source_table"), F.col(S.BUSINESS_KEYS[t]).alias("event_key"), S.ARRIVAL_DATE, S.ARRIVAL_TS) for t in S.CDC_LOGS))
