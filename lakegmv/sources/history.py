"""The snapshot history store: a Parquet table partitioned by order date.

Rows are only ever appended. Nothing here overwrites or deletes a partition:
every ``transaction_date`` partition holds rows of many snapshot dates, so a
partition overwrite would destroy history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.session import path_exists

PARTITION_COLUMN = "transaction_date"
COMPRESSION = "snappy"


def _looks_like_table_name(source: str) -> bool:
    return "/" not in source and ":" not in source


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_snapshot_table(spark: SparkSession, name: str, path: str) -> None:
    """Declare the history as an external Parquet table over ``path``, if it is absent.

    The partition column comes last. A new declaration over existing files
    reads nothing until :func:`recover_partitions` registers them.
    """
    fields = S.SCHEMAS[S.SNAPSHOT].fields
    cols = ",\n  ".join(
        f"{f.name} {f.dataType.simpleString().upper()} COMMENT {_sql_string(S.SNAPSHOT_COLUMN_COMMENTS[f.name])}"
        for f in fields)
    spark.sql(f"""
CREATE TABLE IF NOT EXISTS {name} (
  {cols}
)
USING PARQUET
OPTIONS (compression '{COMPRESSION}')
PARTITIONED BY ({PARTITION_COLUMN})
LOCATION {_sql_string(path)}
COMMENT {_sql_string(S.SNAPSHOT_TABLE_COMMENT)}
""")


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders written since the table was declared or last repaired."""
    spark.catalog.recoverPartitions(name)


def read_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """The history by table name or by path (a partitioned folder or a plain Parquet file).

    Reading by path with the declared schema restores ``transaction_date`` as a
    DATE whether it is a folder partition or a stored column. Filters on it
    prune partitions; filters on ``snapshot_date`` skip row groups.
    """
    if _looks_like_table_name(source) and spark.catalog.tableExists(source):
        df = spark.table(source)
    else:
        df = spark.read.schema(S.SCHEMAS[S.SNAPSHOT]).parquet(source)
    return df.select(*S.SNAPSHOT_COLUMNS)


def append_snapshot(df: DataFrame, path: str, clustered: bool = False) -> None:
    """Append rows as Snappy Parquet partitioned by ``transaction_date``; old rows stay untouched.

    The rebalance hint asks adaptive execution for output partitions of a
    sensible size clustered by date: few files per date, and a date holding a
    large share of the rows is split over several writers instead of one.
    Rows that already lie together by date (``clustered``) are written where they are.
    """
    rows = df.select(*S.SNAPSHOT_COLUMNS)
    if not clustered:
        rows = rows.hint("rebalance", PARTITION_COLUMN)
    (rows
       .write.mode("append")
       .option("compression", COMPRESSION)
       .partitionBy(PARTITION_COLUMN)
       .parquet(path))


BEGUN_FOLDER, RUNS_FOLDER = "_begun", "_runs"


def _marked_runs(spark: SparkSession, path: str, folder: str) -> set[dt.date] | None:
    """Snapshot dates marked in a folder beside the data, or None without such a folder.

    Its name starts with ``_``, so table and path readers skip it. It has one row per run: a calendar's
    worth, safe to collect.
    """
    marks = f"{path.rstrip('/')}/{folder}"
    if not path_exists(spark, marks):
        return None
    rows = spark.read.schema("snapshot_date date").parquet(marks)  # a mark cut short leaves no file to infer from
    return {r.snapshot_date for r in rows.distinct().collect()}


def committed_runs(spark: SparkSession, path: str) -> set[dt.date]:
    """Snapshot dates whose append finished."""
    return _marked_runs(spark, path, RUNS_FOLDER) or set()


def mark_runs(spark: SparkSession, path: str, snapshot_dates: Sequence[dt.date], folder: str = RUNS_FOLDER) -> None:
    """Record that the appends of ``snapshot_dates`` completed (or, in ``BEGUN_FOLDER``, that they begin)."""
    marks = spark.createDataFrame([(d,) for d in snapshot_dates], "snapshot_date date")
    marks.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{folder}")


def stored_dates(spark: SparkSession, path: str, snapshot_dates: Sequence[dt.date]) -> set[dt.date]:
    """Which of ``snapshot_dates`` already have rows at ``path`` (reads one column, skips row groups)."""
    if not snapshot_dates or not path_exists(spark, path):
        return set()
    rows = (read_snapshots(spark, path).select("snapshot_date")
            .where(F.col("snapshot_date").isin(*[F.lit(d) for d in snapshot_dates])).distinct())
    return {r.snapshot_date for r in rows.collect()}


def append_snapshot_once(df: DataFrame, path: str, snapshot_dates: Sequence[dt.date], job: str = "",
                         clustered: bool = False) -> list[dt.date]:
    """Append the rows of ``snapshot_dates`` unless already stored; returns the dates written.

    Jobs of different kinds that write to one history each give their name as ``job``, as one having written a date doesn't
    mean that the other has. ``clustered`` says that the rows already lie together by order date.

    A date whose append completed is skipped outright, so a rerun adds nothing
    and reads nothing. A date that was begun but not completed (a run cut
    short) is finished with an anti-join on ``(snapshot_date, purchase_id)``,
    so no row is ever stored twice and no stored row changes. Only then, or on the first
    call for a folder, are stored rows read. Assumes one
    writer at a time, as a daily schedule with a single active run gives.
    """
    spark = df.sparkSession
    begun_folder, runs_folder = (f"{folder}_{job}" if job else folder for folder in (BEGUN_FOLDER, RUNS_FOLDER))
    done = _marked_runs(spark, path, runs_folder) or set()
    todo = sorted({d for d in snapshot_dates} - done)
    if not todo:
        return []
    rows = df.where(F.col("snapshot_date").isin(*[F.lit(d) for d in todo]))
    begun = _marked_runs(spark, path, begun_folder)
    partial = stored_dates(spark, path, todo if begun is None else sorted(begun.intersection(todo)))
    if partial:
        existing = (read_snapshots(spark, path).select("snapshot_date", "purchase_id")
                    .where(F.col("snapshot_date").isin(*[F.lit(d) for d in sorted(partial)])))
        rows = rows.join(existing, ["snapshot_date", "purchase_id"], "left_anti")
    mark_runs(spark, path, todo, begun_folder)
    append_snapshot(rows, path, clustered and not partial)
    mark_runs(spark, path, todo, runs_folder)
    return todo


def insert_snapshot_rows(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Insert rows into the history table by column name, each routed to its partition."""
    table_cols = spark.table(name).columns
    missing = [c for c in table_cols if c not in df.columns]
    if missing:
        raise ValueError(f"rows to insert lack columns {missing}")
    df.select(*table_cols).write.insertInto(name)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a completed write left its ``_SUCCESS`` marker in ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Let the table ``name`` show the Parquet files at ``path``, whether or not it showed others before.

    Those others stay where they are, so queries that still read them can finish.
    """
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING PARQUET LOCATION {_sql_string(path)}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_string(path)}")
    spark.catalog.refreshTable(name)
