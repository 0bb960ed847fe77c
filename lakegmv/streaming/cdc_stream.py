"""Streaming maintenance of the purchase state, daily GMV and validation counts.

The three CDC logs are read as file streams and unioned into one stream of
"wide" rows tagged with their source table, so each micro-batch sees the
events of all logs that arrived together and is applied as one unit.

State is kept in Parquet tables under an output folder, written only by a
``foreachBatch`` sink and always tagged with the micro-batch id:

* ``versions/<log>``: per micro-batch, the newest valid event of every key the
  batch touched (the upsert), in a ``VersionStore`` bucketed by key: a batch
  reads the buckets of its own keys. For the purchase-state stream the merge itself runs in
  Spark's state store (a streaming ``max`` per key), so a micro-batch costs the
  size of the batch.
* ``versions/purchases_of_item``: the item of every stored purchase, bucketed by item,
  to find the purchases that a changed item concerns.
* ``gmv_deltas``: per micro-batch and (order date, subsidiary), what the batch
  added to and retracted from GMV: the eligible state of every affected
  purchase after the batch minus its eligible state before it.
* ``purchase_state``: the current-state table, in a ``VersionStore`` bucketed by ``purchase_id``; each
  run assembles the purchases touched since the last one and appends those that changed.
  ``upserted`` records how far each log has been taken into it.
* ``quality``: per micro-batch and log, rows received and rejected;
  ``quarantine/<log>``: the rejected rows, whole, with their reason.

Spark replays a micro-batch after a failure with the same id and the same
input. Everything a batch writes is a pure function of the input up to that
batch, tagged with its id, so a replay writes identical rows and every reader
keeps one copy per batch id: a restart neither loses nor double-applies
events. A micro-batch reads about ``BATCH_BYTES`` of each log at most, so a
backlog is worked off in several. There is no watermark: an event of any lateness is applied, and an
event older than the stored version never replaces it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegmv import schemas as S
from lakegmv.functions.money import round_money
from lakegmv.functions.validation import gmv_eligible, is_valid, reject_reason
from lakegmv.operators.latest import latest_per_key, newest_struct
from lakegmv.plans.gmv import order_report
from lakegmv.plans.quality import quarantine_rows
from lakegmv.plans.state import purchase_state
from lakegmv.session import is_file
from lakegmv.sources import cdc
from lakegmv.streaming.versions import BATCH, VersionStore, read_tagged, with_columns

SOURCE = "_source_table"
SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"
VERSIONS = "versions"
GMV_DELTAS = "gmv_deltas"
QUALITY = "quality"
QUARANTINE = "quarantine"
STATE_TABLE = "purchase_state"
UPSERTED = "upserted"
BATCH_BYTES = 64 << 30


def wide_columns() -> list[str]:
    """Every column of the three logs, first appearance first."""
    out: list[str] = []
    for table in S.CDC_LOGS:
        out += [c for c in S.columns(table) if c not in out]
    return out


def read_log_stream(spark: SparkSession, path: str, table: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """One log as a file stream with its declared schema; new files are picked up as they land.

    A log is normally a folder of Parquet files. A log kept as a single file is
    streamed from its folder, filtered to that file name. Each row carries its
    file and row position, which identify it exactly across a replay.
    """
    reader = spark.readStream.schema(S.SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(path)
    return stream.select(*S.columns(table), F.col("_metadata.file_path").alias(SOURCE_FILE),
                         F.col("_metadata.row_index").alias(SOURCE_ROW))


def read_log_streams(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The three logs under ``root`` as one stream of wide rows tagged with their table."""
    streams = [read_log_stream(spark, cdc.table_path(root, t), t, max_files_per_trigger)
               .withColumn(SOURCE, F.lit(t)) for t in S.CDC_LOGS]
    wide = streams[0]
    for s in streams[1:]:
        wide = wide.unionByName(s, allowMissingColumns=True)
    return wide.select(SOURCE, *wide_columns(), SOURCE_FILE, SOURCE_ROW)


def _log_rows(batch: DataFrame, table: str) -> DataFrame:
    return batch.where(F.col(SOURCE) == table).select(*S.columns(table))


def version_store(spark: SparkSession, out: str, table: str) -> VersionStore:
    """The stored versions of one log."""
    return VersionStore(spark, f"{out}/{VERSIONS}/{table}", S.SCHEMAS[table], S.BUSINESS_KEYS[table])


def purchases_of_item(spark: SparkSession, out: str) -> VersionStore:
    """The item that each stored purchase points at, looked up by item."""
    return VersionStore(spark, f"{out}/{VERSIONS}/purchases_of_item",
                        StructType.fromDDL("prod_item_id bigint, purchase_id bigint"), "purchase_id", by="prod_item_id")


def _append_versions(spark: SparkSession, rows: DataFrame, batch_id: int, out: str, table: str) -> None:
    """Store a batch's versions of one log, and where purchases point."""
    store = version_store(spark, out, table)
    store.append(rows, batch_id)
    if table == S.PURCHASE:
        purchases_of_item(spark, out).append(store.batch(batch_id).where(F.col("prod_item_id").isNotNull()), batch_id)


def current_versions(spark: SparkSession, out: str, table: str, upto_batch: int | None = None,
                     keys: DataFrame | None = None) -> DataFrame:
    """One row per key: its version from the latest batch (up to ``upto_batch``) that touched it.

    With ``keys`` (a one-column frame of business keys) only those keys are
    resolved: their buckets are read and semi-joined to them before the per-key
    ranking, so a micro-batch reads and shuffles work proportional to what it touched.
    """
    return version_store(spark, out, table).current(upto_batch, keys)


def state_from_versions(spark: SparkSession, out: str, upto_batch: int | None = None,
                        purchase_ids: DataFrame | None = None) -> DataFrame:
    """The assembled purchase state from the current versions of the three logs.

    With ``purchase_ids`` only those purchases are assembled, reading the item
    versions of just the items they point at.
    """
    p = current_versions(spark, out, S.PURCHASE, upto_batch, purchase_ids)
    x = current_versions(spark, out, S.EXTRA_INFO, upto_batch, purchase_ids)
    item_ids = p.select("prod_item_id") if purchase_ids is not None else None
    i = current_versions(spark, out, S.PRODUCT_ITEM, upto_batch, item_ids)
    return purchase_state(p, i, x)


def _upsert_versions(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Merge the batch's newest valid event per key with the stored version; store the winners."""
    for table in S.CDC_LOGS:
        key = S.BUSINESS_KEYS[table]
        incoming = _log_rows(batch, table).where(is_valid(table))
        stored = current_versions(spark, out, table, batch_id - 1, incoming.select(key))
        winners = latest_per_key(incoming.unionByName(stored), key, S.ARRIVAL_TS, S.tiebreak_columns(table))
        _append_versions(spark, winners, batch_id, out, table)


def _affected_purchases(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Purchase ids whose assembled state this batch may change."""
    direct = (batch.where(F.col(SOURCE).isin(S.PURCHASE, S.EXTRA_INFO) & F.col("purchase_id").isNotNull())
              .select("purchase_id"))
    items = batch.where((F.col(SOURCE) == S.PRODUCT_ITEM) & F.col("prod_item_id").isNotNull()).select("prod_item_id")
    # Any purchase that points at a touched item, or did until this batch; its state is recomputed.
    via_item = purchases_of_item(spark, out).rows(batch_id, items).select("purchase_id")
    return direct.unionByName(via_item).distinct()


def _contributions(state: DataFrame, sign: int) -> DataFrame:
    eligible = state.where(gmv_eligible())
    return eligible.select(
        F.col("order_date").alias("transaction_date"), "subsidiary",
        (round_money("purchase_value").cast("decimal(18,2)") * sign).alias("value"),
        F.when(F.col("purchase_value").isNotNull(), sign).otherwise(0).alias("valued"),
        F.lit(sign).alias("purchases"))


def _append_gmv_deltas(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    affected = _affected_purchases(spark, batch, out, batch_id).persist()
    before = state_from_versions(spark, out, batch_id - 1, affected)
    after = state_from_versions(spark, out, batch_id, affected)
    deltas = (_contributions(after, 1).unionByName(_contributions(before, -1))
              .groupBy("transaction_date", "subsidiary")
              .agg(F.sum("value").cast("decimal(38,2)").alias("value"), F.sum("valued").cast("bigint").alias("valued"),
                   F.sum("purchases").cast("bigint").alias("purchases"))
              .where((F.col("purchases") != 0) | (F.col("valued") != 0) | (F.col("value") != 0)))
    deltas.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{out}/{GMV_DELTAS}")
    affected.unpersist()


def _append_quality(batch: DataFrame, batch_id: int, out: str) -> None:
    frames = []
    for table in S.CDC_LOGS:
        rows = _log_rows(batch, table)
        frames.append(rows.agg(F.count(F.lit(1)).alias("received"), F.count_if(~is_valid(table)).alias("rejected"))
                      .select(F.lit(table).alias("source_table"), "received", "rejected"))
        rejected = batch.where((F.col(SOURCE) == table) & ~is_valid(table))
        (rejected.select(*S.columns(table), reject_reason(table).alias("reject_reason"), SOURCE_FILE, SOURCE_ROW,
                         F.lit(batch_id).cast("bigint").alias(BATCH))
         .write.mode("append").parquet(f"{out}/{QUARANTINE}/{table}"))
    counts = frames[0].unionByName(frames[1]).unionByName(frames[2])
    counts.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{out}/{QUALITY}")


def _run(spark: SparkSession, root: str, out: str, name: str,
         apply: Callable[[DataFrame, int], None], max_files_per_trigger: int | None) -> None:
    """Run the stream until every file present has been applied, then stop (restartable)."""
    stream = read_log_streams(spark, root, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    query = (stream.writeStream.queryName(name)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .foreachBatch(on_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def run_latest_versions_stream(spark: SparkSession, path: str, table: str, out: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Keep the newest valid version of every key of one log, as events stream in.

    A streaming ``max`` over the ordering struct keeps one row per key in
    Spark's checkpointed state store: an upsert whose cost per micro-batch is
    the batch, not the table. With no watermark, an event of any lateness is
    applied and an older event never replaces a newer version. Each batch's
    changed keys are appended, tagged with the batch id, to ``versions/<log>``.
    """
    key = S.BUSINESS_KEYS[table]
    cols = S.columns(table)
    events = read_log_stream(spark, path, table, max_files_per_trigger).select(*cols).where(is_valid(table))
    newest = events.groupBy(key).agg(F.max(newest_struct(events, [key], [S.ARRIVAL_TS],
                                                         S.tiebreak_columns(table))).alias("_v"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        versions = batch.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in cols])
        _append_versions(spark, versions, batch_id, out, table)

    query = (newest.writeStream.queryName(f"latest_{table}")
             .outputMode("update")
             .option("checkpointLocation", f"{out}/_checkpoint/{table}")
             .foreachBatch(on_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def run_purchase_state_stream(spark: SparkSession, root: str, out: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every CDC event under ``root`` and upsert the purchase state table in ``out``; return it.

    One stateful stream per log keeps its newest versions; once they have
    caught up, purchases whose assembled state changed are upserted into the
    current-state table keyed by ``purchase_id``.
    """
    for table in S.CDC_LOGS:
        run_latest_versions_stream(spark, cdc.table_path(root, table), table, out, max_files_per_trigger)
    upsert_state_table(spark, out)
    return current_state_table(spark, out)


def state_table(spark: SparkSession, out: str) -> VersionStore:
    """The stored rows of the current-state table, with the number of the upsert that wrote them."""
    return VersionStore(spark, f"{out}/{STATE_TABLE}", state_from_versions(spark, out).schema, "purchase_id")


def current_state_table(spark: SparkSession, out: str) -> DataFrame:
    """The current-state table: for each ``purchase_id``, its row from the latest upsert."""
    return state_table(spark, out).current()


def upsert_state_table(spark: SparkSession, out: str) -> None:
    """Append the purchases whose assembled state is new or differs from the table's row.

    Only purchases are assembled that a batch has touched since the last upsert, by
    themselves, their extra info or their item, and only their buckets of the table are read. Upserts are
    numbered, and a purchase's current row is the one from the latest. How far the logs were taken in
    is recorded last, so an upsert cut short is done again. Purchases never leave the state.
    """
    cols = list(S.STATE_COLUMNS)
    progress = StructType.fromDDL(f"source_table string, {BATCH} bigint")
    seen = read_tagged(spark, f"{out}/{UPSERTED}", progress)
    done = {} if seen is None else dict(seen.groupBy("source_table").agg(F.max(BATCH)).collect())
    stored = {t: version_store(spark, out, t).rows() for t in S.CDC_LOGS}
    latest = dict(reduce(DataFrame.unionByName, [
        rows.agg(F.coalesce(F.max(BATCH), F.lit(-1)).alias(BATCH)).select(F.lit(t).alias("source_table"), BATCH)
        for t, rows in stored.items()]).collect())
    if all(done.get(t, -1) >= batch for t, batch in latest.items()):
        return
    fresh = {t: rows.where(F.col(BATCH) > done.get(t, -1)) for t, rows in stored.items()}
    via_item = purchases_of_item(spark, out).rows(values=fresh[S.PRODUCT_ITEM].select("prod_item_id"))
    touched = reduce(DataFrame.unionByName, [rows.select("purchase_id") for rows in
                                             (fresh[S.PURCHASE], fresh[S.EXTRA_INFO], via_item)]).distinct().persist()
    table = state_table(spark, out)
    held = table.current(values=touched).select("purchase_id", F.struct(*cols).alias("_stored"))
    changed = (state_from_versions(spark, out, purchase_ids=touched).join(held, "purchase_id", "left")
               .where(~F.struct(*cols).eqNullSafe(F.col("_stored"))).select(*cols))
    last = table.rows().agg(F.max(BATCH)).first()[0]
    table.append(changed, 0 if last is None else last + 1)
    touched.unpersist()
    (spark.createDataFrame([*latest.items()], progress).coalesce(1)
     .write.mode("append").parquet(f"{out}/{UPSERTED}"))


def run_gmv_stream(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain daily GMV from the streaming logs; return the current GMV per day and subsidiary."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        _upsert_versions(spark, batch, batch_id, out)
        _append_gmv_deltas(spark, batch, batch_id, out)

    _run(spark, root, out, "gmv_from_logs_stream", apply, max_files_per_trigger)
    return gmv_from_deltas(spark, out)


def gmv_from_deltas(spark: SparkSession, out: str) -> DataFrame:
    """Current GMV: the sum of all batches' deltas, one copy per batch; emptied groups vanish."""
    deltas = read_tagged(spark, f"{out}/{GMV_DELTAS}", StructType.fromDDL(
        f"transaction_date date, subsidiary string, value decimal(38,2), valued bigint, purchases bigint, {BATCH} bigint"))
    if deltas is None:
        return spark.createDataFrame([], "transaction_date date, subsidiary string, gmv double, purchase_count bigint")
    once = deltas.dropDuplicates([BATCH, "transaction_date", "subsidiary"])
    totals = once.groupBy("transaction_date", "subsidiary").agg(
        F.sum("value").alias("value"), F.sum("valued").alias("valued"), F.sum("purchases").alias("purchases"))
    return order_report(totals.where(F.col("purchases") > 0).select(
        "transaction_date", "subsidiary",
        F.when(F.col("valued") > 0, F.round(F.col("value"), 2).cast("double")).alias("gmv"),
        F.col("purchases").cast("bigint").alias("purchase_count")))


def run_quality_stream(spark: SparkSession, root: str, out: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Count received and rejected rows per log as they stream in, quarantining the rejects."""
    _run(spark, root, out, "quality_counts_stream", lambda b, i: _append_quality(b, i, out),
         max_files_per_trigger)
    return quality_from_batches(spark, out)


def quality_from_batches(spark: SparkSession, out: str) -> DataFrame:
    """Running validation counts per log: the sum over batches, one copy per batch id."""
    logs = spark.createDataFrame([(t,) for t in S.CDC_LOGS], "source_table string")
    counts = read_tagged(spark, f"{out}/{QUALITY}", StructType.fromDDL(
        f"source_table string, received bigint, rejected bigint, {BATCH} bigint"))
    if counts is None:
        totals = logs.withColumn("received", F.lit(0).cast("bigint")).withColumn("rejected", F.lit(0).cast("bigint"))
    else:
        once = counts.dropDuplicates([BATCH, "source_table"])
        sums = once.groupBy("source_table").agg(F.sum("received").alias("received"),
                                                F.sum("rejected").alias("rejected"))
        totals = logs.join(sums, "source_table", "left").select(
            "source_table", F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"))
    return totals.select(
        "source_table", "received", (F.col("received") - F.col("rejected")).alias("kept"), "rejected",
        F.when(F.col("received") > 0, F.col("rejected") * 100.0 / F.col("received")).alias("pct_invalid"))


def quarantined_rows(spark: SparkSession, out: str, table: str) -> DataFrame | None:
    """The rejected rows of one log set aside by the stream: each source row once, with its reason."""
    rows = read_tagged(spark, f"{out}/{QUARANTINE}/{table}", with_columns(
        S.SCHEMAS[table], f"reject_reason string, {SOURCE_FILE} string, {SOURCE_ROW} bigint, {BATCH} bigint"))
    if rows is None:
        return None
    return rows.dropDuplicates([SOURCE_FILE, SOURCE_ROW]).select(*S.columns(table), "reject_reason")


def run_quarantine_stream(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Set the rejected rows of each log aside, whole and with their reason, and list them all.

    Each log has a quarantine table of its own at ``<out>/<log>``. Files read before aren't read again, and Spark's file sink
    adds each row once, also when a batch is repeated.
    """
    listed = []
    for table in S.CDC_LOGS:
        events = read_log_stream(spark, cdc.table_path(root, table), table, max_files_per_trigger)
        query = (quarantine_rows(events.select(*S.columns(table)), table).writeStream.queryName(f"quarantine_{table}")
                 .option("checkpointLocation", f"{out}/_checkpoint/{table}").trigger(availableNow=True)
                 .format("parquet").start(f"{out}/{table}"))
        query.awaitTermination()
        stored = spark.read.schema(with_columns(S.SCHEMAS[table], "reject_reason string")).parquet(f"{out}/{table}")
        listed.append(stored.select(F.lit(table).alias("source_table"), F.col("reject_reason").alias("reason"),
                                    F.col(S.BUSINESS_KEYS[table]).alias("event_key"), S.ARRIVAL_TS))
    return reduce(DataFrame.unionByName, listed)
