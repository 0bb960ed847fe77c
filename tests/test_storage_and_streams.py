"""History storage, backfill and the streaming jobs, on the sf0.001 tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegmv import jobs
from lakegmv import schemas as S
from lakegmv.plans import gmv as G
from lakegmv.plans import snapshot as Sn
from lakegmv.plans import state as St
from lakegmv.sources import cdc
from lakegmv.sources import history as H
from lakegmv.streaming import cdc_stream as stream
from lakegmv.streaming import versions
from tests.conftest import data_root
from tests.support import assert_same_rows, spark_rows

D = dt.date


def small_root() -> str:
    return f"{data_root()}/sf0.001"


def logs(spark, root=None):
    return cdc.Logs.read(spark, root or small_root())


def test_backfill_equals_union_of_single_runs(spark):
    lg = logs(spark)
    days = [D(2021, 1, 3), D(2021, 6, 6), D(2021, 6, 6), D(2022, 9, 25)]
    series = Sn.snapshot_series(lg.purchases, lg.items, lg.extra, days)
    singles = None
    for d in sorted(set(days)):
        one = Sn.build_snapshot(lg.purchases, lg.items, lg.extra, d)
        singles = one if singles is None else singles.unionByName(one)
    assert_same_rows(spark_rows(series), spark_rows(singles))
    only_june = Sn.snapshot_series(lg.purchases, lg.items, lg.extra, [D(2021, 6, 6)])
    assert_same_rows(spark_rows(only_june), spark_rows(series.where(F.col("snapshot_date") == D(2021, 6, 6))))


def test_backfill_resumes_without_rewriting(spark, scratch):
    lg = logs(spark)
    first = [D(2021, 1, 3), D(2021, 1, 10)]
    later = first + [D(2021, 1, 17)]
    assert Sn.backfill_snapshots(spark, lg.purchases, lg.items, lg.extra, first, scratch, dates_per_job=1) == first
    files_before = set(glob.glob(f"{scratch}/**/*.parquet", recursive=True))
    assert Sn.backfill_snapshots(spark, lg.purchases, lg.items, lg.extra, later, scratch) == [D(2021, 1, 17)]
    assert files_before <= set(glob.glob(f"{scratch}/**/*.parquet", recursive=True))
    stored = H.read_snapshots(spark, scratch)
    expected = Sn.snapshot_series(lg.purchases, lg.items, lg.extra, later)
    assert_same_rows(spark_rows(stored), spark_rows(expected))


def test_table_declared_over_history_reads_every_row(spark, scratch):
    hist = H.read_snapshots(spark, cdc.table_path(small_root(), S.SNAPSHOT))
    H.append_snapshot(hist, scratch)
    spark.sql("CREATE DATABASE IF NOT EXISTS lakegmv_test")
    name = "lakegmv_test.history_" + os.path.basename(scratch).replace("-", "_")
    H.create_snapshot_table(spark, name, scratch)
    assert spark.table(name).count() == 0
    H.recover_partitions(spark, name)
    H.create_snapshot_table(spark, name, scratch)
    assert_same_rows(spark_rows(spark.table(name)), spark_rows(hist))
    comment = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r.col_name == "Comment"]
    assert comment and S.SNAPSHOT_TABLE_COMMENT in comment[0].data_type
    shuffled = hist.select(*reversed(hist.columns))
    H.insert_snapshot_rows(spark, shuffled, name)
    assert spark.table(name).count() == 2 * hist.count()
    assert spark.table(name).where(F.col("transaction_date") != F.col("order_date")).count() == 0


def split_log_folders(spark, target: str) -> list[str]:
    """Copy each log into a folder of one file per arrival month, so a stream sees many batches."""
    months = []
    for table in S.CDC_LOGS:
        df = cdc.read_cdc_events(spark, small_root(), table)
        staged = f"{target}/_staged/{table}"
        df.withColumn("_m", F.date_format(S.ARRIVAL_DATE, "yyyyMM")).repartition("_m") \
            .write.partitionBy("_m").parquet(staged)
        os.makedirs(f"{target}/live/{table}.parquet", exist_ok=True)
        for part in sorted(glob.glob(f"{staged}/_m=*")):
            m = part.rsplit("=", 1)[1]
            months.append((m, table, part))
    return sorted(months)


def publish(target: str, batch: list[tuple[str, str, str]]) -> None:
    for m, table, part in batch:
        for i, f in enumerate(glob.glob(f"{part}/*.parquet")):
            shutil.copy(f, f"{target}/live/{table}.parquet/{m}-{i}.parquet")


def test_streams_match_batch_results_across_restarts(spark, scratch, monkeypatch):
    """Also when stored versions are folded every few batches; older files are not read again then."""
    monkeypatch.setattr(versions, "GENERATION", 3)
    monkeypatch.setattr(versions, "BUCKET_BYTES", 60_000)
    files = split_log_folders(spark, scratch)
    half = len(files) // 2
    publish(scratch, files[:half])
    live = f"{scratch}/live"
    out_state, out_gmv, out_quality = f"{scratch}/state", f"{scratch}/gmv", f"{scratch}/quality"
    stream.run_purchase_state_stream(spark, live, out_state, max_files_per_trigger=2)
    stream.run_gmv_stream(spark, live, out_gmv, max_files_per_trigger=2)
    stream.run_quality_stream(spark, live, out_quality, max_files_per_trigger=2)
    publish(scratch, files[half:])
    state = stream.run_purchase_state_stream(spark, live, out_state, max_files_per_trigger=3)
    gmv = stream.run_gmv_stream(spark, live, out_gmv, max_files_per_trigger=3)
    quality = stream.run_quality_stream(spark, live, out_quality, max_files_per_trigger=3)
    again = stream.run_gmv_stream(spark, live, out_gmv)
    full = cdc.Logs.read(spark, live)
    batches = len(glob.glob(f"{out_gmv}/_checkpoint/commits/*"))
    assert batches > 4
    for table in S.CDC_LOGS:
        last = f"/{table}/{(batches - 1) // 3}/"
        assert all(last in f for f in stream.version_store(spark, out_gmv, table).rows().inputFiles())
    assert_same_rows(spark_rows(state), spark_rows(St.purchase_state(full.purchases, full.items, full.extra)))
    expected_gmv = spark_rows(G.gmv_from_logs(full.purchases, full.items, full.extra))
    assert_same_rows(spark_rows(gmv), expected_gmv, ordered=True)
    assert_same_rows(spark_rows(again), expected_gmv, ordered=True)
    from lakegmv.plans import quality as Q

    assert_same_rows(spark_rows(quality), spark_rows(Q.quality_counts(full.by_table())))
    rejected = sum(stream.quarantined_rows(spark, out_quality, t).count() for t in S.CDC_LOGS)
    assert rejected == sum(r.rejected for r in quality.collect())


def test_daily_job_reads_back_its_run(spark):
    root = small_root()
    first = jobs.gmv_daily_snapshot(spark, root)
    again = jobs.gmv_daily_snapshot(spark, root)
    lg = logs(spark)
    expected = Sn.build_snapshot(lg.purchases, lg.items, lg.extra, jobs.DAILY_SNAPSHOT_DATE)
    assert_same_rows(spark_rows(first), spark_rows(expected))
    assert_same_rows(spark_rows(again), spark_rows(expected))


def test_quarantine_takes_in_only_new_files(spark, scratch):
    from lakegmv.plans import quality as Q

    files = split_log_folders(spark, scratch)
    half, out = len(files) // 2, f"{scratch}/quarantine"

    def parts():
        return set(glob.glob(f"{out}/*/*.parquet"))

    publish(scratch, files[:half])
    stream.run_quarantine_stream(spark, f"{scratch}/live", out)
    before = {f: os.path.getmtime(f) for f in parts()}
    publish(scratch, files[half:])
    found = stream.run_quarantine_stream(spark, f"{scratch}/live", out, max_files_per_trigger=2)
    full = cdc.Logs.read(spark, f"{scratch}/live").by_table()
    assert_same_rows(spark_rows(found), spark_rows(Q.rejected_events(full)))
    assert before == {f: os.path.getmtime(f) for f in before} and parts() > set(before)
    again = parts()
    assert stream.run_quarantine_stream(spark, f"{scratch}/live", out).count() == found.count()
    assert parts() == again
    assert spark.read.parquet(f"{out}/{S.PURCHASE}").columns == S.columns(S.PURCHASE) + ["reject_reason"]


def _write_stage(spark, live: str, stage: int, purchases=(), items=(), extra=()):
    """Land one more file per log, as a new arrival of CDC events."""
    for table, rows in ((S.PURCHASE, purchases), (S.PRODUCT_ITEM, items), (S.EXTRA_INFO, extra)):
        spark.createDataFrame(list(rows), S.SCHEMAS[table]).coalesce(1).write.parquet(
            f"{live}/{table}.parquet/stage={stage}")


def test_maintained_gmv_retracts_and_corrects_at_every_stage(spark, scratch):
    # The purchases, items and subsidiaries below are made up for the test.
    ts = dt.datetime
    live, out = f"{scratch}/live", f"{scratch}/gmv"

    def purchase(pid, at, status, release=D(2021, 1, 5), order=D(2021, 1, 2)):
        return (pid, 1, pid + 100, order, release, 7, 202101, 1, 10.0, status, at, at.date())

    def item(pid, at, value):
        return (pid + 100, 1, 50, 1, value, at, at.date())

    def sub(pid, at, name):
        return (pid, 202101, name, at, at.date())

    stages = [
        dict(purchases=[purchase(1, ts(2021, 1, 5, 9), "APROVADA"), purchase(2, ts(2021, 1, 5, 9), "APROVADA")],
             items=[item(1, ts(2021, 1, 5, 9), 100.0)],
             extra=[sub(1, ts(2021, 1, 5, 9), "nacional"), sub(2, ts(2021, 1, 5, 9), "nacional")]),
        dict(items=[item(2, ts(2021, 1, 7, 9), 40.004)]),
        dict(purchases=[purchase(1, ts(2021, 1, 20, 9), "REEMBOLSADA")], items=[item(2, ts(2021, 1, 21, 9), 41.0)]),
        dict(purchases=[purchase(1, ts(2021, 1, 6, 9), "APROVADA")],
             extra=[sub(2, ts(2021, 2, 1, 9), "internacional")]),
    ]
    for n, stage in enumerate(stages):
        _write_stage(spark, live, n, **stage)
        got = stream.run_gmv_stream(spark, live, out)
        seen = cdc.Logs.read(spark, live)
        expected = G.gmv_from_logs(seen.purchases, seen.items, seen.extra)
        assert_same_rows(spark_rows(got), spark_rows(expected), ordered=True)
    final = [tuple(r) for r in got.collect()]
    assert final == [(D(2021, 1, 2), "internacional", 41.0, 1)]


def test_log_in_partition_folders_reads_its_declared_columns(spark, scratch):
    rows = cdc.read_cdc_events(spark, small_root(), S.EXTRA_INFO)
    rows.withColumn("load", F.lit(1)).write.partitionBy("load").parquet(f"{scratch}/{S.EXTRA_INFO}.parquet")
    back = cdc.read_cdc_events(spark, scratch, S.EXTRA_INFO)
    assert back.columns == S.columns(S.EXTRA_INFO)
    assert back.count() == rows.count()


def test_state_stream_upserts_and_ignores_older_late_events(spark, scratch):
    # The events below are made up for the test.
    ts = dt.datetime
    live, out = f"{scratch}/live", f"{scratch}/state"

    def purchase(pid, at, status):
        item = None if pid is None else pid + 100
        return (pid, 1, item, D(2021, 1, 2), D(2021, 1, 5), 7, 202101, 1, 10.0, status, at, at.date())

    stages = [
        dict(purchases=[purchase(1, ts(2021, 1, 5, 9), "APROVADA"), purchase(None, ts(2021, 1, 5, 9), "INICIADA")],
             extra=[(1, 202101, "nacional", ts(2021, 1, 5, 9), D(2021, 1, 5))]),
        dict(purchases=[purchase(1, ts(2021, 1, 20, 9), "REEMBOLSADA")],
             items=[(101, 1, 50, 2, 99.5, ts(2021, 1, 21, 9), D(2021, 1, 21))]),
        dict(purchases=[purchase(1, ts(2021, 1, 6, 9), "CANCELADA")],
             items=[(101, 1, 50, 2, 0.0, ts(2021, 1, 30, 9), D(2021, 1, 30))]),
    ]
    statuses = []
    for n, stage in enumerate(stages):
        _write_stage(spark, live, n, **stage)
        got = stream.run_purchase_state_stream(spark, live, out)
        seen = cdc.Logs.read(spark, live)
        assert_same_rows(spark_rows(got), spark_rows(St.purchase_state(seen.purchases, seen.items, seen.extra)))
        statuses.append([(r.purchase_id, r.purchase_status, r.purchase_value) for r in got.collect()])
    assert statuses == [[(1, "APROVADA", None)], [(1, "REEMBOLSADA", 99.5)], [(1, "REEMBOLSADA", 99.5)]]
    stored_rows = stream.state_table(spark, out).rows().count()
    stream.run_purchase_state_stream(spark, live, out)
    assert stream.state_table(spark, out).rows().count() == stored_rows == 2


def _wide_batch(spark):
    """The three sf0.001 logs as one micro-batch of wide rows, as the stream hands them over."""
    frames = []
    for table in S.CDC_LOGS:
        df = spark.read.schema(S.SCHEMAS[table]).parquet(cdc.table_path(small_root(), table))
        frames.append(df.select(*S.columns(table), F.col("_metadata.file_path").alias(stream.SOURCE_FILE),
                                F.col("_metadata.row_index").alias(stream.SOURCE_ROW))
                      .withColumn(stream.SOURCE, F.lit(table)))
    wide = frames[0]
    for f in frames[1:]:
        wide = wide.unionByName(f, allowMissingColumns=True)
    return wide.select(stream.SOURCE, *stream.wide_columns(), stream.SOURCE_FILE, stream.SOURCE_ROW)


def test_replayed_micro_batches_change_nothing(spark, scratch):
    batch = _wide_batch(spark)
    lg = logs(spark)
    for attempt in range(2):
        stream._upsert_versions(spark, batch, 0, scratch)
        stream._append_gmv_deltas(spark, batch, 0, scratch)
        stream._append_quality(batch, 0, scratch)
    expected_gmv = spark_rows(G.gmv_from_logs(lg.purchases, lg.items, lg.extra))
    assert_same_rows(spark_rows(stream.gmv_from_deltas(spark, scratch)), expected_gmv, ordered=True)
    from lakegmv.plans import quality as Q

    assert_same_rows(spark_rows(stream.quality_from_batches(spark, scratch)),
                     spark_rows(Q.quality_counts(lg.by_table())))
    quarantined = sum(stream.quarantined_rows(spark, scratch, t).count() for t in S.CDC_LOGS)
    assert quarantined == Q.rejected_events(lg.by_table()).count()
    assert_same_rows(spark_rows(stream.state_from_versions(spark, scratch)),
                     spark_rows(St.purchase_state(lg.purchases, lg.items, lg.extra)))


def cut_short(folder):
    """Leave what a write leaves that was killed before its first file was done."""
    os.makedirs(f"{folder}/_temporary/0")


def lake(tmp_path, spark, upto):
    """A lake whose logs gain one more file, with the arrivals since the last call and before a date."""
    for table in S.SOURCE_TABLES:
        rows = spark.read.parquet(f"{data_root()}/sf0.001/{table}.parquet").where(F.col("transaction_date") < upto)
        if os.path.exists(tmp_path / f"{table}.parquet"):
            rows = rows.where(F.col("transaction_date") >= dt.date(2021, 3, 1))
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))
    history = spark.read.parquet(f"{data_root()}/sf0.001/{S.SNAPSHOT}.parquet")
    history.write.mode("ignore").parquet(str(tmp_path / f"{S.SNAPSHOT}.parquet"))
    return str(tmp_path)


def test_daily_runs_share_a_history_when_new_events_land(spark, tmp_path):
    """Also when the first run's mark was cut short; a change-only run sees rows stored since."""
    root = lake(tmp_path, spark, dt.date(2021, 3, 1))
    cut_short(f"{jobs.work_folder(spark, root, 'daily_history')}/_runs")
    first = jobs.gmv_daily_snapshot(spark, root, dt.date(2021, 2, 28)).count()
    early = jobs.gmv_change_only_snapshot(spark, root, dt.date(2021, 2, 28)).count()
    lake(tmp_path, spark, dt.date(2021, 6, 1))
    second = jobs.gmv_daily_snapshot(spark, root, dt.date(2021, 5, 31)).count()
    stored = H.read_snapshots(spark, jobs.work_folder(spark, root, "daily_history"))
    assert 0 < first < second and stored.count() == first + second
    assert jobs.gmv_daily_snapshot(spark, root, dt.date(2021, 2, 28)).count() == first
    later = jobs.gmv_change_only_snapshot(spark, root, dt.date(2021, 5, 31))
    earlier = H.read_snapshots(spark, jobs.work_folder(spark, root, "change_only_history")).where("snapshot_date = '2021-02-28'")
    lg = cdc.Logs.read(spark, root)
    given = H.read_snapshots(spark, f"{root}/{S.SNAPSHOT}.parquet").unionByName(earlier)
    want = Sn.changed_snapshot_rows(lg.purchases, lg.items, lg.extra, given, dt.date(2021, 5, 31))
    assert early > 0
    assert_same_rows(spark_rows(later), spark_rows(want))


def test_copies_cut_short_are_written_again(spark, tmp_path):
    root = lake(tmp_path, spark, dt.date(2021, 3, 1))
    history = spark.read.parquet(f"{root}/{S.SNAPSHOT}.parquet")
    history.limit(5).write.parquet(f"{jobs.copy_folder(spark, root, 'registered_history', [S.SNAPSHOT])}/stopped")
    os.remove(f"{jobs.copy_folder(spark, root, 'registered_history', [S.SNAPSHOT])}/stopped/_SUCCESS".removeprefix("file:"))
    assert jobs.snapshot_table_register(spark, root).count() == history.count()
    assert jobs.snapshot_table_register(spark, root).count() == history.count()


def test_streams_restart_after_a_first_write_cut_short(spark, scratch):
    """And then read only what their tables hold."""
    for part in ("versions/purchase/0/batches", "gmv_deltas"):
        cut_short(f"{scratch}/{part}".removeprefix("file:"))
    root = f"{data_root()}/sf0.001"
    lg = cdc.Logs.read(spark, root).by_table()
    assert_same_rows(spark_rows(stream.run_gmv_stream(spark, root, scratch)), spark_rows(jobs.gmv_from_logs(spark, root)))
    assert stream.current_versions(spark, scratch, S.PURCHASE).count() == St.latest_events(lg[S.PURCHASE], S.PURCHASE).count()


@pytest.mark.parametrize("by", ["purchase", "item"])
def test_only_buckets_of_the_asked_values_are_read(spark, scratch, monkeypatch, by):
    """Whether rows are looked up by their key or by another column, which many of them share."""
    monkeypatch.setattr(versions, "GENERATION", 2)
    monkeypatch.setattr(versions, "BUCKET_BYTES", 1_000)
    store = versions.VersionStore(spark, scratch, StructType.fromDDL("item bigint, purchase bigint"), "purchase", by)
    expected = {}
    for batch, ids in enumerate((range(3000), range(0, 3000, 10), range(5))):  # the third one folds the others
        items = {p: 7 if p % 3 == 0 else p + 10_000 * batch for p in ids}
        store.append(spark.createDataFrame([(i, p) for p, i in items.items()], "item bigint, purchase bigint"), batch)
        expected |= items
    assert {r.purchase: r.item for r in store.current().collect()} == expected
    wanted = [7, 10_010, None, 10**9]
    held = {str(n) for n, in spark.createDataFrame([(w,) for w in wanted], "w bigint").select(
        versions.bucket_of("w", int(glob.glob(f"{scratch}/1/base/*")[0].split("/")[-1]))).collect()}
    files = glob.glob(f"{scratch}/1/base/*/*/{versions.BUCKET}=*/*.parquet")
    others = [f for f in files if f.split(f"{versions.BUCKET}=")[1].split("/")[0] not in held]
    assert len(others) > 10
    for file in others:  # damaged on purpose: reading one would fail
        with open(file, "wb") as damaged:
            damaged.write(b"not a table")
    found = store.rows(values=spark.createDataFrame([(w,) for w in wanted], "w bigint")).collect()
    assert {r.purchase for r in found} == {p for p, i in expected.items() if (p if by == "purchase" else i) in wanted}
