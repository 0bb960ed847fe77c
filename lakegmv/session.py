"""Session helpers: the shared scratch folder and the settings jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


_RESOLVED_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor reaches. The
    setting is static, so when a session lacks it the folder is resolved once
    per application and remembered: a checkpoint folder already given to the
    SparkContext, or, for a local session only, a private temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    app = sc.applicationId
    if app not in _RESOLVED_ROOTS:
        given = sc.getCheckpointDir()
        if given:
            _RESOLVED_ROOTS[app] = given.rstrip("/")
        elif sc.master.startswith("local"):
            _RESOLVED_ROOTS[app] = tempfile.mkdtemp(prefix="lakegmv-")
        else:
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage")
    return _RESOLVED_ROOTS[app]


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run's files."""
    name = "-".join(parts + (uuid.uuid4().hex[:12],)) if parts else uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/lakegmv/{name}"


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to a new table under the shared checkpoint folder and read them from there.

    What was written outlives the executors that made it and is computed once. Unlike a
    checkpoint, a table also tells the optimizer its true size. It can be deleted as soon as the
    results that were made from it are written.
    """
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/lakegmv/rdd-checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on whichever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``, which must exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hadoop_path).getLength()


def new_copy(folder: str) -> str:
    """A place in ``folder`` for one attempt at writing a table there."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}"


def finished_copies(spark: SparkSession, folder: str) -> list[str]:
    """The attempts in ``folder``, which may be a glob, that were written to their end; those cut short lack the marker."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def finished_copy(spark: SparkSession, folder: str) -> str | None:
    """One finished attempt in ``folder``, always the same, or None."""
    return next(iter(finished_copies(spark, folder)), None)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the datasets at ``paths``: each one's top-level entries (name, size, time).

    Output derived from a set of inputs can be stored under this digest, so a
    rerun over unchanged inputs finds it and changed inputs get a new place.
    The top level of each dataset is listed (for a file, the file itself), at a few calls for each entry,
    so this suits datasets that keep their files in subfolders.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1()
    for path in sorted(paths):
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(conf)
        digest.update(path.encode())
        if not fs.exists(hadoop_path):
            continue
        entries = sorted(f"{st.getPath().getName()}|{st.getLen()}|{st.getModificationTime()}"
                         for st in fs.listStatus(hadoop_path))
        for entry in entries:
            digest.update(entry.encode())
    return digest.hexdigest()[:16]


def recommended_conf(input_bytes: int | None = None, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings the jobs are designed around.

    Adaptive execution re-plans at run time: it coalesces small shuffle
    partitions, splits a skewed join partition (a key holding a large share of
    rows) across tasks, honours the rebalance hint of history writes, and
    broadcasts a join side only when its measured size is under the broadcast
    threshold. The initial shuffle partition count is sized from the input so
    each partition starts near ``target_partition_bytes`` (at least 200).
    """
    partitions = 200 if input_bytes is None else max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.parquet.compression.codec": "snappy",
        "spark.sql.sources.partitionOverwriteMode": "static",
        # Streaming state (newest version per key) lives on local disk, checkpointed incrementally.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
