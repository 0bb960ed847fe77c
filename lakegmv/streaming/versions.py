"""Rows that micro-batches upsert, stored so that a batch reads only the part it touches.

Each batch appends its rows, tagged with the batch's number, and a key's current row is the one from its
latest batch. Every ``GENERATION`` batches the current rows are folded into the base of a new generation, and
older files are not read again. A base is split into buckets by the hash of one column, at least one for each
``BUCKET_BYTES`` of the last generation, so rows are looked up by that column in the buckets that can hold them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegmv.operators.latest import latest_per_key
from lakegmv.session import finished_copies, finished_copy, new_copy, path_exists, stored_bytes

BATCH = "_batch_id"
BUCKET = "_bucket"
#: Micro-batches between two folds. A store keeps the value it was begun with.
GENERATION = 32
BUCKET_BYTES = 256 << 20


def with_columns(columns: StructType, more: str) -> StructType:
    return StructType([*columns.fields, *StructType.fromDDL(more).fields])


def read_tagged(spark: SparkSession, path: str, schema: StructType, upto_batch: int | None = None) -> DataFrame | None:
    """A table that batches append to, or None before the first one.

    The schema is given, because a first write that was cut short leaves a folder without a readable file.
    """
    if not path_exists(spark, path):
        return None
    df = spark.read.schema(schema).parquet(path)
    if upto_batch is not None:
        df = df.where(F.col(BATCH) <= upto_batch)
    return df


def bucket_of(column: str, buckets: int) -> Column:
    """The bucket of a value; ``repartition(buckets, column)`` sends it to the task of that number."""
    return F.pmod(F.hash(column), F.lit(buckets))


class VersionStore:
    """The versions of rows with a ``key``, looked up by the column ``by`` (default: the key)."""

    def __init__(self, spark: SparkSession, folder: str, columns: StructType, key: str, by: str | None = None):
        self.spark, self.folder, self.key, self.by = spark, folder, key, by or key
        self.columns = columns.names
        self.schema = with_columns(columns, f"{BATCH} bigint")

    def rows(self, upto_batch: int | None = None, values: DataFrame | None = None) -> DataFrame:
        """Rows tagged with their batch, among them every key's version as of ``upto_batch`` (default: the last one).

        Only the generation that the batch belongs to is read: its base and its batches. With ``values`` (a
        one-column frame), only rows are returned whose ``by`` is among them, and only their buckets are read.
        """
        if upto_batch is None:
            bases = finished_copies(self.spark, f"{self.folder}/*/base/*")
            generation = max((int(base.split("/")[-4]) for base in bases), default=0)
        else:
            generation = max(upto_batch, 0) // GENERATION
        base = self._base(generation)
        if generation and base is None:
            raise FileNotFoundError(f"{self.folder}/{generation} has no base; was it begun with another GENERATION?")
        if values is not None:
            values = values.select(F.col(values.columns[0]).alias(self.by)).distinct()
        parts = [self._read_base(base, values)] if base else []
        batches = read_tagged(self.spark, f"{self.folder}/{generation}/batches", self.schema, upto_batch)
        parts += [] if batches is None else [batches]
        found = reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.schema)
        return found if values is None else found.join(values, self.by, "left_semi")

    def current(self, upto_batch: int | None = None, values: DataFrame | None = None) -> DataFrame:
        """One row per key: its version from the latest batch (up to ``upto_batch``) that touched it.

        ``values`` limits the rows before they are ranked, so it suits stores that are looked up by their key.
        """
        return latest_per_key(self.rows(upto_batch, values), self.key, [BATCH], self.columns).select(*self.columns)

    def batch(self, batch_id: int) -> DataFrame:
        """The rows that one batch stored."""
        rows = self.spark.read.schema(self.schema).parquet(f"{self.folder}/{batch_id // GENERATION}/batches")
        return rows.where(F.col(BATCH) == batch_id)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch's versions, in a new generation if the last one is full.

        The first batch of a generation writes its base before anything else. What it folds is
        complete by then, so a repeated batch finds or makes the same base.
        """
        generation = batch_id // GENERATION
        if generation and self._base(generation) is None:
            self._fold(generation)
        (rows.select(*self.columns, F.lit(batch_id).cast("bigint").alias(BATCH))
         .write.mode("append").parquet(f"{self.folder}/{generation}/batches"))

    def _base(self, generation: int) -> str | None:
        return finished_copy(self.spark, f"{self.folder}/{generation}/base/*")

    def _read_base(self, base: str, values: DataFrame | None) -> DataFrame:
        rows = self.spark.read.schema(with_columns(self.schema, f"{BUCKET} int")).parquet(base)
        buckets = int(base.split("/")[-2])
        if values is not None and buckets > 1:
            touched = values.select(bucket_of(self.by, buckets)).distinct().collect()  # one number per bucket at most
            rows = rows.where(F.col(BUCKET).isin([number for number, in touched]))
        return rows.drop(BUCKET)

    def _fold(self, generation: int) -> None:
        buckets = 1 + stored_bytes(self.spark, f"{self.folder}/{generation - 1}") // BUCKET_BYTES
        last = self.rows(generation * GENERATION - 1).repartition(buckets, self.key)
        newest = latest_per_key(last, self.key, [BATCH], self.columns).withColumn(BUCKET, bucket_of(self.by, buckets))
        if self.by != self.key:  # many keys can share a value, so a bucket may need several tasks
            newest = newest.hint("rebalance", BUCKET)
        newest.write.partitionBy(BUCKET).parquet(new_copy(f"{self.folder}/{generation}/base/{buckets}"))
