"""Assign rows to shards by jump consistent hashing and number them inside each shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegmv.llm.running import with_running_total

SLOTS_A_TASK = 50_000  # neighbouring slots that are written together


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key (Lamping and Veach, 2014).

    Going from n to n + 1 shards moves a key either nowhere or into the new shard, and
    moves only one key in n + 1. No table of shards is kept.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    jump = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while moving.size:
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key of any type; a null key is a key like any other."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def _places(rows: DataFrame, order: DataFrame, key: str) -> DataFrame:
    """Replace ``place`` by the row's place in a training order; rows that it lacks follow after all others.

    The nth row of a key takes the nth place that the order has for it. Blocks divide the numbers up to 2^62 evenly.
    """
    blocks = (order.agg(F.max("block")).first()[0] or 0) + 1
    places = order.select(F.col(key).alias("_of"), (F.col("block") * F.lit(2**62 // blocks) + F.col("position")).alias("_place"))
    places = places.withColumn("_nth", F.row_number().over(Window.partitionBy("_of").orderBy("_place")))
    rows = rows.withColumn("_row", F.row_number().over(Window.partitionBy("key").orderBy("place")))
    return (rows.join(places, F.col("key").eqNullSafe(F.col("_of")) & (F.col("_row") == F.col("_nth")), "left")
            .withColumn("place", F.coalesce("_place", F.lit(2**62) + F.shiftrightunsigned("place", 2)))
            .drop("_of", "_place", "_nth", "_row"))


def _placements(rows: DataFrame, shards: int, order: DataFrame | None, key: str) -> DataFrame:
    """``key``, ``size`` and ``text_crc32`` of each row, its shard, its slot and the shard it would have with one more."""
    rows = rows.select(
        "key", "size", "text_crc32",
        shard_of(F.col("key"), shards).alias("shard"),
        shard_of(F.col("key"), shards + 1).alias("grown_shard"),
        F.xxhash64("key", "text_crc32", "size").alias("place"),
    )
    if order is not None:
        rows = _places(rows, order, key)
    return with_running_total(rows, "shard", "place", F.lit(1), "slot", ties=["key", "size", "text_crc32"]).drop("place")


def _measured(docs: DataFrame, key: str, text: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(key).alias("key"), (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
                       F.struct("*").alias("row"))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  order: DataFrame | None = None) -> DataFrame:
    """Each row's shard, its size and checksum, and its gapless slot inside the shard.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 8 for the key), ``text_crc32``,
    ``shard``, ``slot`` and ``grown_shard``, the shard it would have with one more.
    A null text has no bytes and the checksum of an empty one. Rows that repeat a key
    share its shard and get slots of their own. Other columns are left out, so their
    names can't clash. Slots follow ``order`` (``key``, ``block`` and ``position``) if given, else a hash of key and
    text. They are numbered in many
    small ranges whose counts are then added up, so no task sorts a whole shard.
    """
    placed = _placements(_measured(docs, key, text).drop("row"), shards, order, key)
    return placed.select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard")


def into_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                order: DataFrame | None = None) -> DataFrame:
    """The documents with all their columns, moved to their shards and sorted by slot there.

    The other columns are those of ``assign_shards``; where a document has one of the same name, it is replaced. Slots are
    found for keys and checksums alone. The nth row of a key and text then takes their nth slot, so texts move
    twice, once to their slots and once to their shards. A task writes neighbouring slots of one shard.
    """
    alike = Window.partitionBy("key", "size", "text_crc32")
    rows = _measured(docs, key, text).withColumn("nth", F.row_number().over(alike.orderBy(F.lit(1))))
    placed = (_placements(_measured(docs, key, text).drop("row"), shards, order, key)
              .withColumn("_nth", F.row_number().over(alike.orderBy("slot")))
              .select(F.col("key").alias("_key"), F.col("size").alias("_size"), F.col("text_crc32").alias("_crc32"), "_nth",
                      "shard", "slot", "grown_shard"))
    same = (F.col("key").eqNullSafe(F.col("_key")) & (F.col("size") == F.col("_size")) & (F.col("text_crc32") == F.col("_crc32"))
            & (F.col("nth") == F.col("_nth")))
    added = ["size", "text_crc32", "shard", "slot", "grown_shard"]
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in added]
    return (rows.join(placed, same).repartition("shard", F.floor(F.col("slot") / SLOTS_A_TASK)).sortWithinPartitions("shard", "slot")
            .select(*kept, *added))
