"""Prefix trie of conversations, with what is saved by processing shared beginnings once.

A node stands for the first d turns of one or more conversations. Its name is a hash that a running aggregate
builds up, so no task ever compares texts. Totals over subtrees need no round per level: the trie is cut into bands of
fixed height, and every node adds its numbers to its ancestors inside its band alone. The roots of all bands form a trie
of their own, which is summed in the same way. Its completed totals are then handed down to the band above each root.
A trie of depth D takes log D rounds, and no node is copied more often than a band is high.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegmv.llm.tables import stored

BAND = 16  # levels
IDS_AT_ONCE = 1 << 16  # range of conversation ids that are joined to one text
TOTALS = ("n_leaves", "saved_tokens")


def prefixes(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
             is_turn: Column | None = None) -> DataFrame:
    """One row for each beginning of each conversation: ``key``, ``depth``, ``node``, ``words`` and ``ends``.

    ``node`` names the sequence of roles and texts so far, ``words`` counts those of its last text, and ``ends`` is
    true if the conversation has no more turns. Depth 0 is the empty beginning that all conversations share.

    Turns go by ``order``, null first. Ties go by a hash of role and text, so the result doesn't depend on the order of
    rows, and repeated rows are turns of their own. Null roles and texts count as empty. Turns without a key form one
    conversation. Rows for which ``is_turn`` is false only say that the conversation exists, which may then
    have no turns at all. Other columns aren't read. Only hashes and counts are shuffled, not texts.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.select(
        F.col(key).alias("conv"), F.col(order).alias("at"), F.coalesce(is_turn, F.lit(False)).alias("is_turn")
        if is_turn is not None else F.lit(True).alias("is_turn"),
        F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"))
    in_order = Window.partitionBy("conv").orderBy("is_turn", F.col("at").asc_nulls_first(), "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = rows.withColumns({"depth": F.count_if("is_turn").over(so_far).cast("int"),
                                 "last": F.lead(F.lit(True)).over(in_order).isNull()})
    # Each turn's hash covers its place, so their XOR stands for the sequence.
    half = {c: F.bit_xor(F.when(F.col("is_turn"), F.xxhash64("depth", c))).over(so_far) for c in "ab"}
    named = numbered.withColumn("node", F.struct(half["a"].alias("a"), half["b"].alias("b")))
    turn = F.struct("depth", "node", "words", F.col("last").alias("ends"))
    root = F.struct(F.lit(0).alias("depth"), F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("node"),
                    F.lit(0).cast("long").alias("words"), (F.col("depth") == 0).alias("ends"))
    begun = F.array_compact(F.array(F.when(F.col("is_turn"), turn), F.when(F.col("last"), root)))
    return stored(named.select(F.col("conv").alias(key), F.explode(begun).alias("begun")).select(key, "begun.*"))


def _with_ancestors(places: DataFrame, key: str) -> DataFrame:
    """Add ``above``: the nodes from the nearest higher band root down to the parent; none for the top."""
    before = Window.partitionBy(key).orderBy("depth").rowsBetween(-BAND, -1)
    count = (F.col("depth") - 1) % BAND + 1
    ancestors = F.collect_list("node").over(before)
    return places.withColumn("above", F.when(F.col("depth") > 0, F.slice(ancestors, -count, count)).otherwise(F.slice(ancestors, 1, 0)))


def _subtree_totals(nodes: DataFrame, places: DataFrame, key: str, deepest: int) -> DataFrame:
    """``node`` and the sums of ``TOTALS`` over its subtree, from each node's own numbers, ``depth`` and ``above``."""
    is_band_root = F.col("depth") % BAND == 0
    sums = [F.sum(c).alias(c) for c in TOTALS]
    chain = F.when(is_band_root, F.array("node")).otherwise(F.concat("above", F.array("node")))
    parts = nodes.select(F.explode(chain).alias("node"), *TOTALS)
    if deepest >= BAND:
        bands = nodes.groupBy(F.when(is_band_root, F.col("node")).otherwise(F.col("above")[0]).alias("node")).agg(*sums)
        roots = places.filter(is_band_root).withColumn("depth", (F.col("depth") / BAND).cast("int"))
        ancestors = _with_ancestors(roots, key).groupBy("node").agg(F.first("depth").alias("depth"), F.first("above").alias("above"))
        done = _subtree_totals(stored(bands.join(ancestors, "node")), roots, key, deepest // BAND)
        lower = nodes.filter(is_band_root & (F.col("depth") > 0)).select("node", "above").join(done, "node")
        parts = parts.unionByName(lower.select(F.explode("above").alias("node"), *TOTALS))
    return parts.groupBy("node").agg(*sums)


def trie(places: DataFrame, key: str = "conv_id") -> DataFrame:
    """The nodes of the trie whose beginnings ``prefixes`` found; an empty table has none.

    Columns: ``node``; ``key``, the smallest of its conversations; ``depth``; ``parent_`` + ``key``, the parent's smallest (null
    at the top); ``n_convs``, conversations that begin so; ``n_children``; ``n_leaves``, nodes without children in
    its subtree, itself included; and ``saved_tokens``, the words that needn't be processed again in its subtree if every
    node is processed once and not once for each conversation.
    """
    nodes = stored(_with_ancestors(places, key).groupBy("node").agg(
        F.min(key).alias("least"), F.count(F.lit(1)).alias("n_convs"), F.first("depth").alias("depth"), F.first("above").alias("above"),
        F.every("ends").cast("long").alias("n_leaves"),
        ((F.count(F.lit(1)) - 1) * F.first("words")).alias("saved_tokens")))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(nodes, places, key, deepest)
    parent = F.try_element_at("above", F.lit(-1))
    children = nodes.filter("depth > 0").groupBy(parent.alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("least").alias(f"parent_{key}"))
    return (nodes.drop(*TOTALS).withColumn("up", parent).join(totals, "node").join(children, "node", "left")
            .join(parents, F.col("up") == F.col("parent"), "left")
            .select("node", F.col("least").alias(key), F.col("depth").cast("long").alias("depth"), f"parent_{key}", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), *TOTALS))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's texts, which follow each other in order and may span batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in batch.itertuples(index=False):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "sha256"])


def ending_conversations(places: DataFrame, key: str = "conv_id") -> DataFrame:
    """``node`` and ``ends_sha256`` of each node at which conversations end: a digest of their ids.

    The ids are integers, joined by commas in ascending order. Those of any number of equal conversations are joined in
    ranges first and then pass through the digest one range at a time.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list(key)), lambda i: i.cast("string")), ",")
    ranges = (places.filter("ends").groupBy("node", F.floor(F.col(key) / IDS_AT_ONCE).alias("range")).agg(ids.alias("ids"))
              .repartition("node").sortWithinPartitions("node", "range"))
    found = ranges.select("node.a", "node.b", "ids").mapInPandas(_digests, "a long, b long, sha256 string")
    return found.select(F.struct("a", "b").alias("node"), F.col("sha256").alias("ends_sha256"))
