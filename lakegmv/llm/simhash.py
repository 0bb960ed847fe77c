"""Near-duplicate groups of documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most d of them agree on all bits of some
bands when the bits are cut into more than d bands. Every fingerprint is therefore sent
to one bucket for each choice of bands to agree on, and only buckets are searched.
Inside a bucket, fingerprints are sorted by Gray rank, which puts those that share bits
side by side. Runs of neighbours form the nodes of a tree, each with the bits its members
share. Going down, the differences between two nodes' shared bits only grow, and as soon
as they exceed d, all pairs below are ruled out at once.
"""

from __future__ import annotations

import math
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegmv.llm.components import connected_components
from lakegmv.llm.tables import stored

BITS = 64
FANOUT = 16  # children of a tree node
BUCKET = 256  # fingerprints a bucket should hold on average
TILE = 2048  # fingerprints of a crowded bucket that are searched together with as many others
CHUNK = 40_000  # fingerprints handed to Python at once


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text's lower-cased word shingles; zero when it has no word.

    A bit is set if it is set in over half of the shingles' XXH64 hashes, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:])],
                      dtype=np.uint64)
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds memory for very long texts
        octets = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed 64-bit number, the only kind that Spark has."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return signed(text)


def band_masks(fingerprints: int, distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree on one of them.

    The more fingerprints there are, the more bits each mask has, so buckets stay small.
    """
    for bands in range(distance + 1, distance + 5):
        edges = [round(BITS * i / bands) for i in range(bands + 1)]
        parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
        masks = [sum(chosen) for chosen in combinations(parts, bands - distance)]
        if fingerprints <= BUCKET << min(mask.bit_count() for mask in masks):
            break
    return masks


class _Tree:
    """Sorted fingerprints under nodes that hold the bits their members share."""

    def __init__(self, prints: np.ndarray, bucket: np.ndarray):
        self.levels = [(prints, np.full(len(prints), ~np.uint64(0)), None)]  # pattern, shared bits, first child
        while len(bucket):
            fresh = np.r_[True, bucket[1:] != bucket[:-1]]
            starts = np.flatnonzero(fresh)
            if len(starts) == len(bucket):
                break
            rank = np.arange(len(bucket)) - np.repeat(starts, np.diff(np.r_[starts, len(bucket)]))
            first = np.flatnonzero(rank % FANOUT == 0)
            pattern, shared, _ = self.levels[-1]
            own = np.repeat(pattern[first], np.diff(np.r_[first, len(bucket)]))
            differs = np.bitwise_or.reduceat((pattern ^ own) | ~shared, first)
            self.levels.append((pattern[first], ~differs, np.r_[first, len(bucket)]))
            bucket = bucket[first]

    def pairs(self, distance: int):
        """Arrays of positions of fingerprints in one bucket within the distance of each other."""
        top = np.arange(len(self.levels[-1][0]))
        yield from self._below(len(self.levels) - 1, top, top, distance)

    def _below(self, level: int, a: np.ndarray, b: np.ndarray, distance: int):
        if level == 0:
            if len(a := a[(apart := a != b)]):
                yield a, b[apart]
            return
        pattern, shared, _ = self.levels[level - 1]
        first = self.levels[level][2]
        for at in range(0, len(a), 4096):
            left, right = a[at:at + 4096], b[at:at + 4096]
            wide, high = first[right + 1] - first[right], first[left + 1] - first[left]
            each = wide * high
            pair = np.repeat(np.arange(len(left)), each)
            k = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
            x, y = first[left][pair] + k // wide[pair], first[right][pair] + k % wide[pair]
            near = np.bitwise_count((pattern[x] ^ pattern[y]) & shared[x] & shared[y]) <= distance
            near &= x <= y
            yield from self._below(level - 1, x[near], y[near], distance)


def _joined(count: int, pairs) -> np.ndarray:
    """For each position the smallest one that it is linked to, directly or not."""
    root = np.arange(count)
    for a, b in pairs:
        while True:
            a, b = root[a], root[b]
            apart = a != b
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (further := root[root]).tobytes() != root.tobytes():
                root = further
    return root


def _chunk_links(distance: int):
    def links(chunk: pd.DataFrame) -> pd.DataFrame:
        prints = chunk["print"].to_numpy(np.int64).view(np.uint64)
        gray = prints.copy()
        for shift in (1, 2, 4, 8, 16, 32):  # the rank at which a Gray code passes this bit pattern
            gray ^= gray >> np.uint64(shift)
        keys = [chunk[c].to_numpy() for c in ("tile", "shared", "mask")]
        order = np.lexsort((gray, *keys))
        fresh = np.zeros(len(order), dtype=bool)
        for key in keys:
            fresh[1:] |= key[order][1:] != key[order][:-1]
        prints = prints[order]
        root = _joined(len(prints), _Tree(prints, np.cumsum(fresh)).pairs(distance))
        member = np.flatnonzero(root != np.arange(len(root)))
        signed = prints.view(np.int64)
        return pd.DataFrame({"a": signed[member], "b": signed[root[member]]})

    return links


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints (column ``print``) within the
    distance of each other, directly or through others.

    A bucket with n linked members gives n - 1 links, not all pairs. A crowded bucket, such as
    thousands of variants of one text make, is cut into tiles: each task compares two of them, so
    none holds the whole bucket.
    """
    count = prints.count()
    masks = band_masks(count, distance)
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    placed = prints.select("print", F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(mask)).alias("shared"))
        for i, mask in enumerate(signed)))).alias("at")).select("print", "at.*")
    crowded = (placed.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > 2 * TILE)
               .select(F.col("mask").alias("_mask"), F.col("shared").alias("_shared"),
                       F.ceil(F.col("size") / TILE).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    tiled = (placed.join(crowded, (F.col("mask") == F.col("_mask")) & (F.col("shared") == F.col("_shared")), "left")
             .withColumns({"tiles": F.coalesce("tiles", F.lit(1))}).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("print", "mask", "shared",
                     (F.least("own", "other") * F.col("tiles") + F.greatest("own", "other")).alias("tile")))
    chunks = max(1, math.ceil(count * len(masks) / CHUNK))
    return (tiled.groupBy(F.pmod(F.xxhash64("mask", "shared", "tile"), F.lit(chunks)))
            .applyInPandas(_chunk_links(distance), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                          distance: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits belong to one group, and so do
    those joined through others. The group is named by its smallest key. Null, empty and blank texts have
    fingerprint zero and link like any other. Null keys never name a group that has another
    key. Repeated rows are returned as often as they occur. Only ``key`` and ``text`` are read.

    Equal fingerprints are searched once, however many documents share them.
    """
    marked = stored(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("print")))
    prints = marked.groupBy("print").agg(F.min("key").alias("first"))
    roots = connected_components(near_links(prints.select("print"), distance))
    rooted = stored(prints.join(roots, F.col("print") == F.col("member"), "left")
                    .select("print", "first", F.coalesce("root", "print").alias("root")))
    # Both sides of the next join are tables, so Spark can split the task that a giant group makes.
    names = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")))
    named = rooted.join(names, "root").select(F.col("print").alias("of"), "component_id")
    return (marked.join(named, F.col("print") == F.col("of"))
            .select(F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The documents that name their near-duplicate group, with all their columns.

    Rows that repeat a key are one document and stay or go together; those without a key stay.
    """
    groups = near_duplicate_groups(docs, key, **settings)
    copies = groups.filter(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(copies, key, "left_anti").select(docs.columns)
