"""Remove lines that many documents share, from a corpus that gains and loses documents.

The exact record is a reference table with one row for each document and long line: counting its rows
says how many documents hold a line, and taking a document's rows out undoes its
arrival. Lines common enough to remove are also held in cuckoo filters, one for each shard
of the key space. They answer "is this line surely not common?" from two bytes a line, so most references
never reach the join with the exact counts. Unlike a Bloom filter, they can forget a line again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegmv.llm.tables import stored

BLANKS = " \t\n\v\f\r"
SHARD_LINES = 250_000  # lines a filter is made for
BROADCAST_BYTES = 64_000_000  # filters are sent to all tasks up to this size in all


def line_key(line: str, least_chars: int) -> bytes | None:
    """What lines must share to count as the same: 128 bits of hash over the line without blanks
    around it, ASCII capitals lowered. None for lines too short to count."""
    line = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= least_chars else None


class CuckooFilter:
    """A set of 128-bit keys that may report a key it lacks, never the other way round.

    Each key leaves 16 bits in one of two buckets of four. A full bucket moves an entry on
    to its other bucket, which follows from the entry alone.
    """

    def __init__(self, table: np.ndarray):
        self._table = table  # uint16, buckets by slots; 0 is free

    @classmethod
    def of(cls, keys: list[bytes]) -> CuckooFilter:
        """A filter with room for the keys and a few more."""
        buckets = 1 << max(4, (len(keys) * 5 // 16).bit_length())
        while True:
            made = cls(np.zeros((buckets, 4), dtype=np.uint16))
            if all(made.add(key) for key in keys):
                return made
            buckets *= 2

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, 4).copy())

    def dump(self) -> bytes:
        return self._table.tobytes()

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each key's mark and its two buckets."""
        parts = np.frombuffer(b"".join(keys), dtype="<u8").reshape(-1, 2)
        marks = (parts[:, 1] >> np.uint64(48)).astype(np.int64)
        marks[marks == 0] = 1
        first = (parts[:, 0] & np.uint64(len(self._table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        return bucket ^ (mark * 0x5BD1E995 & len(self._table) - 1)

    def add(self, key: bytes) -> bool:
        """Store a key; False if the filter is too full, when it must be made anew."""
        mark, bucket, other = (int(x[0]) for x in self._places([key]))
        for turn in range(500):
            for at in (bucket, other):
                free = np.flatnonzero(self._table[at] == 0)
                if len(free):
                    self._table[at, free[0]] = mark
                    return True
            bucket, slot = other, turn % 4
            mark, self._table[bucket, slot] = int(self._table[bucket, slot]), mark
            other = self._other(bucket, mark)
        return False

    def remove(self, key: bytes) -> None:
        """Forget a key that was stored."""
        mark, *buckets = (int(x[0]) for x in self._places([key]))
        for at in buckets:
            held = np.flatnonzero(self._table[at] == mark)
            if len(held):
                self._table[at, held[0]] = 0
                return

    def holds(self, keys: list[bytes]) -> np.ndarray:
        """For each key, whether it may be in the set."""
        if not keys:
            return np.zeros(0, dtype=bool)
        marks, first, other = self._places(keys)
        return ((self._table[first] == marks[:, None]) | (self._table[other] == marks[:, None])).any(axis=1)


def line_references(docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 40) -> DataFrame:
    """One row of ``line`` and ``doc`` for each document and different long line in it."""

    @F.pandas_udf("array<binary>")
    def lines(texts: pd.Series) -> pd.Series:
        return pd.Series([list({k for line in (t or "").split("\n") if (k := line_key(line, least_chars))})
                          for t in texts])

    return docs.select(F.col(key).alias("doc"), F.explode(lines(F.col(text))).alias("line"))


def add_documents(references: DataFrame, docs: DataFrame, **columns) -> DataFrame:
    """The reference table once more documents have arrived."""
    return references.unionByName(line_references(docs, **columns))


def remove_documents(references: DataFrame, gone: DataFrame) -> DataFrame:
    """The reference table without the documents in ``gone`` (column ``doc``), as if they had never been there."""
    return references.join(gone.select("doc"), "doc", "left_anti")


def common_lines(references: DataFrame, least_docs: int) -> DataFrame:
    """``line``, ``docs`` and ``last_doc`` (the largest) of lines that enough documents hold."""
    return (references.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last_doc"))
            .filter(F.col("docs") >= least_docs))


def _shard(line: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(line), F.lit(shards)).cast("int")


def build_filters(common: DataFrame, shards: int) -> DataFrame:
    """``shard`` and ``filter``, a cuckoo filter of the shard's lines."""

    def build(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": [lines["shard"].iloc[0]], "filter": [CuckooFilter.of(list(lines["line"])).dump()]})

    return (common.select("line", _shard(F.col("line"), shards).alias("shard"))
            .groupBy("shard").applyInPandas(build, "shard int, filter binary"))


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, shards: int) -> DataFrame:
    """Filters after the common lines changed: lines that became common go in, the others come out.

    Only the changed lines are touched. A filter without room for them is made anew from ``after``
    by ``build_filters``; this raises an error then.
    """
    changes = (after.join(before, "line", "left_anti").select("line", F.lit(True).alias("new"))
               .unionByName(before.join(after, "line", "left_anti").select("line", F.lit(False).alias("new")))
               .withColumn("shard", _shard(F.col("line"), shards)))

    def update(held: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
        cuckoo = CuckooFilter.load(held["filter"].iloc[0]) if len(held) else CuckooFilter.of([])
        for line, new in zip(changed["line"], changed["new"]):
            if not new:
                cuckoo.remove(line)
        if not all(cuckoo.add(line) for line, new in zip(changed["line"], changed["new"]) if new):
            raise ValueError("a filter is full; build the filters anew")
        shard = held["shard"] if len(held) else changed["shard"]
        return pd.DataFrame({"shard": [shard.iloc[0]], "filter": [cuckoo.dump()]})

    return (filters.groupBy("shard").cogroup(changes.groupBy("shard"))
            .applyInPandas(update, "shard int, filter binary"))


def maybe_common(references: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """References without those whose line is surely not common.

    The filters' total size is checked first. Beyond ``BROADCAST_BYTES`` all references are returned: the
    exact join that follows gives the same result, it only has more to do.
    """
    size = filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0
    if size > BROADCAST_BYTES:
        return references
    held = references.sparkSession.sparkContext.broadcast(
        {row["shard"]: row["filter"] for row in filters.toLocalIterator()})

    @F.pandas_udf("boolean")
    def maybe(lines: pd.Series, shard: pd.Series) -> pd.Series:
        out = np.zeros(len(lines), dtype=bool)
        for number, rows in lines.groupby(shard.to_numpy()).indices.items():
            if number in held.value:
                out[rows] = CuckooFilter.load(held.value[number]).holds(list(lines.iloc[rows]))
        return pd.Series(out)

    return references.filter(maybe("line", _shard(F.col("line"), shards)))


def without_lines(text: str | None, dropped: set[bytes], least_chars: int) -> tuple[int, int, str]:
    """Lines of a text, how many of them go, and the others joined again."""
    lines = (text or "").split("\n")
    kept = [line for line in lines if line_key(line, least_chars) not in dropped] if dropped else lines
    return len(lines), len(lines) - len(kept), "\n".join(kept)


def drop_common_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 40,
                      least_docs: int = 5) -> DataFrame:
    """Each document without the lines that at least ``least_docs`` documents hold.

    The document with the largest key keeps them, so no line is lost to the corpus. Returns ``key``, ``n_lines``
    before, ``n_dropped``, ``kept_text`` and its ``kept_sha256``. Null and empty texts are one empty line. Rows
    that repeat a key count as documents of their own and lose the same lines; rows with a null key count too
    and lose none. Only ``key`` and ``text`` are read.
    """
    references = stored(line_references(docs, key, text, least_chars))
    common = stored(common_lines(references, least_docs))
    shards = common.count() // SHARD_LINES + 1
    likely = maybe_common(references, build_filters(common, shards), shards)
    lost = (likely.join(common, "line").filter(F.col("doc") < F.col("last_doc"))
            .groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("line").alias("_lines")))

    @F.pandas_udf("n_lines long, n_dropped long, kept_text string, kept_sha256 string")
    def clean(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = [without_lines(t, set(d) if d is not None else set(), least_chars) for t, d in zip(texts, dropped)]
        return pd.DataFrame([(*row, hashlib.sha256(row[2].encode()).hexdigest()) for row in rows],
                            columns=["n_lines", "n_dropped", "kept_text", "kept_sha256"])

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return (rows.join(lost, F.col("_key") == F.col("_doc"), "left")
            .select(F.col("_key").alias(key), clean("_text", "_lines").alias("_clean")).select(key, "_clean.*"))
