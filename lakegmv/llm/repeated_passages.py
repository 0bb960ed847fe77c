"""Remove passages that an earlier document already has, whatever their place in the text.

A passage is any run of ``LENGTH`` bytes. Sorting all suffixes of a corpus would move fifty bytes for each byte of
text. Instead, every passage names its anchor, the run of ``GRAM`` bytes in it with the smallest hash.
Equal passages have equal anchors, so neighbouring passages with one anchor travel together as one piece
to where all pieces with that anchor meet. Pieces whose anchor no other document has are never sent.

Where pieces meet, their Burrows-Wheeler transform is walked backwards, breadth first. Each step prepends one character
to all matched strings at once and so finds every pair of neighbouring suffixes whose common prefix has exactly
the step's length. After ``LENGTH`` steps the neighbours not yet told apart share a passage, and nothing longer is
looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegmv.llm.tables import stored

LENGTH = 50
GRAM = 20
CHOICES = LENGTH - GRAM + 1  # runs that a passage may have as its anchor
SLICE = 1 << 20  # bytes of text worked on at once
PLACE = np.uint64((1 << 21) - 1)  # low bits of a hash that give way to its place in the slice
TAIL_BITS, BUCKET_BITS = 32, 10
MOST_FILTER_BITS = 30  # 128 MB
CHUNK_BYTES = 3_000_000  # pieces handed to a task at once
TRANSFORM_BYTES = 500_000  # pieces under one transform


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``GRAM`` bytes."""
    odd = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]
    runs, size = {1: data.astype(np.uint64) + np.uint64(1)}, 1
    while size * 2 <= GRAM:
        half = runs[size]
        runs[size * 2] = half[:-size] * odd[size.bit_length() % 4] + half[size:]
        runs[size * 2] ^= runs[size * 2] >> np.uint64(29)
        size *= 2
    out = runs[size]
    done = size
    for size in sorted(runs, reverse=True):
        if done + size <= GRAM:
            n = len(data) - done - size + 1
            out = out[:n] * odd[3] + runs[size][done:done + n]
            done += size
    out = (out ^ out >> np.uint64(32)) * odd[0]
    return out ^ out >> np.uint64(29)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def pieces(texts: Iterable[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Cut texts into pieces, the longest runs of passages with one anchor.

    Yields, for a slice of joined texts at a time, the joined bytes and for every piece its text's
    number, its start in that text, its start and end in the slice, and its anchor's hash.
    """
    held, size = [], 0

    def cut():
        data = b"".join(part for *_, part in held)
        lengths = np.array([len(part) for *_, part in held])
        if len(data) < LENGTH:
            return
        hashes = _hashes(np.frombuffer(data, dtype=np.uint8))
        places = np.arange(len(hashes), dtype=np.uint64)
        anchor = (_smallest((hashes & ~PLACE) | places, CHOICES) & PLACE).astype(np.int64)
        ends = np.cumsum(lengths)
        owner = np.repeat(np.arange(len(held)), lengths)
        whole = owner[:len(anchor)] == owner[LENGTH - 1:]  # passages inside one text
        fresh = np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:len(anchor)] != owner[:len(anchor) - 1])
                      | (whole[1:] != whole[:-1])]
        first = np.flatnonzero(fresh)
        last = np.r_[first[1:], len(anchor)] - 1
        first, last = first[whole[first]], last[whole[first]]
        part = owner[first]
        text, offset = np.array([h[0] for h in held]), np.array([h[1] for h in held])
        spread = hashes[anchor[first]] * np.uint64(0xD6E8FEB86659FD93)  # the smallest hashes all begin with zeros
        yield data, text[part], first - (ends - lengths)[part] + offset[part], first, last + LENGTH, spread

    for number, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), SLICE // 2):
            part = text[at:at + SLICE // 2 + LENGTH - 1]  # slices of a long text share passages' tails
            held.append((number, at, part))
            size += len(part)
            if size >= SLICE // 2:
                yield from cut()
                held, size = [], 0
    if held:
        yield from cut()


def _bodies(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode() for t in texts]


def shared_anchors(docs: DataFrame) -> tuple[Broadcast, int]:
    """A bitmap of the anchors that two or more texts (column ``text``) have, and how many there are.

    It has sixteen bits for each and takes 128 MB at most. Different anchors may share a bit: then pieces are
    sent that meet no other, which costs time but changes no result. Each task first merges the anchors
    of its own texts, so a passage that very many share is sent once per task.
    """

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(h, number) for _, number, _, _, _, h in pieces(_bodies(batch["text"]))]
            if not found:
                continue
            anchors, numbers = (np.concatenate(parts) for parts in zip(*found))
            anchors >>= np.uint64(64 - TAIL_BITS - BUCKET_BITS)
            order = np.lexsort((numbers, anchors))
            anchors, numbers = anchors[order], numbers[order]
            first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
            again = numbers[np.r_[first[1:], len(anchors)] - 1] != numbers[first]
            anchors = anchors[first]
            edges = np.searchsorted(anchors, np.arange((1 << BUCKET_BITS) + 1, dtype=np.uint64) << np.uint64(TAIL_BITS))
            tails = anchors.astype(np.uint32)
            # An anchor that two texts of this batch have is listed twice.
            yield pd.DataFrame([(b, np.repeat(tails[i:j], 1 + again[i:j]).tobytes())
                                for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i], columns=["bucket", "tails"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        tails = np.sort(np.frombuffer(b"".join(rows["tails"]), dtype=np.uint32))
        twice = np.unique(tails[1:][tails[1:] == tails[:-1]])
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "tails": [twice.tobytes()]})

    parts = stored(docs.select("text").mapInPandas(marks, "bucket int, tails binary").groupBy("bucket")
                   .applyInPandas(merge, "bucket int, tails binary"))
    count = (parts.agg(F.sum(F.octet_length("tails"))).first()[0] or 0) // 4
    bits = min(max((16 * count).bit_length(), BUCKET_BITS + 3), MOST_FILTER_BITS)
    size = 1 << (bits - BUCKET_BITS)

    @F.pandas_udf("binary")
    def bitmap_part(tails: pd.Series) -> pd.Series:
        out = []
        for part in tails:
            held = np.zeros(size, dtype=bool)
            held[np.frombuffer(part, dtype=np.uint32) >> np.uint32(TAIL_BITS + BUCKET_BITS - bits)] = True
            out.append(np.packbits(held).tobytes())
        return pd.Series(out)

    bitmap = bytearray(1 << (bits - 3))
    for row in parts.select("bucket", bitmap_part("tails").alias("part")).toLocalIterator():
        bitmap[row["bucket"] * size // 8:(row["bucket"] + 1) * size // 8] = row["part"]
    return docs.sparkSession.sparkContext.broadcast(bytes(bitmap)), count


def _shared_pieces(texts: pd.Series, bitmap: bytes):
    """As ``pieces``, without those whose anchor no other text has."""
    bits = np.frombuffer(bitmap, dtype=np.uint8)
    unused = np.uint64(64 - (len(bits) * 8 - 1).bit_length())
    for data, number, start, first, last, anchor in pieces(_bodies(texts)):
        bit = anchor >> unused
        held = np.flatnonzero(bits[bit >> np.uint64(3)] >> (np.uint8(7) - (bit & np.uint64(7)).astype(np.uint8)) & 1)
        if len(held):
            yield data, number[held], start[held], first[held], last[held], anchor[held]


def _piece_id(piece: bytes) -> int:
    return xxhash.xxh3_64_intdigest(piece) - (1 << 63)


class Pieces(NamedTuple):
    """Different pieces with the first and last document that has each, sorted by anchor."""

    anchor: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    text: list[bytes]

    @classmethod
    def merged(cls, anchor: np.ndarray, lo: np.ndarray, hi: np.ndarray, text: list[bytes]) -> Pieces:
        number: dict[bytes, int] = {}
        which = np.fromiter((number.setdefault(t, len(number)) for t in text), dtype=np.int64, count=len(text))
        least, most = np.full(len(number), np.iinfo(np.int64).max), np.full(len(number), np.iinfo(np.int64).min)
        np.minimum.at(least, which, lo)
        np.maximum.at(most, which, hi)
        own = np.empty(len(number), dtype=np.uint64)
        own[which] = anchor
        order, different = np.argsort(own, kind="stable"), list(number)
        return cls(own[order], least[order], most[order], [different[i] for i in order])

    def packed(self, start: int, end: int) -> bytes:
        """A range of the pieces as compressed bytes, which take half as much as rows when shuffled."""
        sizes = np.fromiter(map(len, self.text[start:end]), dtype=np.uint8, count=end - start)
        columns = (self.anchor[start:end], self.lo[start:end], self.hi[start:end], sizes)
        return zstandard.compress(b"".join([*(c.tobytes() for c in columns), *self.text[start:end]]), 1)

    @classmethod
    def unpacked(cls, parts: Iterable[tuple[int, bytes]]) -> Pieces:
        """Pieces of several ranges, given with the number in each."""
        columns, text = [], []
        for n, packed in parts:
            data = zstandard.decompress(packed)
            columns.append((np.frombuffer(data, np.uint64, n), np.frombuffer(data, np.int64, n, 8 * n),
                            np.frombuffer(data, np.int64, n, 16 * n)))
            ends = np.cumsum(np.frombuffer(data, np.uint8, n, 24 * n), dtype=np.int64) + 25 * n
            text += [data[i:j] for i, j in zip([25 * n, *ends.tolist()], ends.tolist())]
        return cls.merged(*map(np.concatenate, zip(*columns)), text)


def _sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of small numbers up to a depth of ``LENGTH``, and each suffix's place in it."""
    n, depth = len(codes), 7
    padded = np.r_[codes, np.zeros(LENGTH + 8, dtype=np.int64)]
    key = np.zeros(n, dtype=np.int64)
    for at in range(depth):
        key = key << 9 | padded[at:at + n]
    while True:
        order = np.argsort(key, kind="stable")
        if depth >= LENGTH:
            place = np.empty(n, dtype=np.int64)
            place[order] = np.arange(n)
            return order, place
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.r_[1, key[order][1:] != key[order][:-1]])
        key = rank * (n + 2) + np.r_[rank[depth:], np.zeros(min(depth, n), dtype=np.int64)][:n]
        depth *= 2


def common_passages(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and a number for each that it shares with those that start with the same passage.

    ``back[i]`` is where the suffix after the i-th one's first character stands, so following it is one
    step of backward search read the other way. Neighbours whose first characters differ have a common
    prefix of length 0. In step k, those are told apart whose suffixes after the first character were told apart
    in step k - 1: their common prefix has length k. Only neighbours still together are looked at.
    """
    order, place = _sorted_suffixes(codes)
    n = len(order)
    back = np.r_[place, 0][order + 1]
    apart = np.r_[True, codes[order][1:] != codes[order][:-1]]
    together = np.flatnonzero(~apart)
    for _ in range(1, LENGTH):
        interval = np.cumsum(apart)
        new = interval[back[together]] != interval[back[together - 1]]
        if n and not new.any():
            break
        apart[together[new]] = True
        together = together[~new]
    return order, np.cumsum(apart) - 1


def inner_repeats(pieces_: Pieces) -> list[list[dict]]:
    """For each piece, the parts that other pieces have whose first document is earlier."""
    inner: list[list] = [[] for _ in pieces_.text]
    anchors = pieces_.anchor
    beside = anchors[1:] == anchors[:-1]
    company = np.flatnonzero(np.r_[beside, False] | np.r_[False, beside])  # no other piece has the others' passages
    sizes = np.fromiter((len(pieces_.text[i]) + 1 for i in company), dtype=np.int64, count=len(company))
    at = 0
    while at < len(company):  # transforms of bounded size that keep the pieces of one anchor together
        to = at + int(np.searchsorted(np.cumsum(sizes[at:]), TRANSFORM_BYTES)) + 1
        while to < len(company) and anchors[company[to]] == anchors[company[to - 1]]:
            to += 1
        held, lengths = company[at:to], sizes[at:to]
        codes = np.frombuffer(b"".join(pieces_.text[i] + b"\0" for i in held), dtype=np.uint8).astype(np.int64) + 1
        starts = np.cumsum(lengths) - lengths
        codes[starts + lengths - 1] = 0  # ends a piece
        owner = np.repeat(np.arange(len(held)), lengths)
        whole = np.arange(len(codes)) - starts[owner] <= lengths[owner] - 1 - LENGTH
        order, passage = common_passages(codes)
        keep = whole[order]
        order, passage = order[keep], passage[keep]
        doc = pieces_.lo[held][owner[order]]
        edges = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        least = np.repeat(np.minimum.reduceat(doc, edges), np.diff(np.r_[edges, len(doc)]))
        for position in np.sort(order[least < doc]).tolist():
            piece = owner[position]
            start, parts = int(position - starts[piece]), inner[held[piece]]
            if parts and start <= parts[-1]["to"]:
                parts[-1]["to"] = start + LENGTH
            else:
                parts.append({"from": start, "to": start + LENGTH})
        at = to
    return inner


def without_spans(data: bytes, spans: Iterable[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Bytes removed, the unbroken runs they form, and the other bytes."""
    kept, end, removed, runs = [], 0, 0, 0
    for start, to in sorted(spans):
        if start > end or not runs:
            kept.append(data[end:start])
            runs += 1
        removed += max(to - max(start, end), 0)
        end = max(end, to)
    kept.append(data[end:])
    return removed, runs, b"".join(kept)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes of every 50-byte passage that a document with a smaller key also has.

    Passages are judged on the texts as given, and overlapping ones count. Returns ``key``, ``n_bytes`` (UTF-8),
    ``n_removed``, ``n_spans`` (unbroken removed runs), ``kept`` (the other bytes joined, which may cut a
    character) and its ``kept_sha256``. Null and empty texts have no bytes. A passage repeated only inside one document
    stays. ``key`` must be a whole number; rows without one lose nothing, and rows that repeat one must repeat its
    text too. Only ``key`` and ``text`` are read. Pieces are told apart by 64 bits of hash.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    bitmap, shared = shared_anchors(rows)

    chunks = shared * 2 * LENGTH // CHUNK_BYTES + 1

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs_of, found = batch["doc"].to_numpy(np.int64), []
            for data, number, _, first, last, anchor in _shared_pieces(batch["text"], bitmap.value):
                found.append((anchor, docs_of[number], docs_of[number], [data[i:j] for i, j in zip(first.tolist(), last.tolist())]))
            if found:
                anchor, lo, hi, text = zip(*found)
                merged = Pieces.merged(*map(np.concatenate, (anchor, lo, hi)), [t for part in text for t in part])
                # Chunks are ranges of anchors.
                edges = np.searchsorted(merged.anchor, np.array([(i << 64) // chunks for i in range(chunks)], dtype=np.uint64))
                yield pd.DataFrame([(c, j - i, merged.packed(i, j)) for c, (i, j) in
                                    enumerate(zip(edges, [*edges[1:], len(merged.text)])) if j > i],
                                   columns=["chunk", "n", "pieces"])

    def repeats(chunk: pd.DataFrame) -> pd.DataFrame:
        held = Pieces.unpacked(zip(chunk["n"], chunk["pieces"]))
        out = pd.DataFrame({"id": list(map(_piece_id, held.text)), "lo": held.lo, "hi": held.hi, "inner": inner_repeats(held)})
        return out[(out["lo"] < out["hi"]) | (out["inner"].map(len) > 0)]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs_of = batch["doc"].to_numpy(np.int64)
            for data, number, start, first, last, _ in _shared_pieces(batch["text"], bitmap.value):
                ids = [_piece_id(data[i:j]) for i, j in zip(first.tolist(), last.tolist())]
                yield pd.DataFrame({"doc": docs_of[number], "id": ids, "start": start, "at_to": start + last - first})

    known = rows.filter(F.col("doc").isNotNull())
    repeated = (known.mapInPandas(collect, "chunk int, n int, pieces binary").groupBy("chunk")
                .applyInPandas(repeats, "id long, lo long, hi long, inner array<struct<from: int, to: int>>"))
    places = known.mapInPandas(place, "doc long, id long, start int, at_to int")
    whole = F.array(F.struct(F.lit(0).alias("from"), (F.col("at_to") - F.col("start")).alias("to")))
    spans = (places.join(repeated, "id")
             .select("doc", "start", F.explode(F.when(F.col("doc") > F.col("lo"), whole).otherwise(F.col("inner"))).alias("part"))
             .groupBy(F.col("doc").alias("of"))
             .agg(F.collect_list(F.struct((F.col("start") + F.col("part.from")).alias("from"),
                                          (F.col("start") + F.col("part.to")).alias("to"))).alias("spans")))

    # Spans arrive as arrays of numbers; as structs, each would be a dictionary in the worker's memory.
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    def clean(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for data, start, end in zip(map(zstandard.decompress, texts), starts, ends):
            gone, runs, kept = without_spans(data, zip(start.tolist(), end.tolist()) if start is not None else [])
            out.append((len(data), gone, runs, kept, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    @F.pandas_udf("binary")
    def compressed(texts: pd.Series) -> pd.Series:
        return pd.Series([zstandard.compress(t, 1) for t in _bodies(texts)])

    return (rows.select("doc", compressed("text").alias("text")).join(spans, F.col("doc") == F.col("of"), "left")
            .select(F.col("doc").alias(key), clean("text", "spans.from", "spans.to").alias("clean")).select(key, "clean.*"))
