"""Training texts for filling in the middle: cut a text at two characters and put the middle last.

Texts are stored as UTF-8, where the nth character may start anywhere from byte n to byte 4n. A learned index answers where
each one does: straight lines are fitted to the offsets of all character boundaries, so that a line misses none by more than a
byte can hold, and these misses are kept. A cut is predicted from its line and corrected by what the line misses there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MOST_OFF = 127  # bytes that a line may miss a boundary by, so that a miss fits into one
SLICE = 1 << 20  # bytes of a text whose boundaries are held at once


class BoundaryIndex:
    """Byte offsets of all character boundaries of a UTF-8 text, its end included."""

    def __init__(self, text: bytes):
        self._lines: list[tuple[int, int, int, int]] = []  # first boundary, its offset, rise and run
        self._off: list[np.ndarray] = []
        count = 0
        for at in range(0, len(text), SLICE):
            octets = np.frombuffer(text, dtype=np.int8, count=min(SLICE, len(text) - at), offset=at)
            starts = at + np.flatnonzero(octets >= -64)  # bytes from 128 to 191 continue a character
            self._fit(count, starts)
            count += len(starts)
        self._fit(count, np.array([len(text)]))
        self._first, self._offset, self._rise, self._run = np.array(self._lines, dtype=np.int64).T
        self._missed = np.concatenate(self._off)

    def _fit(self, first: int, offsets: np.ndarray) -> None:
        """Cover boundaries with lines, each through its first and last one, halving stretches that bend too much."""
        if not len(offsets):
            return
        run, rise = max(len(offsets) - 1, 1), offsets[-1] - offsets[0]
        missed = offsets - offsets[0] - np.arange(len(offsets)) * rise // run
        if np.abs(missed).max() <= MOST_OFF:
            self._lines.append((first, offsets[0], rise, run))
            self._off.append(missed.astype(np.int8))
        else:
            half = len(offsets) // 2
            self._fit(first, offsets[:half])
            self._fit(first + half, offsets[half:])

    def offsets(self, boundaries: np.ndarray) -> np.ndarray:
        """Where the characters with these numbers start; the number after the last one stands for the end."""
        line = np.searchsorted(self._first, boundaries, side="right") - 1
        predicted = self._offset[line] + (boundaries - self._first[line]) * self._rise[line] // self._run[line]
        return predicted + self._missed[boundaries]


@F.pandas_udf(StructType([StructField("first", LongType()), StructField("second", LongType())]))
def _cut_offsets(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    cuts = np.zeros((len(texts), 2), dtype=np.int64)
    for row, (text, *boundaries) in enumerate(zip(texts, first, second)):
        if text is not None:
            cuts[row] = BoundaryIndex(text).offsets(np.array(boundaries, dtype=np.int64))
    return pd.DataFrame(cuts, columns=["first", "second"])


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """``key``, ``n`` characters, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text of each document.

    Both cuts fall anywhere with equal chance. Everything is drawn from a hash of seed and key, so a rerun gives the same
    texts. The form is ``psm`` (prefix, suffix, middle, each after its mark), ``spm`` (suffix before prefix) or
    ``plain``, which is the text as it is and has null for both lengths. Null texts count as empty, and these are
    plain. So are texts that contain a mark, which couldn't be told from those put in. Rows without a key
    draw as one, and rows that repeat a key draw alike. Only the named columns are read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(key).alias("key"), body.alias("body"), F.length(body).cast("long").alias("n"), drawn.alias("drawn"))
    h = [F.conv(F.substring("drawn", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.col("body").contains(PREFIX) | F.col("body").contains(SUFFIX) | F.col("body").contains(MIDDLE)
    plain = (F.col("n") == 0) | marked | (h[2] % 100 >= 100 - plain_percent)
    ends = [draw % (F.col("n") + 1) for draw in h[:2]]
    rows = rows.select("key", "body", "n", F.least(*ends).alias("low"), F.greatest(*ends).alias("high"),
                       F.when(plain, "plain").when(h[3] % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    octets = F.col("body").cast("binary")
    rows = rows.withColumn("cut", _cut_offsets(F.when(F.col("form") != "plain", octets), "low", "high"))

    def part(start: Column, end: Column) -> Column:
        return F.substring(octets, (start + 1).cast("int"), (end - start).cast("int")).cast("string")

    first, second = F.col("cut.first"), F.col("cut.second")
    prefix, middle = part(F.lit(0), first), part(first, second)
    suffix = part(second, F.octet_length("body"))
    output = (F.when(F.col("form") == "plain", F.col("body"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    is_cut = F.col("form") != "plain"
    return rows.select(F.col("key").alias(key), "n", "form", F.when(is_cut, F.col("low")).alias("prefix_chars"),
                       F.when(is_cut, F.col("high") - F.col("low")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output of this form from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
