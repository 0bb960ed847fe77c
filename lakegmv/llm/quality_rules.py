"""Quality rules for web texts that weigh a document's own failures with its host's record."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakegmv.llm.tables import stored

SYMBOLS = b"#*$%&|<>"
BROADCAST_HOSTS = 200_000  # about 10 MB; with more hosts, documents are shuffled to their host's rate
LENIENCY = (0.25, 10.0)  # how far a host's record may move the limits for its documents
BLANKS = " \t\n\v\f\r"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def text_measures(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, lines with a word, those among them that repeat an
    earlier line, and words inside three-word windows that occur more than once."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    data = text.encode()
    words = data.split()
    chars = len(text) - sum(map(text.count, BLANKS))
    symbols = sum(data.count(s) for s in SYMBOLS)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, covered = Counter(windows), 0
        for start, window in enumerate(windows):
            if found[window] > 1:
                repeated += start + 3 - max(start, covered)
                covered = start + 3
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_measures(t) for t in texts], columns=MEASURES, dtype="int64")


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of repeated phrases."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def suspect(m: Column, leniency: Column | float = 1.0) -> Column:
    """Symbols in place of prose, or lines that are mostly repeats.

    The limits are one symbol to ten words and one repeated line to one other, times ``leniency``.
    """
    return ((10 * m["n_symbols"] > m["n_words"] * leniency)
            | (m["n_dup_lines"] > (m["n_lines"] - m["n_dup_lines"]) * leniency))


def host_rates(measured: DataFrame) -> DataFrame:
    """From rows of ``host`` and measures ``m``: ``of_host``, ``suspect_rate``, the share of its documents that are
    suspect, shrunk towards the rate usual among hosts, and ``leniency``, by which its limits are multiplied.

    The beta prior is fitted to the hosts' own rates by moments: its mean is the overall
    rate, its weight follows from how far rates differ beyond chance. A host with few documents
    therefore stays near the mean, and one with many is judged by its own record. Where rates differ
    no more than by chance, all hosts are alike.

    Leniency is the square root of the mean rate over the host's: with a quarter of the usual rate, twice as
    many symbols pass, as an odd page there is more likely a table or a code listing than junk. With four times the
    rate, half as many do.
    """
    m = F.col("m")
    hosts = stored(measured.groupBy(F.col("host").alias("of_host"))
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(suspect(m)).alias("failed")))
    rate = F.col("failed") / F.col("n")
    total = hosts.agg(F.sum("n").alias("docs"), F.count(F.lit(1)).alias("hosts"), F.sum("failed").alias("failed"),
                      F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("n") * rate * rate).alias("second"))
    row = total.first()
    if not row["failed"]:
        return hosts.select("of_host", F.lit(0.0).alias("suspect_rate"), F.lit(1.0).alias("leniency"))
    mean = row["failed"] / row["docs"]
    chance = mean * (1 - mean)
    # Variance between hosts: that of their rates, weighted by documents, less what chance explains.
    spread = row["docs"] - row["squares"] / row["docs"]
    between = (row["second"] - row["docs"] * mean**2 - (row["hosts"] - 1) * chance) / spread if spread > 0 else 0.0
    weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    rates = hosts.select("of_host", ((F.col("failed") + mean * weight) / (F.col("n") + weight)).alias("suspect_rate"))
    least, most = map(F.lit, LENIENCY)
    rates = rates.withColumn("leniency", F.greatest(least, F.least(most, F.sqrt(mean / F.col("suspect_rate")))))
    return F.broadcast(rates) if row["hosts"] <= BROADCAST_HOSTS else rates


def kept(m: Column, leniency: Column) -> Column:
    """The verdict on a document, from its measures and its host's leniency.

    A document that fails a base rule goes, and so does one that is suspect at its host's limits.
    """
    return ~base_failed(m) & ~suspect(m, leniency)


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Each document's measures, its host's suspect rate and leniency, and whether it is kept.

    A null text counts as empty and fails. Documents without a host are judged as one host,
    and repeated rows each get a verdict. Only the named columns are read, so others can't clash.
    The measures are stored in the shared folder: they feed both the hosts' rates and
    the result, and a lost executor doesn't repeat them.
    """
    measured = stored(docs.select(F.col(key).alias("key"), F.col(host).alias("host"), _measures(F.col(text)).alias("m")))
    m = F.col("m")
    return (measured.join(host_rates(measured), F.col("host").eqNullSafe(F.col("of_host")))
            .select(F.col("key").alias(key), "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
                    "m.n_repeat_words", base_failed(m).alias("base_failed"),
                    kept(m, F.col("leniency")).alias("kept"), suspect(m).alias("suspect"), "host",
                    "suspect_rate", "leniency"))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    rates = host_rates(docs.select(F.col(host).alias("host"), _measures(F.col(text)).alias("m")))
    row = docs.select(F.struct("*").alias("row"), F.col(host).alias("host"), _measures(F.col(text)).alias("m"))
    return (row.join(rates, F.col("host").eqNullSafe(F.col("of_host")))
            .filter(kept(F.col("m"), F.col("leniency"))).select("row.*"))
