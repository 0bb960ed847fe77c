"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 and 1 and normalised again. At 1,
sources keep their natural shares; at 0, all weigh the same. The exponent is bisected to a target entropy. No source
repeats more often than allowed: what a small one would weigh beyond that is spread over the rest.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegmv.llm.running import with_running_total
from lakegmv.llm.tables import stored
from lakegmv.session import finished_copy, new_copy

STEPS = 64  # exponents tried in one pass over the sources: six bisections at once
PASSES = 4


class Temperature(NamedTuple):
    """The exponent chosen and the totals that turn a source's share into its weight."""

    exponent: float
    norm: float  # tokens used, as a multiple of all tokens
    largest: float  # largest share
    tokens: int


def passes(share: Column, largest: float, exponent: float, most_repeats: float) -> Column:
    """How often a source is used when the largest passes once."""
    return F.least(F.lit(float(most_repeats)), F.pow(F.lit(largest) / share, F.lit(1 - exponent)))


def find_temperature(sources: DataFrame, most_repeats: float, target_entropy: float | None,
                     evenness: float = 0.9) -> Temperature:
    """Smallest exponent at which the weights' entropy, in nats, is at most ``target_entropy``.

    Without a target, it lies ``evenness`` of the way from the entropy of the natural shares to that of the most even
    mix which ``most_repeats`` allows. Tiny sources add little to either, so they hardly change the others' weights.

    ``sources`` has one row of ``tokens`` for each source. They stay in Spark: every pass sums
    the weights for a row of exponents and narrows the bracket to one step.
    """
    size = sources.agg(F.sum("tokens").alias("tokens"), F.max("tokens").alias("largest")).first()
    if not size["tokens"]:
        return Temperature(1.0, 1.0, 1.0, 0)
    share = F.col("tokens") / F.lit(float(size["tokens"]))
    largest = size["largest"] / size["tokens"]

    def sums(exponents: list[float]) -> list[tuple[float, float]]:
        """Norm and entropy at each exponent."""
        used = [share * passes(share, largest, e, most_repeats) for e in exponents]
        row = sources.agg(*(F.sum(x) for u in used for x in (u, u * F.log(u)))).first()
        return [(row[2 * i], _entropy(row[2 * i], row[2 * i + 1])) for i in range(len(exponents))]

    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        entropies = [entropy for _, entropy in sums(tried)]
        if target_entropy is None:
            target_entropy = entropies[-1] + evenness * (entropies[0] - entropies[-1])
        fits = [entropy <= target_entropy + 1e-9 for entropy in entropies]
        first = fits.index(True) if True in fits else STEPS
        low, high = tried[max(first - 1, 0)], tried[first]
    return Temperature(high, sums([high])[0][0], largest, size["tokens"])


def _entropy(norm: float, weighted_logs: float) -> float:
    """Entropy of weights x / norm from the sums of x and of x log x."""
    return math.log(norm) - weighted_logs / norm


def mix(docs: DataFrame, tokens: Column, key: str = "doc_id", source: str = "source", most_repeats: float = 2.0,
        target_entropy: float | None = None, evenness: float = 0.9, block_tokens: int = 1_000_000,
        seed: int = 42) -> DataFrame:
    """A training order in which each block holds every source in proportion to its weight.

    The budget is what the weights need for the largest source to pass once. Every document therefore
    occurs at least once, and those of smaller sources up to ``most_repeats`` times, as far apart as
    possible. Sources are shuffled by a hash of the key, and documents inside each block again.

    Returns ``key``, ``source``, ``copy`` (from 0), ``tokens``, ``weight`` of the source, ``block`` and
    ``position`` (from 0 in its block). A null source is a source. Documents without tokens count as
    one token, so they are kept. Repeated rows each pass. Only the named columns are read, and tokens are counted once.
    """
    rows = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                              F.greatest(F.coalesce(tokens.cast("long"), F.lit(1)), F.lit(1)).alias("tokens")))
    rows = rows.withColumn("place", F.xxhash64("key", F.lit(seed)))
    sources = stored(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    found = find_temperature(sources, most_repeats, target_entropy, evenness)
    share = F.col("total") / F.lit(float(max(found.tokens, 1)))
    times = passes(share, found.largest, found.exponent, most_repeats)
    weights = (sources.select(F.col("source").alias("of"), F.col("tokens").alias("total"))
               .withColumns({"weight": share * times / found.norm, "passes": times}))
    budget = found.tokens * found.norm
    blocks = max(1, round(budget / block_tokens))
    placed = with_running_total(rows, "source", "place", F.col("tokens"), "before", ties=["key", "tokens"])
    start = F.col("before") / F.col("total")
    copies = (placed.join(weights, F.col("source").eqNullSafe(F.col("of")))
              # The last pass may be partial: it takes the first documents of the source's order.
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.greatest(
                  F.ceil(F.col("passes") - start - 1e-9).cast("int") - 1, F.lit(0)))))
              .withColumn("block", F.least(F.floor((F.col("copy") + start) / F.col("passes") * blocks),
                                           F.lit(blocks - 1)).cast("long")))
    within = Window.partitionBy("block").orderBy(F.xxhash64("key", "copy", F.lit(seed + 1)), "key", "copy", "tokens")
    return copies.select(F.col("key").alias(key), F.col("source").alias("source"), "copy", "tokens", "weight", "block",
                         (F.row_number().over(within) - 1).alias("position"))


def order_name(rows: DataFrame, key: str) -> str:
    """A name for the order of these rows: how many there are, and a sum over hashes of their keys."""
    size = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(key).cast("decimal(38,0)"))).first()
    return f"{size[0]}_{size[1] or 0}"


def repeat_documents(docs: DataFrame, tokens: Column, key: str = "doc_id", order_folder: str | None = None,
                     **settings) -> DataFrame:
    """The documents, with all their columns, each as often as ``mix`` uses it.

    Rows have no order. With ``order_folder``, the training order is written there: ``key``, ``copy``, ``block``
    and ``position``. ``order_of`` finds it again for the rows returned.
    """
    order = stored(mix(docs, tokens, key, **settings).select(key, "copy", "block", "position"))
    if order_folder:
        order.write.parquet(new_copy(f"{order_folder}/{order_name(order, key)}"))
    copies = order.groupBy(F.col(key).alias("_of")).agg(F.max("copy").alias("_last"))
    row = docs.select(F.struct("*").alias("_row"), F.col(key).alias("_key"))
    return (row.join(copies, F.col("_key").eqNullSafe(F.col("_of")))
            .select("_row", F.explode(F.sequence(F.lit(0), "_last"))).select("_row.*"))


def order_of(docs: DataFrame, order_folder: str, key: str = "doc_id") -> DataFrame | None:
    """The training order that ``repeat_documents`` stored with exactly these rows, or None if they weren't mixed."""
    spark = docs.sparkSession
    path = finished_copy(spark, f"{order_folder}/{order_name(docs, key)}")
    return spark.read.parquet(path) if path else None
