"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegmv.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``member`` and ``root`` for every value that occurs in the links' columns ``a`` and ``b``.

    Each round points every member at its smallest neighbour, follows that pointer once
    more, and redraws the links between the members pointed at. A component shrinks to one
    member in a few rounds, and a link table without links ends the loop. Every round is
    written out, so a lost executor costs no more than the round under way. Minima combine
    before the shuffle, so a member with very many links is no burden.
    """
    links = stored(links.filter("a <> b").distinct())
    roots = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hop = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b"))
        far = hop.select(F.col("a").alias("via"), F.col("b").alias("to"))
        hop = stored(hop.join(far, F.col("b") == F.col("via")).select(F.col("a").alias("from"), "to"))
        if roots is None:
            roots = hop.select(F.col("from").alias("member"), F.col("to").alias("root"))
        else:
            roots = stored(roots.join(hop, F.col("root") == F.col("from"), "left")
                           .select("member", F.coalesce("to", "root").alias("root")))
        links = stored(links.join(hop, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
                       .join(hop, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
                       .filter("a <> b").distinct())
        if links.isEmpty():
            return roots
