"""Connected components of links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` (longs). Returns ``node`` and ``component``.

    Links are rewritten in turns until they all point at the smallest node: first
    each node's larger neighbours are tied to its smallest neighbour, then its
    smaller ones are. The number of turns grows with the logarithm of the
    longest path, and no turn has more links than the one before.
    """
    edge = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(links.filter("a <> b").select(edge.alias("e")).select("e.*").distinct(), "links")
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        turned = stored(small.filter("a <> b").distinct(), "links")
        if turned.exceptAll(pairs).isEmpty() and pairs.exceptAll(turned).isEmpty():
            break
        pairs = turned
    roots = turned.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return turned.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
