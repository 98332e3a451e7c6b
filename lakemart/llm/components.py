"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.frames import saved


def _stars(edges: DataFrame) -> DataFrame:
    """Every edge ``(node, other)`` with the least of the node and all its
    neighbours. The minimum is combined before the shuffle, and the join back
    lets Spark split a node that has very many neighbours."""
    least = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return edges.join(least, "node")


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with the bigint columns ``a, b``.

    Returns ``node, component`` for each node that has a link to another
    node; ``component`` is its component's smallest node. Alternating star
    contractions end after a number of rounds that grows with the logarithm
    of the longest path, and each round's edges are saved. Self-links and
    links with a null are ignored; without a link the result is empty.
    """
    current = saved(edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    before = _signature(current)
    while before[0]:
        both = current.union(current.select(F.col("other").alias("node"),
                                            F.col("node").alias("other")))
        large = (_stars(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        # Edges now run from a larger node to a smaller one.
        small = _stars(large)
        current = saved(
            small.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(small.select("node", F.col("least").alias("other")))
            .where("node <> other").distinct())
        after = _signature(current)
        if after == before:
            break
        before = after
    return (current.groupBy("node").agg(F.min("other").alias("component"))
            .union(current.select("other", "other").distinct()))
