"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it can reach.

    ``links`` has two integer columns. Returns ``node`` and ``component`` for every
    node that is not itself the smallest of its component. Stars are rewired towards
    smaller nodes until nothing changes, which takes a number of rounds that grows
    with the logarithm of the longest path. Links to itself or to null count for
    nothing; an empty table gives an empty result.
    """
    a, b = links.columns
    pairs = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "links",
    )
    before = None
    while (now := _digest(pairs)) != before:
        before = now
        pairs = stored(_towards_smallest(_from_larger(pairs)), "links")
    return pairs


def _digest(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _from_larger(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or to the node."""
    both = pairs.union(pairs.select("component", "node"))
    smallest = both.groupBy("node").agg(F.min("component").alias("least"))
    return (
        both.where("component > node")
        .join(smallest, "node")
        .select(F.col("component").alias("node"), F.least("least", "node").alias("component"))
        .distinct()
    )


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = pairs.groupBy("node").agg(F.min("component").alias("least"))
    others = pairs.join(smallest, "node").where("component != least")
    return smallest.select("node", F.col("least").alias("component")).union(
        others.select(F.col("component").alias("node"), F.col("least").alias("component"))
    ).distinct()
