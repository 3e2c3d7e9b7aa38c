"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as ``node, component``.

    ``edges`` has ``a`` and ``b``. Alternating star contractions: every node links
    its larger neighbours, then its smaller ones, to the smallest. The number
    of edges never grows, and rounds are logarithmic in the number of nodes. Each
    round is checkpointed. Nodes without edges are not in the result.
    """
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
             .distinct().checkpoint())
    seen = None
    while (state := _fingerprint(links)) != seen:
        seen = state
        both = links.union(links.select("to", "node"))
        links = _star(both, F.col("to") > F.col("node"))
        links = _star(links, F.lit(True)).checkpoint()
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).union(roots)


def _star(links: DataFrame, moved) -> DataFrame:
    """Link each node and its ``moved`` neighbours to the smallest of them all."""
    least = links.groupBy("node").agg(F.min("to").alias("least")).select(
        F.col("node").alias("hub"), F.least("node", "least").alias("least"))
    far = (links.where(moved).join(least, F.col("node") == F.col("hub"))
           .select(F.col("to").alias("node"), F.col("least").alias("to")))
    return far.union(least.select("hub", "least")).where("node <> to").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first())
