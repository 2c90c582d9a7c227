"""Connected components of a graph given as a table of links.

Each pass hangs every node's neighbours on the smallest node it can see (first
the larger neighbours, then the smaller ones), which shortens paths by a
constant factor, so the number of passes grows with the logarithm of the
longest chain.  A node with very many links costs partial minima before the
shuffle and a join whose skewed partitions adaptive execution splits; no
component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (``node``, ``component``) per node that has a link to another node.

    ``component`` is the smallest node reachable.  Links with a null end and
    links from a node to itself say nothing and are ignored.
    """
    tree = _downward(links.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
    seen = None
    while (state := _fingerprint(tree)) != seen:
        seen = state
        tree = _hang_smaller(_hang_larger(tree)).checkpoint()
    return tree.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``u`` to its smaller node ``v``."""
    return links.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _hang_larger(tree: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node next to it."""
    both = tree.union(tree.select("v", "u"))
    lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return _downward(both.where("v > u").join(lowest, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v")))


def _hang_smaller(tree: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = tree.groupBy("u").agg(F.min("v").alias("m"))
    return _downward(lowest.select("u", F.col("m").alias("v")).union(
        tree.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))))


def _fingerprint(tree: DataFrame) -> tuple:
    """Equal for equal sets of links; two numbers, whatever the size."""
    return tuple(tree.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
