"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm import texts


def _relink(links: DataFrame, near: DataFrame) -> DataFrame:
    """Link every neighbour in ``near`` (node, other) and the node itself to the node's smallest neighbour."""
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest")).select("node", F.least("node", "lowest").alias("lowest"))
    moved = near.join(lowest, "node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
    return moved.union(lowest.select("node", F.col("lowest").alias("other"))).where("node != other").distinct()


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable, for every node with a link to another.

    ``links`` has two columns of ids; null ends, loops and repeated links do not matter. Alternates two steps
    until nothing changes: larger neighbours move to a node's smallest neighbour, then smaller ones do. Each
    leaves at most one link per old link and node, so a hub never spreads into pairs.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    links = texts.stored(links.where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), job)
    state = None
    while True:
        size = links.agg(F.count("*"), F.sum(F.hash("node", "other"))).first()
        if size == state or not size[0]:
            return links.select("node", F.col("other").alias("component")).union(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        state = size
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = _relink(both, both.where("other > node"))
        links = texts.stored(_relink(links, links), job)
