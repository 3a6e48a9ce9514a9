"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.session import materialize


def _rewired(links: DataFrame, towards_larger: bool) -> DataFrame:
    """One star step: neighbours of every node are linked to the smallest of them.

    The large step moves a node's larger neighbours, the small step its smaller
    ones and the node itself. The minimum is an aggregate with partial sums, so
    a node with very many links is not gathered in one task.
    """
    if towards_larger:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = ends.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    pairs = ends.join(lowest, "a")
    if towards_larger:
        out = pairs.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = pairs.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it reaches.

    links has two long columns a and b; returns node and component. Nodes
    without links are absent. Large-star and small-star steps alternate until
    nothing changes, which takes a number of steps logarithmic in the graph's
    size; each pair of steps is checkpointed.
    """
    links = materialize(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = state
        links = materialize(_rewired(_rewired(links, True), False))
