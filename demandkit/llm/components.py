"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.lineage import materialise


def _toward_smallest(edges: DataFrame, around: DataFrame, moved: DataFrame) -> DataFrame:
    """Link each ``moved`` neighbour of a node to the smallest id ``around`` that node."""
    smallest = around.groupBy("node").agg(F.min("near").alias("root"))
    smallest = smallest.select(F.col("node").alias("centre"), F.least("node", "root").alias("root"))
    return moved.join(smallest, F.col("node") == F.col("centre")).select(F.col("near").alias("high"), "root")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns id and component.

    ``links`` has two columns of ids; order, direction, repeats and links of
    an id to itself don't matter.  Ids without a link to another are left out.

    Each round links the larger neighbours of every node to its smallest
    neighbour, then the smaller ones.  Components shrink to stars around
    their smallest id in a number of rounds that grows with the logarithm of
    their size.  A node with many neighbours is never gathered: its smallest
    neighbour is a pre-aggregated minimum.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high > low")
    edges = materialise(edges.distinct())
    before = None
    while True:
        down = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
        up = edges.select(F.col("low").alias("node"), F.col("high").alias("near"))
        large = _toward_smallest(edges, down.union(up), up).filter("high > root").distinct()
        large = materialise(large)
        down = large.select(F.col("high").alias("node"), F.col("root").alias("near"))
        small = _toward_smallest(large, down, down.union(down.select("node", F.col("node").alias("near"))))
        edges = materialise(small.filter("high > root").select("high", F.col("root").alias("low")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return stars.union(edges.select("low", "low").distinct())
