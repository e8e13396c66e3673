"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has the columns a and b; direction, repeats and loops don't
    matter. Returns node and component_id for every node that has a link to
    another one.

    Alternates the large-star and small-star steps of Kiveris et al. (2014).
    Each step joins the links with one minimum per node, so a node with many
    links is aggregated before the shuffle and its rows can be split in the
    join. Every round is written to the shared checkpoint folder.
    """
    edges = cut_lineage(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("node > a").select(F.col("node").alias("a"), "b")
        down = large.where("a <> b").distinct()
        edges = cut_lineage(_small_star(down))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        before = now


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For each link of a to node: the smallest of a and its neighbours as b."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.withColumnRenamed("b", "node").join(least, "a").select(
        "a", "node", F.least("a", "low").alias("b"))


def _small_star(down: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    own = down.groupBy("a").agg(F.min("b").alias("b"))
    moved = _to_smallest(down).where("node <> b").select(F.col("node").alias("a"), "b")
    return own.unionByName(moved).distinct()
