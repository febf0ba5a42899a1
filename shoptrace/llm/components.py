"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrace.session import cut_lineage


def settled_links(links: DataFrame) -> DataFrame:
    """``links``, checkpointed and then read in at most one partition per core. Links are
    small rows and later rounds add few; every further partition would cost a task and
    files in each shuffle that follows."""
    return cut_lineage(links).coalesce(links.sparkSession.sparkContext.defaultParallelism)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one centre only."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e"))
    return ends.groupBy("e.node").agg(F.sum("e.up").alias("ups"), F.min("e.up").alias("least")).where(
        "ups > 1 or (ups = 1 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that is not itself the least of
    its component; the component is named by that least node.

    Alternates two steps until every component is a star: every node's larger neighbours are
    linked to its least neighbour, then its smaller ones are. Links turn into stars
    around the least nodes in about log(nodes) rounds. Each step is a grouped minimum
    and a join on the node, so a node with many neighbours is split like any skewed
    join key.
    """
    edges = settled_links(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a != b").distinct())
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        edges = settled_links(small)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
