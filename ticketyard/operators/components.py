"""Connected components of a large undirected graph, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketyard.sources.intermediate import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is
    the smallest node that can be reached.

    Each round hangs the larger neighbours of every node below its smallest
    neighbour, then the smaller ones, until each component is one star. Only
    minima are aggregated, so a node with very many links does no harm. Rounds
    end when the stars no longer change; loops and repeated edges are
    harmless, and edges with a null end are left out.
    """
    stars = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b and a is not null and b is not null").distinct(),
        "edges",
    )
    before = None
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        kept = large.where("a <> b").distinct()
        least = kept.groupBy("a").agg(F.min("b").alias("m"))
        small = kept.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        stars = stored(small.where("a <> b").distinct(), "stars")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots.select("node", F.col("node").alias("component")))
