"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014): each round is a few aggregations and joins, the number
of rounds grows with the logarithm of the component size rather than with its diameter, and
each round's edges are written to the shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.session import scratch_path


def _normalise(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _stage(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "cc")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every larger node has one edge, to a node that has no edge to a smaller one."""
    centres = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    bad = centres.where("n > 1").select("a").unionByName(
        edges.select("a").join(edges.select(F.col("b").alias("a")), "a", "left_semi")
    )
    return bad.isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge; component is the least node id.

    Rounds go on until every component is a star around its least node, however many that
    takes; the method is proven to get there. Edges with a null end are ignored.
    """
    edges = _stage(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")))  # read twice
    current = _stage(_normalise(edges, "src", "dst"))
    while not _is_star_forest(current):
        both = current.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            current.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        smallest = both.groupBy("u").agg(F.min("v").alias("m"))
        # Large star: link every larger neighbour of u to the least node of u's neighbourhood.
        large = (
            both.join(smallest, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("x"), F.least("u", "m").alias("y"))
        )
        large = _normalise(large, "x", "y")
        # Small star: link u and its smaller neighbours to the least of them.
        least_below = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(least_below, "a")
            .select(F.col("b").alias("x"), F.col("m").alias("y"))
            .unionByName(least_below.select(F.col("a").alias("x"), F.col("m").alias("y")))
        )
        current = _stage(_normalise(small, "x", "y"))
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    linked = current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
    loops = edges.where("src = dst").select(F.col("src").alias("node"), F.col("src").alias("component"))
    return linked.unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
