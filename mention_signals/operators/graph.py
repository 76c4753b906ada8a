"""Connected components of the ticker co-mention graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_signals.sources.sinks import work_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node reachable from it, as (node, label).

    Each round points every node's larger neighbours, then its smaller ones, at the
    smallest node in its neighbourhood. Components shrink to stars around their smallest
    node in a number of rounds that grows with the logarithm of the longest path, and the
    edge list never grows. Rounds go on until a round changes nothing. Each round is
    checkpointed, which keeps the plan short and survives lost executors; only a count and
    a checksum of the edges reach the driver. Edges with a null end are ignored.
    """
    work_dir(edges.sparkSession)
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    loops = ends.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"),
                                                        F.col("b").alias("label"))
    links = (
        ends.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label"))
        .distinct().checkpoint()
    )
    seen = None
    while (state := _state(links)) != seen:
        seen = state
        links = _point_at_smallest(_point_larger_at_smallest(links)).checkpoint()
    roots = links.select(F.col("label").alias("node"), "label").unionByName(loops).distinct()
    return links.unionByName(roots.join(links.select("node"), "node", "left_anti"))


def _state(links: DataFrame) -> tuple:
    """A count and a checksum that differ when the set of links differs."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "label"))).first())


def _point_larger_at_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
    smallest = both.groupBy("node").agg(F.min("label").alias("least"))
    return (
        both.where(F.col("label") > F.col("node")).join(smallest, "node")
        .select(F.col("label").alias("node"), F.least("node", "least").alias("label"))
        .distinct()
    )


def _point_at_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these neighbours."""
    smallest = links.groupBy("node").agg(F.min("label").alias("least"))
    return (
        links.join(smallest, "node").where(F.col("label") != F.col("least"))
        .select(F.col("label").alias("node"), F.col("least").alias("label"))
        .unionByName(smallest.select("node", F.col("least").alias("label")))
        .distinct()
    )


def comention_components(comentions: DataFrame, min_posts: int = 2) -> DataFrame:
    """Tickers linked by at least `min_posts` shared posts, grouped into components.

    The edge list is checkpointed once and reused for labels and degrees.
    """
    work_dir(comentions.sparkSession)
    edges = (
        comentions.filter(F.col("posts") >= min_posts)
        .select(F.col("ticker_a").alias("src"), F.col("ticker_b").alias("dst"))
        .checkpoint()
    )
    labels = connected_components(edges)
    degree = (
        edges.select(F.col("src").alias("ticker"))
        .unionAll(edges.select(F.col("dst").alias("ticker")))
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        labels.join(sizes, "label")
        .select(F.col("node").alias("ticker"), F.col("label").alias("component"),
                "component_size")
        .join(degree, "ticker")
        .select("ticker", "component", F.col("component_size").cast("long"),
                F.col("degree").cast("long"))
    )
