"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir


def _point_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each node's links (node, other) by links to the least of its
    neighbours and itself."""
    least = links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    joined = links.join(least, "node")
    if larger_only:
        moved = joined.where("other > node").select(F.col("other").alias("node"),
                                                    F.col("least").alias("other"))
    else:
        moved = joined.select(F.col("other").alias("node"), F.col("least").alias("other")) \
            .unionByName(least.select("node", F.col("least").alias("other")))
    return moved.where("node <> other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has an edge; a component is named
    by its least node.

    ``edges`` has two long columns (node, other); nulls and self-links take no
    part. The large-star and small-star steps (Kiveris et al., 2014) alternate
    until every node points to the least of its component; each step is one
    grouped minimum and one join, so a node with very many links is spread.
    """
    shared_dir(edges.sparkSession)
    links = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")) \
        .where("node <> other").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select("node", F.col("other").alias("component")) \
                .unionByName(links.select(F.col("other").alias("node"), F.col("other").alias("component"))) \
                .distinct()
        before = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _point_to_least(both, larger_only=True)
        links = _point_to_least(large, larger_only=False).checkpoint()
