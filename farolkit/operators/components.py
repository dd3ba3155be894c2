"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import checkpointed


def _hang_on_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    ``larger_only``: re-hang only neighbours above the node; otherwise only the node
    itself and its neighbours below it.  The least neighbour is a grouped minimum joined
    back, so a node with very many neighbours is never gathered in one task.
    """
    a, b = F.col("a"), F.col("b")
    if larger_only:
        both = edges.select("a", "b").union(edges.select(b.alias("a"), a.alias("b")))
    else:
        both = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("m", "a").alias("m"))
    joined = both.join(least, "a")
    if larger_only:
        moved = joined.where(b > a).select(b.alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(b.alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """(node, component) for every node that has an edge; a component is named by its least node.

    Alternates two local re-hanging steps until the graph stops changing, when every
    component is a star around its least node.  Each round roughly halves the distance to
    that node, so long chains take few rounds.  Nulls and self-links are ignored.
    """
    found = edges.select(F.col(source).alias("a"), F.col(target).alias("b")).where("a is not null and b is not null and a <> b")
    found = checkpointed(found.distinct())
    mark = None
    while True:
        now = found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(now) == mark:
            break
        mark = tuple(now)
        found = checkpointed(_hang_on_least(_hang_on_least(found, True), False))
    return found.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        found.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
