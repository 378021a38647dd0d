"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from franchise.llm.storage import stored


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest node among them and it:
    its larger neighbours (large star) or its smaller ones (small star).  The
    smallest ones are stored, so that the join can split a node with many links."""
    if small:
        near = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        low = stored(near.groupBy("node").agg(F.min("other").alias("low")))
        moved = near.join(low, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        return moved.union(low.select("node", "low")).where("a != b").distinct()
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    low = stored(near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low")))
    return near.join(low, "node").where("other > node").select(
        F.col("other").alias("a"), F.col("low").alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two columns of one orderable type, in either direction;
    repeated links and links of a node to itself change nothing.  Returns
    ``node, component`` for the nodes that hang on a smaller one; any other
    node is its own component.  Alternating large and small stars halve the
    depth of each component in every pass, and each pass is stored in the
    shared folder.
    """
    first, second = links.columns
    links = stored(links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a != b").distinct())
    mark = None
    while True:
        links = stored(_star(_star(links, small=False), small=True))
        now = links.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
