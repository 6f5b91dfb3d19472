"""Connected components of a link table, by alternating star operations on the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.common import written


def _to_minimum(links: DataFrame, keep_own: bool) -> DataFrame:
    """Hook the far end of each link (u, v) to the smallest node next to u."""
    least = links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    hooked = links.join(least, "u")
    if keep_own:
        return hooked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return hooked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``).

    A component is named by its smallest node. Links between a node and itself, and repeated
    links, change nothing. Each pass is written to the shared folder; passes grow with the
    logarithm of the longest chain. Nodes without links do not appear.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_minimum(both, keep_own=False).distinct()
        small = _to_minimum(large.where("u > v"), keep_own=True).where("u > v").distinct()
        edges = written(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
