"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.storage import materialize


def _point_down(links: DataFrame, wide: bool) -> DataFrame:
    """Point every node's neighbours to the smallest node around it.

    ``wide`` looks at all neighbours and moves the larger ones; otherwise only
    smaller neighbours are looked at and moved, together with the node itself.
    """
    if wide:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
    joined = links.join(least, "a")
    if wide:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("_m").alias("b")).union(least.select("a", F.col("_m").alias("b")))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node that has a link.

    Alternates between the two moves of Kiveris et al. until the links form
    stars.  Links with a null end and links from a node to itself say nothing.
    Node types are any that can be ordered.  Each step is written to the shared
    checkpoint folder.
    """
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    both = links[a].isNotNull() & links[b].isNotNull()
    current = materialize(pairs.where(both & (F.col("a") != F.col("b"))).distinct(), "links")
    before = None
    while True:
        after = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before or after[0] == 0:
            break
        before = after
        current = materialize(_point_down(_point_down(current, wide=True), wide=False), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
