"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawlspark.llm.tables import saved


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least node among them and itself.

    ``edges`` runs from larger to smaller nodes.  With ``larger_only`` a node's
    larger neighbours are moved, else its smaller ones and the node itself.
    """
    if larger_only:
        ends = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    else:
        ends = edges
    least = ends.groupBy("src").agg(F.min("dst").alias("low")).select(
        F.col("src").alias("at"), F.least("low", "src").alias("low"))
    joined = ends.join(least, F.col("src") == F.col("at"))
    if larger_only:
        moved = joined.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = joined.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(
            least.select(F.col("at").alias("src"), F.col("low").alias("dst")))
    return moved.where("src > dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node that isn't the smallest of its component.

    ``edges`` has columns ``src`` and ``dst`` in either order; ``component`` is
    the smallest node that can be reached.  Each round links all neighbours of
    a node to the smallest of them, first the larger neighbours and then the
    smaller ones, until every component is a star.  Rounds grow with the
    logarithm of the longest path; only a row count and a checksum reach the
    driver.
    """
    edges = saved(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                  .where("src > dst").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        before = state
        edges = saved(_to_least(_to_least(edges, True), False))
