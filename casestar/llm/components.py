"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.session import materialize


def _to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its smallest one.

    The minimum is aggregated before the join back, so a node with very many
    neighbours is summed map-side and its join can be split.
    """
    if upward:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
        linked = both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        least = edges.groupBy("src").agg(F.min("dst").alias("least"))
        linked = edges.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        linked = linked.unionByName(least.select("src", F.col("least").alias("dst")))
    return linked.where("src > dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``src``, ``dst``) can reach.

    Returns ``node`` and ``component`` for every node that has an edge to
    another one; loops and edges with a null end are ignored.  Alternates
    linking larger and smaller neighbours to the local minimum until all edges
    point at the smallest node of their component.
    """
    ends = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current = materialize(ends.where("src > dst").distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("src"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        current = materialize(_to_smallest(_to_smallest(current, True), False), "links")
    roots = current.select(F.col("dst").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
