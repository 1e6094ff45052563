"""Connected components of a large graph, without ever gathering it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwatch.llm.common import stored


def _linked_to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: the neighbours of each node are linked to the least of them instead.

    ``both_ways`` takes all neighbours and moves the larger ones; otherwise only the smaller
    neighbours are taken, and the node moves with them.
    """
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    sides = down.unionByName(down.select(F.col("near").alias("node"), F.col("node").alias("near"))) if both_ways else down
    least = sides.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    moved = sides.join(least, "node")
    links = moved.where("near > node" if both_ways else "near != least").select(
        F.col("near").alias("a"), F.col("least").alias("b"))
    if not both_ways:
        links = links.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return links.where("a != b").distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node with an edge; the label is the component's least node.

    ``edges`` has integer columns ``a`` and ``b``. Large-star and small-star steps alternate
    until every edge leads straight to its label, which takes a number of rounds that grows with
    the logarithm of the graph's size.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    state = None
    while True:
        edges = stored(_linked_to_least(_linked_to_least(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("label"))).distinct()
        state = now
