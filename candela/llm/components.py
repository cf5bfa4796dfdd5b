"""Connected components of a link table, and union-find inside a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import written


class UnionFind(dict):
    """Groups of joined keys; a key not yet joined is a group of its own."""

    def __missing__(self, key):
        return key

    def find(self, key):
        root = key
        while (above := self[root]) != root:
            root = above
        while (above := self[key]) != root:
            self[key], key = root, above
        return root

    def join(self, left, right) -> bool:
        """Join two groups; False if they were one already."""
        left, right = self.find(left), self.find(right)
        if left == right:
            return False
        self[max(left, right)] = min(left, right)
        return True


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a and b, bigint).

    Each round, every node points to the neighbour (or itself) that comes first
    in a random order, and the graph shrinks to the nodes pointed to. This
    removes a constant share of the nodes each time, also on long chains. The
    component is one of its nodes; which one is not defined.
    """
    links = written(links.where("a != b").distinct(), "links")
    labels, turn = None, 0
    while labels is None or not links.isEmpty():
        turn += 1
        order = lambda name: F.struct(F.xxhash64(F.lit(turn), name).alias("place"),
                                      F.col(name).alias("node"))
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        points = written(both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("b"))
                         .select("node", F.least(order("node"), "b")["node"].alias("label")),
                         "points")
        if labels is None:
            labels = points
        else:
            step = points.select(F.col("node").alias("label"), F.col("label").alias("next"))
            labels = written(labels.join(step, "label", "left").select(
                "node", F.coalesce("next", "label").alias("label")), "labels")
        left = points.select(F.col("node").alias("a"), F.col("label").alias("to_a"))
        right = points.select(F.col("node").alias("b"), F.col("label").alias("to_b"))
        links = written(links.join(left, "a").join(right, "b").where("to_a != to_b")
                        .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(),
                        "links")
    return labels.withColumnRenamed("label", "component")
