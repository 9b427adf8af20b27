"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its smallest node.

    Every node is merged into its smallest neighbour, links are redrawn between
    what remains, and so on until none are left.  Each turn at least halves the
    nodes of a component, and a star takes one turn.
    """
    levels = []
    links = written(links.select("a", "b").filter("a <> b"), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        into = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                       .select("node", F.least("node", "b").alias("root")), "merged-nodes")
        levels.append(into)
        left = into.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        right = into.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        links = written(links.join(left, "a").join(right, "b").filter("root_a <> root_b")
                        .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                        .distinct(), "links")
    if not levels:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = levels.pop().withColumnRenamed("root", "component")
    while levels:
        above = found.select(F.col("node").alias("root"), "component")
        found = levels.pop().join(above, "root", "left").select("node", F.coalesce("component", "root").alias("component"))
    return found
