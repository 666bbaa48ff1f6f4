"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtrace.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every linked node.

    ``links`` has two columns of one type; direction and repeats don't matter, links with a null
    and links of a node to itself are ignored. Every pass moves each node to its smallest
    neighbour and contracts the graph to the nodes left, so the passes grow with the logarithm of
    the longest path. Each pass is written once; nothing is gathered on one machine.
    """
    a, b = links.columns
    links = materialize(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                        .where("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        step = links.union(links.select("b", "a")).groupBy(F.col("a").alias("node")) \
            .agg(F.min("b").alias("to")).select("node", F.least("node", "to").alias("to"))
        step = materialize(step, "component-step")
        if labels is None:
            labels = step.select("node", F.col("to").alias("component"))
        else:
            moved = step.select(F.col("node").alias("component"), "to")
            labels = materialize(
                labels.join(moved, "component", "left")
                .select("node", F.coalesce("to", "component").alias("component")), "components")
        links = materialize(
            links.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return labels
