"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskmill.session import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge; a component is named by its smallest node.

    Each round gives every node its smallest neighbour as parent, follows the
    parents to their roots by pointer jumping, and contracts the graph to the
    roots. A round at least halves the nodes of every unfinished component, and a
    chain of any length takes a logarithmic number of jumps. Every step is
    checkpointed, so nothing is computed twice; nodes never reach the driver.
    """
    checkpoint_root(edges.sparkSession)
    left = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct().checkpoint()
    nodes = None
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        parents = both.groupBy("a").agg(F.min("b").alias("p")).select("a", F.least("a", "p").alias("p")).checkpoint()
        while True:
            up = parents.select(F.col("a").alias("p"), F.col("p").alias("q"))
            jumped = parents.join(up, "p").select("a", F.col("q").alias("p"), (F.col("q") != F.col("p")).alias("moved")).checkpoint()
            parents = jumped.select("a", "p")
            if jumped.where("moved").isEmpty():
                break
        roots = parents.select(F.col("a").alias("component"), F.col("p").alias("root"))
        if nodes is None:
            nodes = parents.select(F.col("a").alias("node"), F.col("p").alias("component"))
        else:
            nodes = nodes.join(roots, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
        nodes = nodes.checkpoint()
        at = lambda end: parents.select(F.col("a").alias(end), F.col("p").alias(f"{end}_root"))
        left = left.join(at("a"), "a").join(at("b"), "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where(
            "a <> b").distinct().checkpoint()
    return nodes if nodes is not None else left.select(F.col("a").alias("node"), F.col("b").alias("component"))
