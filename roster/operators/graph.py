"""Connected components of a graph given as links, by hanging nodes on smaller neighbours.

Each round hangs every node on its smallest neighbour, if that is smaller than
the node, and then on the top of the tree that this makes. Links between two
trees go on as links between their tops. Every top that is left with a link has
taken in a neighbour, so each round at least halves the nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster.session import stored


def _raised(nodes: DataFrame, tree: DataFrame) -> DataFrame:
    """``nodes`` with each ``b`` replaced by the node that it hangs on in ``tree``, if there is one (``moved``)."""
    above = tree.select(F.col("a").alias("b"), F.col("b").alias("above"))
    return nodes.join(above, "b", "left").select("a", F.coalesce("above", "b").alias("b"), F.col("above").isNotNull().alias("moved"))


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` of every node that has a link to another one.

    ``component`` is the smallest node that can be reached. ``a`` and ``b`` are
    columns of one orderable type; repeated, reversed and NULL links and links
    of a node to itself do no harm. Links and trees are written before they are
    joined, so that adaptive execution can split a node with very many links.
    """
    ends = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = stored(ends, "links")
    found = links.filter(F.lit(False))
    while not links.isEmpty():
        tree, moved = stored(links.groupBy("a").agg(F.min("b").alias("b")), "tree"), True
        while moved:
            raised = stored(_raised(tree, tree), "tree")
            tree, moved = raised.drop("moved"), not raised.filter("moved").isEmpty()
        found = stored(_raised(found, tree).drop("moved").union(tree), "tops")
        # every ``a`` hangs on another node now
        ends = _raised(links, tree).drop("moved").join(tree.withColumnRenamed("b", "top"), "a").filter("top != b")
        links = stored(ends.select(F.greatest("top", "b").alias("a"), F.least("top", "b").alias("b")), "links")
    roots = found.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return found.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
