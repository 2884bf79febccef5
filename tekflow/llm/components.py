"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tekflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Name each node after the smallest node that it can reach.

    ``edges`` has columns ``a`` and ``b``; direction, repeats and loops don't
    matter.  Returns ``node`` and ``component`` for every node that isn't itself the
    smallest of its component.

    Each round hangs the larger neighbours of every node, then the smaller ones,
    on the smallest neighbour.  The rounds grow with the logarithm of the number of
    nodes, each is written to the shared folder, and no neighbour list is gathered
    or sent through the driver.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links, "components"), None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        if not now[0]:
            break
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        again = hung.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = materialize(again.union(least).distinct(), "components")
    return links.toDF("node", "component")
