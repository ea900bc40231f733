"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of edges (a, b) that is not itself the smallest node of its component.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest node it knows.  The number of rounds grows with the logarithm
    of the longest path.
    """
    a, b, least = F.col("a"), F.col("b"), F.col("least")
    edges = edges.where("a <> b").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().transform(materialize)
    before = None
    while before != (before := _state(edges)):
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        known = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(known, "a").where(b > a).select(b.alias("a"), least.alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = larger.join(smallest, "a").select(F.explode(F.array(F.struct(a, least), F.struct(b.alias("a"), least))).alias("e"))
        edges = tied.select("e.a", F.col("e.least").alias("b")).where("a <> b").distinct().transform(materialize)
    return edges.select(a.alias("node"), b.alias("root"))
