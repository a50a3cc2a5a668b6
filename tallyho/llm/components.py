"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.common import discard, stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges (a, b)``; ``root`` is the smallest node reachable.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself. The number of edges never grows and
    the number of rounds follows the logarithm of the component size. Hubs are reduced by a
    map-side minimum and joined back, so no task gathers their neighbours.
    """
    edges = _oriented(edges)
    before, used = None, []
    while True:
        edges = stored(edges, "links")
        discard(*used)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        least = stored(least, "least")  # Spark splits a hub's rows in a join only between plain inputs
        used = [edges, least]
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = _oriented(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = _oriented(larger.join(least, "a").select("b", "m").unionByName(least.select(F.col("a").alias("b"), "m")).toDF("a", "b"))


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
