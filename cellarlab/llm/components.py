"""Connected components of links that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlab.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links (a, b)``; a component is named for its least id.

    Each pass ties every id to the least one among its neighbours, first looking up, then down, so
    chains of links shorten by half or more at each pass and no pass makes more links than it got.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = up.groupBy("a").agg(F.min("b").alias("root"))
        tied = up.join(down, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
        tied = staged(tied.where("a <> b").distinct(), "links")
        if tied.exceptAll(edges).isEmpty() and edges.exceptAll(tied).isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        edges = tied
