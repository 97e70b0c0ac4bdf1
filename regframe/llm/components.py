"""Connected components of a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regframe.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that links lead to, for every linked node but
    the least ones themselves.

    ``links`` has two columns of node numbers. Each round turns every node's links to its least
    neighbour, first those of its larger neighbours and then its own, until every component is a
    star around its least node. The number of rounds grows with the logarithm of the longest
    path. Each round's links are stored, so none is computed twice.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if before == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
