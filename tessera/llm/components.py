"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """``(a, b, low)``: every edge with the smallest id among ``a`` and its neighbours."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(low, "a").select("a", "b", F.least("a", "low").alias("low"))


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is named by its smallest id.

    Each round hangs the neighbours of a node below the smallest of them, first the larger neighbours,
    then the smaller ones, until only stars remain. Rounds grow with the logarithm of the longest path.
    Edges and labels stay in tables; the program itself only sees a checksum of each round.
    """
    current = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Every larger node now points at smaller ones; hang those below the smallest.
        hung = _lowest(large).select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("e")).select("e.a", "e.b").where("a <> b").distinct()
        current = stored(hung, name)
        after = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            break
        before = after
    tops = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
