"""Connected components of a large graph, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize


def _ranked(edges: DataFrame) -> DataFrame:
    """Edges as (high, low), each once, without loops."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of `edges` (a, b: long), the component being its least node.

    Each round points every node's larger neighbours at its least neighbour
    (large star), then its smaller neighbours too (small star). Edges only
    ever shrink towards stars, in about log2(nodes) rounds.
    """
    edges = materialize(_ranked(edges))
    state = None
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        large = _ranked(large)
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").select(F.col("low").alias("a"), F.col("least").alias("b"))
        edges = materialize(_ranked(small.unionAll(lowest)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(edges.select("low", "low").distinct())
