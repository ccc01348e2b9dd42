"""Connected groups of records, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize


def with_least_reachable(links: DataFrame) -> DataFrame:
    """(node, least) for every node of `links` (a, b): the least node that links lead to, itself included.

    Each round gives every node the least node within reach of its present
    one, then takes that node's own least, so that reach doubles.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
    both = materialize(both)
    least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    while True:
        seen = both.join(least.select(F.col("a").alias("b"), "least"), "b").groupBy("a").agg(F.min("least").alias("seen"))
        nearer = least.join(seen, "a").select("a", F.col("least").alias("was"), F.least("least", "seen").alias("via"))
        further = least.select(F.col("a").alias("via"), F.col("least").alias("beyond"))
        following = materialize(nearer.join(further, "via").select("a", "was", F.least("via", "beyond").alias("least")))
        if following.where("was != least").isEmpty():
            return following.select(F.col("a").alias("node"), "least")
        least = following.select("a", "least")
