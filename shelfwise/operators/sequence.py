"""The next row in a per-key ordering, without one window over the whole key.

A window partitioned only by key puts every row of a hot key (a walk-in
customer, a best-selling product) into one task. Here the window runs per
(key, bucket) — a bucket is a day — and the last row of each bucket takes
its successor from a small per-(key, bucket) table of first rows, whose own
window per key holds one row per bucket. The result equals
`lead(...) over (partition by key order by ...)`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    name: str = "next",
) -> DataFrame:
    """Add struct column `name` with the `order` values of the following row.

    `bucket` must be non-decreasing in `order` within a key (a day of the
    ordering timestamp, for instance). The last row of a key gets NULL. Rows
    without a bucket follow each other only: a key whose rows all have none
    stays whole and needs no bridge.
    """
    keys, order = list(keys), list(order)
    rows = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = rows.withColumn("_next_in", F.lead(F.struct(*order)).over(inner))
    firsts = rows.where(F.col("_bucket").isNotNull()).groupBy(*keys, "_bucket").agg(F.min(F.struct(*order)).alias("_first"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    bridges = firsts.select(*keys, "_bucket", F.lead("_first").over(across).alias("_next_bucket"))
    return (
        rows.join(bridges, [*keys, "_bucket"], "left")
        .withColumn(name, F.coalesce("_next_in", "_next_bucket"))
        .drop("_next_in", "_next_bucket", "_bucket")
    )


def with_sum_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, weight: Column, name: str
) -> DataFrame:
    """Add `name` = sum of `weight` over the earlier rows of the key, split by bucket in the same way."""
    keys = list(keys)
    rows = df.withColumn("_bucket", bucket).withColumn("_weight", weight)
    earlier = (Window.unboundedPreceding, -1)
    inside = F.sum("_weight").over(Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(*earlier))
    totals = rows.groupBy(*keys, "_bucket").agg(F.sum("_weight").alias("_total"))
    offsets = totals.select(
        *keys, "_bucket", F.sum("_total").over(Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*earlier)).alias("_offset")
    )
    return (
        rows.withColumn("_inside", inside)
        .join(offsets, [*keys, "_bucket"])
        .withColumn(name, F.coalesce("_inside", F.lit(0)) + F.coalesce("_offset", F.lit(0)))
        .drop("_bucket", "_weight", "_inside", "_offset")
    )
