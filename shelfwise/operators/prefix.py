"""Running totals in a global order, without a single-task window.

`sum(...) over (order by v desc, id)` with no partition runs in one task.
Here rows are first cut into buckets by a monotone function of the value
(its sign and its base-2 logarithm in 1/64 steps), so equal values share a
bucket and bucket order equals value order. Bucket totals form a small
table — its size is bounded by the value range, not the row count — whose
own running total gives each bucket's offset; the window then runs inside
each bucket only. The result is exact for decimal values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS_PER_OCTAVE = 64


def _desc_bucket(value: Column) -> Column:
    """Ascending bucket keys that follow `value` descending."""
    v = value.cast("double")
    sign_class = F.when(v > 0, 0).when(v == 0, 1).otherwise(2)
    level = F.floor(F.log2(F.abs(v)) * STEPS_PER_OCTAVE)
    step = F.when(v > 0, -level).when(v < 0, level).otherwise(F.lit(0))
    return F.struct(sign_class.alias("s"), step.cast("long").alias("l"))


def running_total_desc(df: DataFrame, value: str, tie: str, out: str = "running", weight: str | None = None) -> DataFrame:
    """Add `out` = sum of `weight` (default: `value`) over rows ordered by
    value desc, then `tie` asc, up to and including the row.

    With a weight of 1 and a unique `tie`, `out` is the row number in that
    order: a global ranking without a single-task window.
    """
    weight = weight or value
    rows = df.withColumn("_bucket", _desc_bucket(F.col(value)))
    buckets = rows.groupBy("_bucket").agg(F.sum(weight).alias("_bucket_total"))
    offsets = buckets.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_total").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    inner = Window.partitionBy("_bucket").orderBy(F.desc(value), F.asc(tie)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, F.col("_offset") + F.sum(weight).over(inner))
        .drop("_bucket", "_offset")
    )
