"""Trailing sums over a time range before each event, per key, skew-safe.

`avg(x) over (partition by key order by ts range between 30 days preceding
and 1 microsecond preceding)` would put all rows of a hot key in one task.
Instead the sum over [t - d, t) is S(t) - S(t - d), with S(x) the total of
events strictly before x. S is a prefix sum computed per (key, hour): the
window partitions are one hour of one key, and each hour's offset comes from
a per-(key, hour) totals table whose window holds one row per hour. The
query instants t - d are merged into the same ordered stream with zero
weight, sorted ahead of events at the same instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize


def _prefix(points: DataFrame, key: str) -> DataFrame:
    """S_w and S_c (weight and count strictly before each point)."""
    hour = F.date_trunc("hour", F.col("ts"))
    pts = points.withColumn("_hour", hour)
    inner = Window.partitionBy(key, "_hour").orderBy("ts", "kind").rowsBetween(Window.unboundedPreceding, -1)
    pts = pts.withColumn("_in_w", F.coalesce(F.sum("w").over(inner), F.lit(0))).withColumn(
        "_in_c", F.coalesce(F.sum("c").over(inner), F.lit(0))
    )
    hours = points.withColumn("_hour", hour).groupBy(key, "_hour").agg(F.sum("w").alias("_hw"), F.sum("c").alias("_hc"))
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hours.select(
        key, "_hour",
        F.coalesce(F.sum("_hw").over(before), F.lit(0)).alias("_off_w"),
        F.coalesce(F.sum("_hc").over(before), F.lit(0)).alias("_off_c"),
    )
    return pts.join(offsets, [key, "_hour"]).select(
        key, "ts", "kind",
        (F.col("_off_w") + F.col("_in_w")).alias("S_w"),
        (F.col("_off_c") + F.col("_in_c")).alias("S_c"),
    )


def trailing_sum_before(events: DataFrame, targets: DataFrame, key: str, ts: str, value: str, days: int) -> DataFrame:
    """For each distinct (key, ts) of `targets`: sum and count of `events`
    rows of that key with ts in [t - days, t).

    `events` must cover [min t - days, max t). Returns key, ts, tr_sum, tr_count.
    """
    ev = events.groupBy(key, F.col(ts).alias("ts")).agg(
        F.sum(F.col(value).cast("decimal(38,3)")).alias("w"), F.count(F.lit(1)).alias("c")
    ).withColumn("kind", F.lit(1))
    tg = targets.select(key, F.col(ts).alias("t")).distinct()
    queries = tg.select(
        key, F.timestamp_add("DAY", F.lit(-days), F.col("t")).alias("ts"),
        F.lit(0).cast("decimal(38,3)").alias("w"), F.lit(0).cast("bigint").alias("c"), F.lit(0).alias("kind"),
    ).distinct()
    # Both ends of every range read the prefix table: compute it once.
    s = materialize(_prefix(ev.unionByName(queries), key))
    at_t = s.where(F.col("kind") == 1).select(key, F.col("ts").alias("t"), F.col("S_w").alias("w_t"), F.col("S_c").alias("c_t"))
    at_start = s.where(F.col("kind") == 0).select(key, F.col("ts").alias("_start"), F.col("S_w").alias("w_0"), F.col("S_c").alias("c_0"))
    out = (
        tg.join(at_t, [key, "t"], "left")
        .withColumn("_start", F.timestamp_add("DAY", F.lit(-days), F.col("t")))
        .join(at_start, [key, "_start"], "left")
    )
    return out.select(
        key, F.col("t").alias(ts),
        (F.coalesce("w_t", F.lit(0)) - F.coalesce("w_0", F.lit(0))).alias("tr_sum"),
        (F.coalesce("c_t", F.lit(0)) - F.coalesce("c_0", F.lit(0))).alias("tr_count"),
    )
