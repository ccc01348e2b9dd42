"""The latest earlier fact for each row (an as-of join), without one task for a busy key.

Rows and facts of a key are put in order together, in one shuffle. Keys with
very many rows are put in order day by day, so that a best seller's rows are
spread over as many tasks as it has days; each such day begins with the last
fact of the days before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, value: str, name: str, strict: bool = False, busy: DataFrame | None = None
) -> DataFrame:
    """Add `name`: the `value` of the latest of `facts` with the same keys whose `at` is not after the row's.

    `strict` takes facts before the row's time only. Facts must differ in
    (keys, at) and have values that are not null. Rows without a fact get NULL;
    rows without a key or time are left out. `busy` has the keys (or some of
    their columns) with very many rows, with every `_day` that rows have.
    """
    keys = list(keys)
    asked = rows.dropna(subset=[*keys, at]).withColumn("_kind", F.lit(0 if strict else 2))
    known = facts.select(*keys, at, F.lit(1).alias("_kind"), F.col(value).alias("_fact"))
    group = keys
    if busy is not None:
        known = known.unionByName(_carried(known, keys, at, busy))
    events = asked.unionByName(known, allowMissingColumns=True)
    if busy is not None:
        some = [c for c in busy.columns if c != "_day"]
        split = busy.select(*some).distinct().withColumn("_busy", F.lit(True))
        events = events.join(F.broadcast(split), some, "left").withColumn("_bucket", F.when(F.col("_busy"), F.col(at).cast("date"))).drop("_busy")
        group = [*keys, "_bucket"]
    before = Window.partitionBy(*group).orderBy(at, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn(name, F.last("_fact", ignorenulls=True).over(before))
    return found.where(F.col("_kind").isin(0, 2)).select(*rows.columns, name)


def _carried(known: DataFrame, keys: list[str], at: str, busy: DataFrame) -> DataFrame:
    """For each day of a busy key the last fact of earlier days, at the day's start and before all else."""
    some = [c for c in busy.columns if c != "_day"]
    last = known.join(F.broadcast(busy.select(*some).distinct()), some, "left_semi").groupBy(*keys, F.col(at).cast("date").alias("_from")).agg(F.max_by("_fact", at).alias("_fact"))
    last = last.withColumn("_until", F.lead("_from").over(Window.partitionBy(*keys).orderBy("_from")))
    holds = (F.col("_day") > F.col("_from")) & (F.col("_until").isNull() | (F.col("_day") <= F.col("_until")))
    return last.join(busy, some).where(holds).select(*keys, F.col("_day").cast("timestamp_ntz").alias(at), F.lit(-1).alias("_kind"), "_fact")
