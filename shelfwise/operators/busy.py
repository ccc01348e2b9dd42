"""Buckets for busy keys only.

Work in order within a key (what came before, what comes next) puts the key's
rows into one task. A key with very many rows is cut into buckets such as
days, which must then be bridged. Most keys have few rows and stay whole, so
that their rows are shuffled once and need no bridge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

ROWS_PER_KEY = 10_000


def busy_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with over ROWS_PER_KEY rows: at most one per ROWS_PER_KEY rows of the input, mostly none."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > ROWS_PER_KEY).select(*keys)


def busy_days(busy: DataFrame, days: DataFrame) -> DataFrame | None:
    """Each busy key with each of the `days` (one date column), or None if no key is busy."""
    busy = materialize(busy)
    return None if busy.isEmpty() else materialize(busy.crossJoin(F.broadcast(days.toDF("_day").distinct())))


def with_busy_bucket(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Add `_bucket`: `bucket` for rows of keys with over ROWS_PER_KEY rows, else NULL.

    Rows with a null key belong together in no order; they have their bucket too.
    """
    busy = busy_keys(df, keys).withColumn("_busy", F.lit(True))
    split = F.col("_busy")
    for key in keys:
        split = split | F.col(key).isNull()
    return df.join(F.broadcast(busy), list(keys), "left").withColumn("_bucket", F.when(split, bucket)).select(*df.columns, "_bucket")
