"""Latest row per key, the Spark counterpart of `DISTINCT ON (...) ORDER BY`.

`max_by` over a struct keeps the whole winning row in one aggregate, so the
input is shuffled once by key with a map-side partial step; no window sort
over the full group is needed and a hot key is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    cols: Sequence[str],
) -> DataFrame:
    """One row per key holding `cols` of the row that is greatest by `order`.

    `order` is compared left to right, so later entries break ties; give a
    full tie-break whenever tied rows can differ.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_key = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    value = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(value, order_key).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in cols])
    )


def latest_as_of(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    cutoff: Column,
    order: Sequence[str | Column],
    cols: Sequence[str],
) -> DataFrame:
    """Latest row per key among rows with `ts_col <= cutoff`."""
    return latest_per_key(df.where(F.col(ts_col) <= cutoff), keys, order, cols)
