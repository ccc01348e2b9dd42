"""Quantile-bin scoring (deciles with collapsed edges).

Edges are the linearly interpolated quantiles at p = 0, 0.1, ..., 1 (the
interpolation of `percentile`, position p(n-1)), rounded to 6 places with
duplicates removed, which leaves k+1 edges and k bins. A value's bin is
the number of edges strictly below it, at least 1, so bins are
right-closed and the minimum falls in bin 1; equal values share a bin.
This is not `ntile`, which would split ties across bins.

The edges are one small row per group (one group, or one per person type),
so they are joined back by broadcast: their size is fixed by the number of
groups, not by the data.

Exact quantiles avoid `percentile`, whose value -> count map of a whole
group is merged in one task: `exact_percentiles` counts distinct values
(map-side combine), cuts them into value buckets on a log scale so the
running count runs per bucket, and picks the values at the wanted ranks
through a small table of target positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DECILES = [round(i / 10, 1) for i in range(11)]
STEPS_PER_OCTAVE = 64


def _asc_bucket(v: Column) -> Column:
    """Bucket keys ascending with the value: sign class, then log2 steps."""
    sign_class = F.when(v < 0, 0).when(v == 0, 1).otherwise(2)
    level = F.floor(F.log2(F.abs(v)) * STEPS_PER_OCTAVE)
    step = F.when(v > 0, level).when(v < 0, -level).otherwise(F.lit(0))
    return F.struct(sign_class.alias("s"), step.cast("long").alias("l"))


def exact_percentiles(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    probs: Sequence[float] = DECILES,
) -> DataFrame:
    """One row per group of `by` with `<col>_q`, the array of `percentile`
    values of each column at `probs` (NULLs ignored; NULL for no values).

    Position p(n-1) is interpolated linearly between the values at its
    floor and ceiling ranks, with the arithmetic of `percentile`. Meant for
    few groups (the whole table, person types, classes): the table of
    target ranks has groups x metrics x probs x 2 rows and is broadcast.
    """
    by = list(by)
    keys = [*by, "_m"]
    long = df.select(
        *by,
        F.explode(F.array(*[F.struct(F.lit(c).alias("_m"), F.col(c).cast("double").alias("_v")) for c in cols])).alias("_x"),
    ).select(*by, "_x._m", "_x._v").where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = long.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn("_b", _asc_bucket(F.col("_v")))
    buckets = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bt"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(*keys, "_b", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.join(offsets, [*keys, "_b"]).select(
        *keys, "_v", "_c", (F.col("_off") + F.coalesce(F.sum("_c").over(inner), F.lit(0))).alias("_start")
    )
    sizes = buckets.groupBy(*keys).agg(F.sum("_bt").alias("_n"))
    pos = (F.col("_n") - 1).cast("double") * F.col("_p")
    targets = sizes.select(
        *keys, "_n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "_p")
    ).withColumn("_pos", pos).select(
        *keys, "_i", "_pos",
        F.explode(F.array(
            F.struct(F.lit("lo").alias("_side"), F.floor("_pos").alias("_rank")),
            F.struct(F.lit("hi").alias("_side"), F.ceil("_pos").alias("_rank")),
        )).alias("_t"),
    ).select(*keys, "_i", "_pos", "_t._side", "_t._rank")
    cond = [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys] + [
        F.col("t._rank") >= F.col("s._start"),
        F.col("t._rank") < F.col("s._start") + F.col("s._c"),
    ]
    picked = spans.alias("s").join(F.broadcast(targets.alias("t")), cond).select(
        *[F.col(f"t.{k}").alias(k) for k in keys], "t._i", "t._pos", "t._side", "t._rank", "s._v"
    )
    ends = picked.groupBy(*keys, "_i", "_pos").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_rank"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_rank"))).alias("_hi"),
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_vhi"),
    )
    value = F.when(F.col("_lo") == F.col("_hi"), F.col("_vlo")).otherwise(
        (F.col("_hi") - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * F.col("_vhi")
    )
    arrays = ends.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", value.alias("q")))), lambda e: e["q"]).alias("_q")
    )
    wide = arrays.groupBy(*by).pivot("_m", list(cols)).agg(F.first("_q"))
    wide = wide.select(*by, *[F.col(c).alias(f"{c}_q") for c in cols])
    if not by:
        return wide
    groups = df.select(*by).distinct().alias("g")
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"w.{k}")) for k in by]
    return groups.join(wide.alias("w"), cond, "left").select(
        *[F.col(f"g.{k}").alias(k) for k in by], *[F.col(f"w.{c}_q") for c in cols]
    )


def quantile_edges(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    probs: Sequence[float] = DECILES,
    approx: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """One row per group of `by` with an `<col>_edges` array per metric.

    `approx=True` uses `percentile_approx` (bounded memory, rank error about
    1/accuracy) for customer bases too large for exact quantiles.
    """
    def edges(q: Column) -> Column:
        return F.array_distinct(F.transform(q, lambda e: F.round(e, 6)))

    if approx:
        aggs = [edges(F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy)).alias(f"{c}_edges") for c in cols]
        return df.groupBy(*by).agg(*aggs)
    exact = exact_percentiles(df, cols, by, probs)
    return exact.select(*by, *[edges(F.col(f"{c}_q")).alias(f"{c}_edges") for c in cols])


def bin_of(value: Column, edges: Column) -> Column:
    """Count of edges strictly below the value, at least 1."""
    return F.greatest(F.lit(1), F.size(F.filter(edges, lambda e: e < value.cast("double"))))


def bin_range(bin_no: Column, edges: Column) -> Column:
    """'low-high' of a bin, each edge rounded half-up to one decimal."""
    low = F.try_element_at(edges, bin_no)
    high = F.coalesce(F.try_element_at(edges, bin_no + 1), low)
    return F.format_string("%.1f-%.1f", F.round(low, 1), F.round(high, 1))


def quantile_scores(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    reverse: Sequence[str] = (),
    approx: bool = False,
) -> DataFrame:
    """Add `<col>_score` and `<col>_range` for each metric.

    Metrics named in `reverse` score k+1-bin, so small values score high.
    A constant metric has one edge and scores 1.
    """
    keys = list(by) or ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    edges = quantile_edges(base, cols, keys, approx=approx)
    out = base.join(F.broadcast(edges), keys, "inner")
    for c in cols:
        e = F.col(f"{c}_edges")
        b = bin_of(F.col(c), e)
        k = F.size(e) - 1
        score = F.greatest(F.lit(1), k + 1 - b) if c in reverse else b
        out = out.withColumn(f"{c}_score", score.cast("int")).withColumn(f"{c}_range", bin_range(b, e))
    return out.drop(*[f"{c}_edges" for c in cols], *([] if by else ["_all"]))
