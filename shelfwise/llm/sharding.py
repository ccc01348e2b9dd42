"""Cutting a corpus into shards of near-equal bytes, copies kept together.

Equal texts hash to the same slot of a fixed ring of slots, which makes the
slots atomic groups in a fixed order. Among all ways to cut that order into
shards, the smallest capacity that suffices is found by binary search: a
greedy pass fills shards up to the capacity and counts them. Where a large
group sets the capacity, the stretches around it are cut again by the same
search, so that all shards are used. The ring has a fixed size, so the search sees a bounded table however large the corpus.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

RING = 1 << 16
CELLS = 1 << 12

# groups: (slot, bytes) in slot order. The folds keep the load of the open
# shard, and the first slot of each shard or their number.
GREEDY = """
aggregate(groups, struct(0L as load, array(0L) as firsts),
  (a, x) -> if(a.load + x.bytes <= {capacity},
    struct(a.load + x.bytes as load, a.firsts as firsts),
    struct(x.bytes as load, array_append(a.firsts, x.slot) as firsts)),
  a -> a.firsts)
"""
NEEDED = """
aggregate(groups, struct(0L as load, 1L as shards),
  (a, x) -> if(a.load + x.bytes <= {capacity},
    struct(a.load + x.bytes as load, a.shards as shards),
    struct(x.bytes as load, a.shards + 1 as shards)),
  a -> a.shards)
"""
SEARCH = f"""
aggregate(sequence(1, 63), struct(low, high),
  (r, i) -> if(r.low >= r.high, r,
    if({NEEDED.format(capacity="((r.low + r.high) div 2)")} <= shards,
      struct(r.low as low, (r.low + r.high) div 2 as high),
      struct((r.low + r.high) div 2 + 1 as low, r.high as high))),
  r -> r.high)
"""


def smallest_capacity_cuts(slots: DataFrame, shards: int) -> DataFrame:
    """One row (capacity, firsts) for `slots` (slot, bytes), at most RING rows.

    `capacity` is the smallest that lets a greedy pass in slot order do with
    `shards` shards; `firsts` lists the first slot of each. No slots give
    capacity 0 and one shard.
    """
    total, largest = F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.max("bytes"), F.lit(0))
    row = slots.agg(
        F.array_sort(F.collect_list(F.struct("slot", "bytes"))).alias("groups"),
        F.greatest(largest, F.ceil(total / shards)).cast("long").alias("low"),
        total.cast("long").alias("high"),
    ).withColumn("shards", F.lit(shards).cast("long"))
    found = row.select("groups", F.expr(SEARCH).alias("capacity"))
    return found.select("capacity", F.expr(GREEDY.format(capacity="capacity")).alias("firsts"))


def even_cuts(slots: DataFrame, shards: int) -> list[int]:
    """The first slot of each shard; none stays empty where the groups suffice, and none exceeds the smallest capacity."""
    capacity, firsts = smallest_capacity_cuts(slots, shards).first()
    if len(firsts) == shards:
        return _from_first_slot(slots, firsts)
    groups, largest = slots.agg(F.count("*"), F.max(F.struct("bytes", "slot"))).first()
    if groups <= 1:
        return [largest.slot] if groups else []
    if largest.bytes < capacity:  # keep the first shard, spread the others
        return _from_first_slot(slots, firsts[:1]) + even_cuts(slots.where(F.col("slot") >= firsts[1]), shards - 1)
    before, after = slots.where(F.col("slot") < largest.slot), slots.where(F.col("slot") > largest.slot)
    (n_before, b_before), (n_after, b_after) = (part.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first() for part in (before, after))
    # Shards that each side needs at this capacity, and can fill.
    starts = _from_first_slot(slots, firsts)
    need_before, need_after = sum(f < largest.slot for f in starts), sum(f > largest.slot for f in starts)
    share = round((shards - 1) * b_before / (b_before + b_after))
    share = min(max(share, need_before, shards - 1 - n_after), n_before, shards - 1 - need_after)
    left = even_cuts(before, share) if n_before else []
    return left + [largest.slot] + (even_cuts(after, shards - 1 - share) if n_after else [])


def _from_first_slot(slots: DataFrame, firsts: list[int]) -> list[int]:
    """`firsts` with the first slot that there is in place of 0."""
    least = slots.agg(F.min("slot")).first()[0]
    return [least if least is not None else 0, *firsts[1:]]


def shard(docs: DataFrame, shards: int = 16, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add size, shard (0 to shards - 1) and slot (0, 1, ... in each shard).

    The size is the UTF-8 bytes of the text plus 1; null counts as no bytes
    and forms a group with other nulls. Equal texts share a shard, and shard
    sizes are as even as the order of the groups allows. Columns of these
    names are replaced, all others stay.
    """
    sized = docs.drop("shard", "slot").withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1)
    placed = sized.withColumn("_ring", F.pmod(F.xxhash64(text), F.lit(RING))).withColumn("_cell", F.pmod(F.xxhash64(key), F.lit(CELLS)))
    slots = placed.groupBy(F.col("_ring").alias("slot")).agg(F.sum("size").alias("bytes"))
    firsts = even_cuts(materialize(slots), shards)
    return _numbered(placed.withColumn("shard", _shard_of(F.col("_ring"), firsts)), key).drop("_ring", "_cell")


def _shard_of(ring: Column, firsts: list[int]) -> Column:
    return functools.reduce(lambda n, first: n + F.when(ring >= first, 1).otherwise(0), firsts[1:], F.lit(0))


def _numbered(rows: DataFrame, key: str) -> DataFrame:
    """Number the rows of each shard: a window per cell, and the rows in earlier cells (at most shards x CELLS sums)."""
    cells = rows.groupBy("shard", "_cell").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("shard", "_cell", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(key)) - 1
    return (
        rows.withColumn("_within", within)
        .join(F.broadcast(offsets), ["shard", "_cell"])
        .withColumn("slot", (F.col("_before") + F.col("_within")).cast("long"))
        .drop("_before", "_within")
    )
