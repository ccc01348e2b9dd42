"""Closed item sets that enough baskets hold.

A set is closed if no further item is in all the baskets that hold it.
Each closed set is found once: a closed set is extended by one item that
comes after its last extension, then by every item that all remaining
baskets share, and dropped if one of those comes earlier than the extension,
since another path leads there. The baskets that hold a set go with it. Sets
with many baskets are extended by joins, all at once; once a set's baskets
fit into one task, everything below it is found there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

CELLS = 10_000_000  # baskets of a set times all frequent items, up to which one task finishes it


def extensions(held: np.ndarray, before: np.ndarray, last: int, least: int) -> list[tuple[np.ndarray, int]]:
    """(items, baskets) of all closed sets that extend `before` by `last` and later items.

    `held` has a row for each item and a column for each basket that holds
    `before` and `last`, with 1 where the basket holds the item.
    """
    counts, place = held.sum(axis=1), np.arange(len(held))
    closed = counts == held.shape[1]
    if (closed & ~before)[:last].any():
        return []
    found, open_sets = [(closed, held.shape[1])], [(held, last, closed, counts)]
    while open_sets:
        held, last, closed, counts = open_sets.pop()
        later = np.flatnonzero((counts >= least) & ~closed & (place > last))
        if len(later):
            held = held[:, held[last] > 0]
            together = held[later] @ held.T
            shared = together == counts[later, None]
            known = (shared & ~closed & (place < later[:, None])).any(axis=1)
            for k in np.flatnonzero(~known):
                found.append((shared[k], int(counts[later[k]])))
                open_sets.append((held, later[k], shared[k], together[k]))
    return found


def _finish(least: int) -> Callable:
    def finish(group: pa.Table) -> pa.Table:
        baskets = group["items"].combine_chunks()
        items, place = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
        held = np.zeros((len(items), len(baskets)), np.float32)
        held[place, np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())] = 1
        before = np.isin(items, np.array(group["before"][0].as_py(), np.int64))
        sets = extensions(held, before, int(np.searchsorted(items, group["last"][0].as_py())), least)
        return pa.table({"items": pa.array([items[s] for s, _ in sets], pa.list_(pa.int64())), "freq": pa.array([n for _, n in sets], pa.int64())})

    return finish


def closed_sets(baskets: DataFrame, basket: str, item: str, least: int) -> DataFrame:
    """(items ascending, freq) of each non-empty closed set that at least `least` baskets hold.

    `baskets` has distinct (basket, item) rows; items are of type long.
    """
    frequent = baskets.groupBy(item).count().where(F.col("count") >= least).select(item)
    held = baskets.join(frequent, item, "left_semi").groupBy(basket).agg(F.array_sort(F.collect_list(item)).alias("items"))
    held = materialize(held)
    total = baskets.select(basket).distinct().count()
    most = CELLS // max(frequent.count(), 1)
    # Rows: a basket that holds the closed set `before` and the item `last`.
    common = held.select(F.explode("items").alias("item")).groupBy("item").count().where(F.col("count") == total)
    common = sorted(row["item"] for row in common.collect())  # at most the items of one basket
    before = F.array(*[F.lit(i) for i in common]).cast("array<long>")
    open_sets = held.select(basket, "items", before.alias("before"), F.explode(F.array_except("items", before)).alias("last"))
    found = [held.sparkSession.createDataFrame([(common, total)] if common else [], "items array<long>, freq long")]
    key = ["before", "last"]
    while True:
        open_sets = materialize(open_sets)
        sizes = open_sets.groupBy(*key).agg(F.count("*").alias("freq")).where(F.col("freq") >= least)
        sizes = materialize(sizes)
        small = open_sets.join(sizes.where(F.col("freq") <= most).select(*key), key, "left_semi")
        found.append(materialize(small.groupBy(*key).applyInArrow(_finish(least), "items array<long>, freq long")))
        large = sizes.where(F.col("freq") > most)
        if large.isEmpty():
            break
        rows = open_sets.join(large.select(*key, "freq"), key)
        counts = rows.select(*key, "freq", F.explode("items").alias("item")).groupBy(*key, "freq", "item").count().where(F.col("count") >= least)
        of = lambda chosen: F.array_sort(F.collect_list(F.when(chosen, F.col("item"))))
        sets = counts.groupBy(*key, "freq").agg(of(F.col("count") == F.col("freq")).alias("closed"), of((F.col("count") < F.col("freq")) & (F.col("item") > F.col("last"))).alias("next"))
        sets = materialize(sets.where(~F.exists(F.array_except("closed", "before"), lambda i: i < F.col("last"))))
        found.append(sets.select(F.col("closed").alias("items"), "freq"))
        extended = open_sets.join(sets.select(*key, "closed", "next"), key)
        open_sets = extended.select(basket, "items", F.col("closed").alias("before"), F.explode(F.array_intersect("items", "next")).alias("last"))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
