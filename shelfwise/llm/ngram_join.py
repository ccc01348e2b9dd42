"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

N-grams follow one global order, rare ones first. Two sets that are similar
enough share an n-gram among the first quarter of each, so only those are
joined. Pairs that meet this way and whose sketches agree form candidate
clusters; where many sets meet, links that span those with agreeing sketches
stand for the pairs. So a passage that documents quote does not put them into
one cluster, however common it is. There the order is cut into fragments: the overlap of each pair is counted in every fragment
separately and summed over fragments. These sums stay inside a task, which
returns links that span the similar sets and not every pair, so a large
group of near copies costs rows in proportion to its size.

Equal sets are one node throughout, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import hashing
from shelfwise.llm.components import connected_components
from shelfwise.session import materialize

WORDS = 5
PERCENT = 75
FREQUENT = 1 << 19  # n-grams whose frequency takes part in the order
BLOCK = 1024  # sets of a cluster that are compared with as many others at a time
GRAMS_PER_TASK = 4_000_000  # of the sets of a cluster that one task compares with as many others
LEAST_GRAMS = 512  # that a set counts for there
FRAGMENT = 4096  # n-grams of the order counted at a time
MOST_BROADCAST_ROWS = 1_000_000
FEW = 16  # sets that meet at one n-gram and are paired one by one
BINS = 128
GRAMS_COUNTED = 8_000_000  # at a time in a task, to find those that repeat
SKETCHES = 16384  # sketches compared with as many others at a time
DEVIATIONS = 7  # below the number of equal bins expected of similar sets, from where sketches rule out a pair


def ordered_sets(texts: hashing.Texts, words: int, frequent: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams of each text once, in the global order; n-grams before each text)."""
    grams, at = hashing.shingles(texts, words)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    rank = np.zeros(len(grams), np.int64)
    if len(frequent) and len(grams):
        near = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
        rank = np.where(frequent[near] == grams, times[near], 0)
    order = np.lexsort((grams, rank, owner))
    grams, owner = grams[order], owner[order]
    first = np.ones(len(grams), bool)
    first[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[first], np.searchsorted(owner[first], np.arange(len(at)))


def signatures(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One hash per set, whatever the order of its n-grams."""
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(hashing.mix(grams), out=sums[1:])
    return hashing.mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def sketches(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """BINS bytes per set: of its hashes in each range the least one's low byte, 0 if there is none."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    cell = owner * BINS + (grams >> np.uint64(57)).astype(np.int64)
    first = np.ones(len(cell), bool)
    first[1:] = cell[1:] != cell[:-1]
    found = np.zeros((len(at) - 1) * BINS, np.uint8)
    found[cell[first]] = grams[first] % np.uint64(255) + np.uint64(1)
    return found.reshape(-1, BINS)


def may_be_similar(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches leave it open that the sets' similarity is `percent` / 100 or more."""
    filled = np.count_nonzero(a | b, axis=-1)
    agreeing = np.count_nonzero((a == b) & (a > 0), axis=-1)
    share = percent / 100
    return agreeing >= share * filled - DEVIATIONS * np.sqrt(share * (1 - share) * filled)


def _rows_of(sketched: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketched.to_pylist()), np.uint8).reshape(-1, BINS)


def _pairs_left_open(percent: int) -> Callable:
    return lambda a, b: pa.array(may_be_similar(_rows_of(a), _rows_of(b), percent))


def resembling(sketched: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that pairs left open by size and sketch lead to.

    A set is compared only with those not reached yet, so near copies take few comparisons.
    """
    label = np.arange(len(size))
    left = label
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            one = reached.pop()
            near = 100 * np.minimum(size[one], size[left]) >= percent * np.maximum(size[one], size[left])
            near[near] = may_be_similar(sketched[one], sketched[left[near]], percent)
            label[left[near]] = first
            reached += left[near].tolist()
            left = left[~near]
    return label


def _links_where_many_meet(percent: int) -> Callable:
    def link(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        label = resembling(_rows_of(group["sketch"]), group["size"].to_numpy().astype(np.int64), percent)
        other = label != np.arange(len(label))
        return pa.table({"a": nodes[other], "b": nodes[label[other]]})

    return link


_NONE = np.zeros(0, np.uint64), np.zeros(0, np.int64)


def _set_of(words: int) -> Callable:
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, nodes, sketched = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for block in hashing.blocks(texts):
                grams, at = ordered_sets(block, words, *_NONE)
                sizes.append(np.diff(at))
                nodes.append(signatures(grams, at))
                sketched += [row.tobytes() for row in sketches(grams, at)]
            columns = [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(nodes)), pa.array(sketched, pa.binary())]
            yield pa.StructArray.from_arrays(columns, ["n_shingles", "node", "sketch"])

    return describe


def _repeated(words: int) -> Callable:
    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.concatenate([_NONE[0], *found])
        grams.sort()
        edges = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]])) if len(grams) else np.zeros(1, np.int64)
        times, start = np.diff(edges), edges[:-1]
        return pa.RecordBatch.from_arrays([pa.array(grams[start[times > 1]].view(np.int64)), pa.array(times[times > 1])], ["gram", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for block in hashing.blocks(batch.column(0)):
                found.append(ordered_sets(block, words, *_NONE)[0])
                size += len(found[-1])
                if size >= GRAMS_COUNTED:
                    yield counted(found)
                    found, size = [], 0
        yield counted(found)

    return count


def _prefixes(words: int, percent: int, frequent: np.ndarray, times: np.ndarray) -> Callable:
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in hashing.blocks(batch.column(0)):
                grams, at = ordered_sets(block, words, frequent, times)
                size, node = np.diff(at), signatures(grams, at)
                once = np.zeros(len(size), bool)
                once[np.unique(node, return_index=True)[1]] = True
                length = np.where(once & (size > 0), size - (size * percent + 99) // 100 + 1, 0)
                row = np.repeat(np.arange(len(size)), length)
                place = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[at[row] + place].view(np.int64)), pa.array(size[row].astype(np.int32)), pa.array(node[row])], ["gram", "size", "node"]
                )

    return prefixes


def _gram_sets(words: int) -> Callable:
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for block in hashing.blocks(texts):
                grams, at = ordered_sets(block, words, *_NONE)
                found += [grams[a:b].tobytes() for a, b in zip(at, at[1:])]
            yield pa.array(found, pa.binary())

    return sets


def overlaps(sets: list[np.ndarray], fragment: int = FRAGMENT, first: int = 0) -> np.ndarray:
    """Common n-grams of each pair of sets, summed over fragments of the order.

    With `first`, only of pairs of one of the first sets and one of the others.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[place] > 1
    place = (np.cumsum(times > 1) - 1)[place[shared]]
    owner = owner[shared]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    total = np.zeros((first or len(sets), len(sets) - first), np.float32)
    for low in range(0, int((times > 1).sum()), fragment):
        a, b = np.searchsorted(place, [low, low + fragment])
        present = np.zeros((len(sets), fragment), np.float32)
        present[owner[a:b], place[a:b] - low] = 1
        total += present[: first or len(sets)] @ present[first:].T
    return total


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the least row that it reaches."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, label[None, :], len(linked)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def similar_sets(sets: list[np.ndarray], block: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that similar pairs lead to.

    If the sets are of two blocks, pairs inside a block are left out.
    """
    size = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    low, high = ([rows[i : i + BLOCK] for i in range(0, len(rows), BLOCK)] for rows in (np.flatnonzero(block == b) for b in (block.min(), block.max())))
    inside = block.min() == block.max()
    for i, a in enumerate(low):
        for b in high[i:] if inside else high:
            same = inside and b is high[i]
            rows, first = (a, 0) if same else (np.concatenate([a, b]), len(a))
            if (label[rows] == label[rows[0]]).all():
                continue
            common = overlaps([sets[row] for row in rows], first=first)
            # overlap / union >= percent / 100, in whole numbers
            similar = (100 + percent) * common >= percent * (size[rows[: first or None], None] + size[None, rows[first:]])
            linked = label[rows][:, None] == label[rows][None, :]
            linked[: first or None, first:] |= similar
            linked |= linked.T
            reached = spanning_links(linked)
            least = np.full(len(rows), len(sets))
            np.minimum.at(least, reached, label[rows])
            merged = np.arange(len(sets))
            merged[label[rows]] = least[reached]
            label = merged[label]
    return label


def _compare(percent: int) -> Callable:
    def compare(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["grams"]]
        label = similar_sets(sets, group["block"].to_numpy(), percent)
        other = label != np.arange(len(label))
        return pa.table({"a": nodes[other], "b": nodes[label[other]]})

    return compare


def _in_pairs_of_blocks(rows: DataFrame) -> DataFrame:
    """Deal the nodes of a group to its `blocks` and repeat each for all pairs (low, high) with its own `block`."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = rows.withColumns({"block": own, "_other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
    return paired.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}).drop("_other", "blocks")


def _joined(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Inner join; `few` is broadcast if it is small by count."""
    return rows.join(F.broadcast(few) if few.count() <= MOST_BROADCAST_ROWS else few, key)


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: `key`, n_shingles, component_id, text_hash and is_first.

    Two documents link if their sets of distinct `words`-word shingles have
    a Jaccard similarity of at least `percent` / 100; component_id is the
    least key that links lead to, itself included. A-Z count as a-z. A text
    with fewer words is one shingle; without words, or null, it has none and
    links with nothing. Keys may be null, which comes before all others, or
    stand at several texts: `key` and text_hash tell documents apart, and
    is_first marks the one that its group can be reduced to. Rows equal in
    key and text have equal results; other columns are not read.
    """
    texts = docs.select(F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("hash")).alias("key"), F.col(text).alias("text"))
    described = texts.withColumn("_set", F.arrow_udf(_set_of(words), "n_shingles long, node long, sketch binary")("text"))
    described = materialize(described.select("key", "_set.*"))
    leaders = described.where("n_shingles > 0").groupBy("node").agg(F.min("key").alias("key"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("size"))

    only_text = texts.where(F.col("text").isNotNull()).select("text")
    times = only_text.mapInArrow(_repeated(words), "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    top = times.where("times > 4").orderBy(F.desc("times"), "gram").limit(FREQUENT).toPandas().to_numpy(np.int64).reshape(-1, 2)
    frequent, counted = np.ascontiguousarray(top[:, 0]).view(np.uint64), top[:, 1]
    order = np.argsort(frequent)

    prefixes = only_text.mapInArrow(_prefixes(words, percent, frequent[order], counted[order]), "gram long, size int, node long")
    meeting = prefixes.withColumn("sets", F.count("*").over(Window.partitionBy("gram"))).where("sets > 1")
    few = meeting.where(F.col("sets") <= FEW).groupBy("gram").agg(F.collect_set(F.struct("node", "size")).alias("met")).where("size(met) > 1")
    near_size = lambda a, b: 100 * F.least(a["size"], b["size"]) >= percent * F.greatest(a["size"], b["size"])
    others = lambda a: F.transform(F.filter("met", lambda b: (b["node"] < a["node"]) & near_size(a, b)), lambda b: F.struct(a["node"].alias("a"), b["node"].alias("b")))
    pairs = few.select(F.inline(F.flatten(F.transform("met", others)))).distinct()
    sketch = leaders.select("node", "sketch")
    pairs = pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
    pairs = pairs.where(F.arrow_udf(_pairs_left_open(percent), "boolean")("sketch_a", "sketch_b")).select("a", "b")
    # A repeated passage has many n-grams that the same sets meet at: sums of hashes tell whether they are the same.
    at_gram = Window.partitionBy("gram")
    same = {"_a": F.sum(F.hash("node")).over(at_gram), "_b": F.sum(F.hash("node", F.lit(1))).over(at_gram)}
    many = meeting.where(F.col("sets") > FEW).withColumns(same).select("sets", "_a", "_b", "node", "size").distinct()
    many = many.join(sketch, "node").withColumn("blocks", F.ceil(F.col("sets") / SKETCHES).cast("int"))
    many = _in_pairs_of_blocks(many).drop("block").groupBy("sets", "_a", "_b", "low", "high").applyInArrow(_links_where_many_meet(percent), "a long, b long")
    clusters = connected_components(pairs.unionAll(many)).withColumnRenamed("component", "cluster")

    members = materialize(clusters.join(leaders, "node").select("node", "cluster", "key", "size"))
    grams = F.sum(F.greatest("size", F.lit(LEAST_GRAMS)))
    blocks = members.groupBy("cluster").agg(F.ceil(grams / GRAMS_PER_TASK).cast("int").alias("blocks"))
    members = members.drop("size").join(blocks, "cluster")
    sets = _joined(texts, members, "key").withColumn("grams", F.arrow_udf(_gram_sets(words), "binary")("text"))
    paired = _in_pairs_of_blocks(sets.select("cluster", "node", "grams", "blocks"))
    links = paired.groupBy("cluster", "low", "high").applyInArrow(_compare(percent), "a long, b long")

    components = connected_components(links)
    least = components.join(leaders, "node").groupBy("component").agg(F.min("key").alias("component_id"))
    joined = components.join(least, "component").select("node", "component_id")
    found = leaders.join(joined, "node", "left").select("node", F.coalesce("component_id", "key").alias("component_id"))
    first = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key"))
    return described.join(found, "node", "left").withColumn("first", first).select(
        F.col("key.id").alias(key), "n_shingles", F.col("first.id").alias("component_id"),
        F.col("key.hash").alias("text_hash"), (F.col("key") == F.col("first")).alias("is_first"),
    )
