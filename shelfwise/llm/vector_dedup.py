"""Near copies among embedding vectors, found in a forest of random-projection trees.

Each tree cuts the vectors of a label again and again along random
directions, near the middle; vectors close to a cut go to both sides. Only
vectors in one leaf are compared, and many trees make it unlikely that a
close pair is parted in all. Equal vectors are one node, so a vector with
many copies costs one row per tree. A leaf returns for each node the number
of its links and links that span its group, not every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.session import materialize

TREES = 8
LEAF = 2048  # vectors that a leaf should hold
SPILL = 0.05  # share of vectors on either side of a cut that go to both sides
SAMPLE = 20_000  # vectors that place the cuts; all vectors are then indexed
DEEPEST = 24
ROWS = 1024  # rows of a leaf compared with the whole leaf at a time


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Unit vectors as rows, cut or filled with zeros to `width`."""
    rows = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        values = vector.values.to_numpy(zero_copy_only=False)[:width].astype(np.float64)
        rows[i, : len(values)] = values / (np.abs(values).max() or 1)
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def fit(sample: np.ndarray, trees: int = TREES, seed: int = 17) -> tuple[np.ndarray, np.ndarray]:
    """(directions, low and high edge of the band that goes to both sides) by tree and level."""
    directions = np.random.default_rng(seed).standard_normal((trees, DEEPEST, sample.shape[1]))
    projected = np.einsum("nd,tld->tln", sample, directions)
    return directions, np.quantile(projected, [0.5 - SPILL, 0.5 + SPILL], axis=2).transpose(1, 2, 0)


def leaves(vector: np.ndarray, depth: int, directions: np.ndarray, bands: np.ndarray) -> list[int]:
    """The leaves of a vector in all trees, as (tree, path) in one number; a tree without cuts serves alone."""
    found = []
    for tree in range(len(directions) if depth else 1):
        paths = [1]
        for at, (low, high) in zip(directions[tree, :depth] @ vector, bands[tree]):
            sides = [0] if at < low else [1] if at > high else [0, 1]
            paths = [2 * path + side for path in paths for side in sides]
        found += [tree << 32 | path for path in paths]
    return found


def _leaves(directions: np.ndarray, bands: np.ndarray) -> Callable:
    def assign(vectors: pa.Array, depths: pa.Array) -> pa.Array:
        rows = matrix(vectors, directions.shape[2])
        return pa.array([leaves(row, depth, directions, bands) for row, depth in zip(rows, depths.to_pylist())], pa.list_(pa.int64()))

    return assign


def _compare(least: float) -> Callable:
    def compare(group: pa.Table) -> pa.Table:
        nodes, times = group["node"].to_numpy(), group["times"].to_numpy()
        vectors = group["vector"].combine_chunks()
        rows = matrix(vectors, len(vectors[0]))
        here = group["leaf"][0].as_py()
        earlier = [[leaf for leaf in own if leaf < here] for own in group["leaves"].to_pylist()]
        column = {leaf: i for i, leaf in enumerate(sorted({leaf for own in earlier for leaf in own}))}
        met = np.zeros((len(rows), len(column)), np.float32)
        for i, own in enumerate(earlier):
            met[i, [column[leaf] for leaf in own]] = 1
        links, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for k in range(0, len(rows), ROWS):
            close = rows[k : k + ROWS] @ rows.T >= least
            close[np.arange(len(close)), k + np.arange(len(close))] = False
            # A pair counts in the first leaf that both are in.
            links[k : k + ROWS] = (close & (met[k : k + ROWS] @ met.T == 0)) @ times
            for i in np.flatnonzero(close.any(axis=1)):
                group_labels = np.unique(label[[k + i, *np.flatnonzero(close[i])]])
                if len(group_labels) > 1:
                    label[np.isin(label, group_labels)] = group_labels[0]
        return pa.table({"node": nodes, "links": links, "other": nodes[label]})

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """One row per row of `vectors` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors of one label and length link at a cosine of at least `least`, in
    double precision; n_links counts the others linked directly, component_id
    is the least vec_id that links lead to, itself included, and kept marks
    the vector with that id. A vector that is null, zero or has null or
    non-finite components, or whose label is null, links with nothing.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    node = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding"))
    rows = vectors.select("vec_id", "label", "embedding", node.alias("node"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("times"), F.first("label").alias("label"), F.first("embedding").alias("vector")
    )
    nodes = materialize(nodes.withColumn("length", F.size("vector")))
    sample = nodes.orderBy("node").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    width = max((len(v) for v in sample), default=1)
    directions, bands = fit(matrix(sample, width) if len(sample) else np.zeros((1, width)))

    groups = nodes.groupBy("label", "length").agg(F.least(F.greatest(F.ceil(F.log2(F.count("*") / LEAF)), F.lit(0)), F.lit(DEEPEST)).cast("int").alias("depth"))
    placed = nodes.join(groups, ["label", "length"]).withColumn("leaves", F.arrow_udf(_leaves(directions, bands), "array<long>")("vector", "depth"))
    compared = (
        placed.select("label", "length", "node", "times", "vector", "leaves", F.explode("leaves").alias("leaf"))
        .groupBy("label", "length", "leaf")
        .applyInArrow(_compare(least), "node long, links long, other long")
    )
    compared = materialize(compared)
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("node").alias("a"), F.col("other").alias("b")))
    ids = nodes.select("node", "first_id", "times")
    least_id = components.join(ids, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = ids.join(links, "node").join(components.join(least_id, "component").select("node", "component_id"), "node", "left")
    found = found.select("node", (F.col("links") + F.col("times") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.join(found, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
