"""Whitening of embedding vectors by Golub-Kahan-Lanczos bidiagonalisation.

The distinct vectors X, centred, are multiplied in turn: X v gives the next
left vector, and its product with X the next right one. Each is made
orthogonal to all earlier ones. Right vectors are short and stay on the
driver. A left vector is as long as the table and is never stored: it is X w
for a short w, computed again in the tasks that hold the rows. A small
bidiagonal matrix is left, whose singular vectors give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

STEPS = 256  # whole steps that a vector's entries have in one unit
ENTRIES = 500_000  # entries of vectors that a task reads at least, if there are as many
EXACT = 1e-14  # what rounding may leave, as a share of the largest deviation
ADDED = ("n", "component", "deviation", "whitened", "explained", "identity_error")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(fit: DataFrame, mean: np.ndarray, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """What `work` returns for the centred rows of each batch, added up over the table."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(work(_matrix(batch.column(0), len(mean)) - mean) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

    # One short row from each task.
    return sum(np.array(row.sums) for row in fit.mapInArrow(tasks, "sums array<double>").collect())


def _products(right: np.ndarray, lefts: np.ndarray, along: np.ndarray) -> Callable:
    """X v less its parts `along` the earlier left vectors: its squared length, its products with X and with those vectors."""

    def products(x: np.ndarray) -> np.ndarray:
        earlier = x @ lefts
        new = x @ right - earlier @ along
        return np.concatenate([[new @ new], new @ x, new @ earlier])

    return products


def _orthogonal(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - others @ (others.T @ vector)
    return vector


def principal_components(fit: DataFrame, mean: np.ndarray, count: int, variance: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(components as columns, their variances), largest first, for `count` rows of one vector each.

    `variance` is the total over all dimensions. Ends once the components are
    exact and the variance not yet found is too small to hold a larger one,
    after one pass over the rows per dimension at most.
    """
    width, random = len(mean), np.random.default_rng(11)
    rights = lefts = backs = np.zeros((width, 0))  # v, w and the product of X w with X
    right, largest = random.standard_normal(width), 0.0
    while True:
        right = _orthogonal(right / np.linalg.norm(right), rights)
        right /= np.linalg.norm(right)
        along = backs.T @ right
        sums = _sums(fit, mean, _products(right, lefts, along)) / count
        squared, back, rest = sums[0], sums[1 : width + 1], sums[width + 1 :]
        # `rest` is what rounding left along the earlier vectors.
        length = np.sqrt(max(squared - rest @ rest, 0.0))
        largest = max(largest, length)
        scale = 1 / length if length > EXACT * width * largest else 0.0
        rights = np.column_stack([rights, right])
        lefts = np.column_stack([lefts, (right - lefts @ (along + rest)) * scale])
        backs = np.column_stack([backs, (back - backs @ rest) * scale])

        own_left, deviations, own_right = np.linalg.svd(backs.T @ rights)
        right = _orthogonal(backs[:, -1], rights)
        next_length = np.linalg.norm(right)
        exact = next_length * np.abs(own_left[-1, :wanted]).max() <= EXACT * deviations[0]
        found = len(deviations) >= wanted and variance - (deviations**2).sum() < deviations[wanted - 1] ** 2
        if len(deviations) == width or exact and found:
            kept = deviations[:wanted] > EXACT * width * deviations[0]
            return (rights @ own_right.T)[:, :wanted][:, kept], deviations[:wanted][kept] ** 2
        if next_length <= EXACT * width * largest:
            # X leads no further from here: go on in a new direction.
            right = random.standard_normal(width)


def _whitened(count: int, total: list[int], mean: np.ndarray, axes: np.ndarray) -> Callable:
    def whitened(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            x = _matrix(column, len(mean))
            largest = count * int(np.abs(x).max(initial=0)) + max(map(abs, total))
            kind = np.int64 if len(mean) * largest**2 < 2**63 else object
            deviation = ((x.astype(kind) * count - np.array(total, kind)) ** 2).sum(axis=1)
            ends = np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1]
            values = pa.ListArray.from_arrays(pa.array(ends), pa.array(((x - mean) @ axes).ravel()))
            yield pa.StructArray.from_arrays([pa.array(map(str, deviation.tolist()), pa.string()), values], ["deviation", "whitened"])

    return whitened


def whiten(vectors: DataFrame, components: int = 4, vector: str = "embedding") -> DataFrame:
    """The rows of `vectors`, once for each of their first principal components, with the columns ADDED.

    Entries count in whole steps x = floor(256 c). n distinct vectors x, each
    once, have the mean m and the covariance V (divisor n). `component`
    numbers V's unit eigenvectors from 1 by falling eigenvalue e; `whitened`
    is x - m along it over sqrt(e), `explained` is e over V's trace, and
    `deviation` is the exact square of n (x - m). `identity_error` is the
    largest entry of the covariance of `whitened` less the identity.

    Rows whose vector is null, empty, has null or non-finite entries or
    another length than most are left out, and so are components without
    variance: one distinct vector gives no rows. Columns of `vectors` named
    like added ones are replaced.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))) & (F.size(vector) > 0)
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))
    kept = [c for c in vectors.columns if c not in ADDED]
    rows = vectors.where(usable).select(F.struct(*kept).alias("row"), steps.alias("x"))
    fit = materialize(rows.select("x").distinct())
    by_place = fit.select(F.size("x").alias("width"), F.posexplode("x")).groupBy("width", "pos")
    value = F.col("col").cast("decimal(38,0)")
    sums = by_place.agg(F.count("*").alias("n"), F.sum(value).alias("sum"), F.sum(F.col("col").cast("double") ** 2).alias("squares")).collect()
    schema = "deviation string, whitened array<double>"
    count, width = max(((r.n, r.width) for r in sums), default=(1, 1))
    sums = sorted((r for r in sums if r.width == width), key=lambda r: r.pos)
    total = [int(r["sum"]) for r in sums] or [0]
    mean = np.array([t / count for t in total])
    # Small tables are read by few tasks in each pass.
    fit = fit.where(F.size("x") == width).coalesce(-(-count * width // ENTRIES))
    variance = float(np.sum(_sums(fit, mean, lambda x: np.array([(x**2).sum()])))) / count
    axes, own = principal_components(fit, mean, count, variance, components) if variance else (np.zeros((len(mean), 0)), np.zeros(0))
    axes = axes / np.sqrt(own)

    def squares(x: np.ndarray) -> np.ndarray:
        y = x @ axes
        return np.concatenate([(y.T @ y).ravel(), y.sum(axis=0)])

    error = 0.0
    if len(own):
        found = _sums(fit, mean, squares) / count
        middle = found[len(own) ** 2 :]
        error = float(np.abs(found[: len(own) ** 2].reshape(len(own), -1) - np.outer(middle, middle) - np.eye(len(own))).max())
    placed = rows.where(F.size("x") == width).withColumn("found", F.arrow_udf(_whitened(count, total, mean, axes), schema)("x"))
    placed = placed.select("row.*", F.lit(count).cast("long").alias("n"), F.col("found.deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("found.whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(e / variance)) for e in own]) if len(own) else F.array(F.lit(None).cast("double"))
    return placed.select(
        *kept, "n", (F.col("place") + 1).alias("component"), "deviation", "whitened", explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")
    )
