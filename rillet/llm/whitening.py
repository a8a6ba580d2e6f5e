"""Whiten embeddings with the principal components that Golub-Kahan-Lanczos bidiagonalisation finds.

Let X be the centred rows.  From a few orthonormal directions V the method alternates between XV and XᵀU, makes each
result orthogonal to all before, and so turns X into a small block-bidiagonal matrix B = UᵀXV, whose singular values
and vectors lead to the components.  Only the rows are distributed: U is never stored, since U = XW for a small W, and
one pass over the rows gives both products.  A block of directions at a time needs few passes and finds equal
eigenvalues too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet._shipping import ship_package
from rillet.session import run_dir

TINY = 1e-13  # of the largest value: what rounding leaves of zero


class Whitening(NamedTuple):
    n: int  # vectors of the fit
    sums: np.ndarray  # of each dimension, exact
    components: np.ndarray  # a column each, by falling eigenvalue
    eigenvalues: np.ndarray
    explained: np.ndarray  # share of the whole variance
    identity_error: float  # largest entry of the whitened covariance minus the identity


def fixed_point(vector: str, scale: int, offset: int) -> Column:
    """``floor(scale * entry) + offset`` for each entry."""
    return F.transform(vector, lambda c: F.floor(scale * c.cast("double")) + offset)


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return rows.where((F.size(vector) > 0) & ~F.exists(vector, bad))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def add_up(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """The sum of ``of(x)`` over all batches of whole vectors ``x``.  Tasks add first, and then 32 tasks add their sums."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                part = np.frombuffer(value.as_buffer(), kind)
                total = part.copy() if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    sums = rows.mapInArrow(each, "total binary").repartition(32).mapInArrow(merge, "total binary").collect()
    return sum(np.frombuffer(row.total, kind) for row in sums)


def orthonormal(new: np.ndarray, old: np.ndarray, floor: float) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns ``old``; parts up to ``floor`` are dropped."""
    for _ in range(2):
        new = new - old @ (old.T @ new)
    left, size, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, size > floor]
    return np.linalg.qr(left - old @ (old.T @ left))[0] if left.shape[1] else left


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, norm: float, wanted: int, block: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X (``size`` columns, squared Frobenius norm ``norm``) and their right vectors.

    ``product(Z)`` gives Xᵀ(XZ).  Both bases are kept orthogonal to all their earlier blocks.  The search ends when the
    wanted vectors hold to rounding, at the latest when the basis is complete.
    """
    rng, top = np.random.default_rng(seed), np.sqrt(norm)
    right = np.empty((size, 0))
    left, back = np.empty((size, 0)), np.empty((size, 0))  # W and XᵀU, where U = XW is orthonormal
    new = np.empty((size, 0))
    while True:
        width = min(block, size - right.shape[1])
        if new.shape[1] < width:  # the start, or nothing new in some directions
            fresh = rng.standard_normal((size, width - new.shape[1]))
            new = np.hstack([new, orthonormal(fresh, np.hstack([right, new]), 1e-8)])
        right = np.hstack([right, new])
        ahead = new - left @ (back.T @ new)
        both = product(ahead)
        again = left.T @ both
        ahead, both = ahead - left @ again, both - back @ again
        square = ahead.T @ both
        length, turn = np.linalg.eigh((square + square.T) / 2)
        some = length > norm * TINY
        scale = turn[:, some] / np.sqrt(length[some])
        left, back = np.hstack([left, ahead @ scale]), np.hstack([back, both @ scale])
        small = back.T @ right
        _, values, vectors = np.linalg.svd(small, full_matrices=True)
        count = min(wanted, len(values))
        values, found = values[:count], right @ vectors[:count].T
        rest = back @ (small @ vectors[:count].T) - found * values**2
        if right.shape[1] == size or (count == wanted and np.abs(rest).max() <= TINY * norm):
            return values, found
        new = orthonormal(both @ scale, right, top * TINY)[:, : size - right.shape[1]]


def fit(vectors: DataFrame, count: int = 16, block: int = 16) -> Whitening | None:
    """Fit on the vectors of the only column, arrays of whole numbers of equal length, as often as they occur.

    None if the vectors don't differ.  Directions without variance give no component.
    """
    ship_package()
    first = vectors.first()
    if first is None:
        return None
    size = len(first[0])
    sums = add_up(vectors, lambda x: np.append(x.sum(0), len(x)), np.int64)
    n, sums = int(sums[-1]), sums[:-1]
    centred = lambda x: (n * x - sums) / n
    norm = float(add_up(vectors, lambda x: np.array([(centred(x) ** 2).sum()]))[0])
    if norm == 0:
        return None

    def product(directions: np.ndarray) -> np.ndarray:
        def run(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return (x.T @ (x @ directions)).ravel()

        return add_up(vectors, run).reshape(size, -1)

    values, components = bidiagonalise(product, size, norm, min(count, size), min(block, size))
    there = values**2 > norm * TINY
    eigenvalues, components = values[there] ** 2 / n, components[:, there]
    scaled = components / np.sqrt(eigenvalues)

    def covariance(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ scaled
        return (white.T @ white).ravel()

    error = add_up(vectors, covariance).reshape(len(eigenvalues), -1) / n - np.eye(len(eigenvalues))
    return Whitening(n, sums, components, eigenvalues, eigenvalues * n / norm, float(np.abs(error).max()))


def transform(rows: DataFrame, key: str, vector: str, model: Whitening) -> DataFrame:
    """``key``, ``component`` (from 1), ``whitened`` and ``deviation``, a row for each vector and component.

    ``deviation`` is the sum over all dimensions of (n * x - sum)², exact while it fits into 64 bits.
    """
    ship_package()
    n, sums, scaled = model.n, model.sums, model.components / np.sqrt(model.eigenvalues)
    count = scaled.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apart = n * matrix(batch.column(1)) - sums
                own = np.repeat(np.arange(len(batch)), count)
                component = np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))
                columns = [batch.column(0).take(pa.array(own)), component, (apart / n @ scaled).ravel(), (apart**2).sum(1)[own]]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=[key, "component", "whitened", "deviation"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, vector).mapInArrow(run, f"{key} {kind}, component int, whitened double, deviation long")


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whitened coordinates of all usable vectors, with what the components explain.

    Entries are first rounded down to steps of 1 / ``scale``.  Each distinct vector counts once in the fit, so copies
    don't bend it.  Left out are vectors that are null or empty, hold a null or non-finite entry, or have another length
    than most (the greatest of several most frequent lengths).  Rows with a null or repeated key stay.  If the vectors
    don't differ there are no components and no rows.

    Gives ``key``, ``component``, ``n`` (vectors of the fit), ``deviation``, ``whitened``, ``explained`` and
    ``identity_error``.
    """
    spark = rows.sparkSession
    path = run_dir(spark, "vectors")
    kept = usable(rows.select(F.col(key).alias("id"), F.col(vector).alias("given")), "given")
    kept.select("id", fixed_point("given", scale, offset).alias("x")).write.parquet(f"{path}/all")
    kept = spark.read.parquet(f"{path}/all")
    length = kept.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kept = kept.where(F.size("x") == (length["length"] if length else 0))
    kept.select("x").distinct().write.parquet(f"{path}/distinct")
    model = fit(spark.read.parquet(f"{path}/distinct"), count)
    if model is None:
        kind = rows.schema[key].dataType.simpleString()
        return spark.createDataFrame([], f"{key} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.element_at(F.array(*map(F.lit, model.explained.tolist())), F.col("component"))
    white = transform(kept, "id", "x", model)
    return white.select(F.col("id").alias(key), "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
