"""Exact top-k search by inner product of integer vectors: exhaustive term-at-a-time accumulation.

A vector's terms are its positions with a non-zero weight.  Queries and rows are dealt into blocks, and each pair of
blocks meets in one task group.  There every term's posting list scatters weight times query weight into a dense array
of scores; each query keeps its k best rows of the block, and a ranked window merges the blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet._shipping import ship_package


def usable(vector: str) -> Column:
    """True for vectors that have components, all of them finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def quantize(vectors: DataFrame, scale: int = 256, vector: str = "embedding") -> DataFrame:
    """Replace each component x by the integer floor(scale * x); vectors that aren't usable are left out."""
    return vectors.where(usable(vector)).withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, highest first, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        room = k - len(above)
        if len(level) > room:
            level = level[np.argpartition(ids[level], room - 1)[:room]]
        at = np.concatenate([above, level])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))]


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    sizes = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def search(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", block: int = 16384) -> DataFrame:
    """For each row that meets ``queries``, its k rows of highest inner product, its own left out.

    ``vector`` holds arrays of long; a shorter one counts as filled up with zeros.  Gives query_id, rank (from 1),
    ``key`` and score, ties to the smaller key; fewer than k rows if there are no more.  Rows with a null key or vector
    take no part; a repeated key counts as often as it stands there.
    """
    ship_package()
    vectors = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("v"), F.coalesce(queries, F.lit(False)).alias("q"))
    rows, asked = vectors.agg(F.count("*"), F.count_if("q")).first()
    row_blocks, query_blocks = rows // block + 1, asked // block + 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    row = vectors.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int").alias("r"), numbers(query_blocks).alias("b"))
    query = vectors.where("q").select("id", "v", numbers(row_blocks).alias("r"), F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("b"))

    def accumulate(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [], [], []
        if len(queries) and len(rows):
            width = max(max(t["v"].combine_chunks().value_lengths().to_numpy()) for t in (queries, rows))
            asked, weights = matrix(queries["v"], width), matrix(rows["v"], width)
            asker, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
            postings = [(at, weights[at, term][:, None]) for term in range(width) if len(at := np.flatnonzero(weights[:, term]))]
            terms = [term for term in range(width) if weights[:, term].any()]
            for low in range(0, len(asked), 32):
                some = asked[low : low + 32]
                scores = np.zeros((len(ids), len(some)), np.int64)
                for term, (at, weight) in zip(terms, postings):
                    if len(at) == len(ids):
                        scores += weight * some[:, term]
                    elif some[:, term].any():
                        scores[at] += weight * some[:, term]
                for own, column in zip(asker[low : low + 32], np.ascontiguousarray(scores.T)):
                    at = best(column, ids, k + 1)
                    others = ids != own
                    at = at[others[at]][:k] if others[at].sum() >= min(k, others.sum()) else np.flatnonzero(others)[best(column[others], ids[others], k)]
                    for values, add in zip(found, (np.full(len(at), own), ids[at], column[at])):
                        values.append(add)
        flat = [np.concatenate(x) if x else np.empty(0, np.int64) for x in found]
        return pa.table([pa.array(x, pa.int64()) for x in flat], names=["query_id", key, "score"])

    near = query.groupBy("r", "b").cogroup(row.groupBy("r", "b")).applyInArrow(accumulate, f"query_id long, {key} long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return near.select("query_id", F.row_number().over(order).alias("rank"), key, "score").where(F.col("rank") <= k)
