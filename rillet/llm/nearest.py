"""Approximate nearest neighbours by inner product: inverted lists read by an adaptive dimension scan.

K-means centres, fitted on a bounded sample, cut all vectors into lists, and a query reads the lists nearest to it.
Within a list the vectors are rotated at random, which spreads their length evenly over the dimensions, and compared in
blocks of columns: once a candidate's partial distance is too large, by a hypothesis test, for it to end among the k
nearest, it is abandoned.  What remains is scored exactly on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet._shipping import ship_package
from rillet.llm.topk import best, usable


def rotation(width: int, seed: int = 1) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]


def kmeans(sample: np.ndarray, centres: int, rounds: int = 10, seed: int = 2) -> np.ndarray:
    """Centres of a sample; one that loses all its vectors stays where it was."""
    found = sample[np.random.default_rng(seed).permutation(len(sample))[:centres]].copy()
    for _ in range(rounds):
        near = np.concatenate([(part @ found.T - (found**2).sum(1) / 2).argmax(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(found)
        np.add.at(sums, near, sample)
        counts = np.bincount(near, minlength=len(found))
        found[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return found


def scan(queries: np.ndarray, rows: np.ndarray, alive: np.ndarray, limit: np.ndarray, block: int, surety: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and row whose distance may be at most the query's ``limit``, read in blocks of columns.

    ``alive`` marks the pairs to look at.  After d of D rotated dimensions a pair stays while
    partial distance * D / d <= limit * (1 + surety / sqrt(d)) ** 2.  While most pairs are left, a block is one matrix
    product; once few are, only theirs is read.
    """
    width, pairs = rows.shape[1], None
    partial = np.zeros(alive.shape, np.float32)
    for low in range(0, width, block):
        seen = min(low + block, width)
        slack = (1 + surety / np.sqrt(seen)) ** 2 if seen < width else 1 + 1e-5  # the last test allows for rounding
        most = (limit * (seen / width * slack) + 1e-5).astype(np.float32)
        x, y = queries[:, low:seen], rows[:, low:seen]
        if pairs is None:
            partial += (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T
            alive &= partial <= most[:, None]
            if np.count_nonzero(alive) < alive.size / 16:
                pairs = np.nonzero(alive)
                partial = partial[pairs]
        else:
            partial += ((x[pairs[0]] - y[pairs[1]]) ** 2).sum(1)
            stay = partial <= most[pairs[0]]
            pairs, partial = (pairs[0][stay], pairs[1][stay]), partial[stay]
    return pairs or np.nonzero(alive)


def search(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", probe: float = 0.65, sample: int = 50_000, group: int = 8192, surety: float = 2.1) -> DataFrame:
    """For each row that meets ``queries``, its k nearest found by inner product, its own left out.

    Gives query_id, rank (from 1), ``key`` and score (double, on the original vectors), ties to the smaller key.
    Vectors that are null, zero, hold null or non-finite components, or differ in length from most, take no part; nor
    do rows with a null key.  ``sample`` bounds the vectors that centres are fitted on; every vector is indexed.
    ``probe`` is the share of the lists that a query reads, of which it reads 16 at least: 0.65 finds 95 % even where vectors form no clusters.

    Inner products become distances by one more dimension: sqrt(M^2 - |x|^2) for a row, M the greatest norm, and 0 for
    a query.
    """
    ship_package()
    spark = vectors.sparkSession
    norm = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    good = vectors.where(F.col(key).isNotNull() & usable(vector)).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), norm.alias("n"), F.coalesce(queries, F.lit(False)).alias("q")).where("n > 0")
    sizes = good.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("c"), F.max("n").alias("n")).orderBy(F.desc("c"), "d").first()
    schema = f"query_id long, {key} long, score double"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    ranked = lambda near: near.select("query_id", F.row_number().over(order).alias("rank"), key, "score").where(F.col("rank") <= k)
    if sizes is None:
        return ranked(spark.createDataFrame([], schema))
    width, rows, longest = sizes
    good = good.where(F.size("v") == width)

    taken = good.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1, sample / rows))).select("v", "n").limit(2 * sample).toArrow()
    if not len(taken):
        taken = good.select("v", "n").limit(sample).toArrow()
    points = taken["v"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    points = np.column_stack([points, np.sqrt(np.maximum(longest - taken["n"].to_numpy(), 0))])
    lists = max(1, min(1024, int(np.sqrt(rows)), len(points)))
    centres = kmeans(points, lists)
    shared = spark.sparkContext.broadcast((centres, rotation(width + 1)))  # at most 1024 centres
    probes = min(lists, max(16, int(np.ceil(lists * probe))))

    def lifted(vectors: pa.Array, asked: bool) -> tuple[np.ndarray, np.ndarray]:
        flat = vectors.flatten().to_numpy().reshape(-1, width)
        return flat, np.column_stack([flat, np.zeros(len(flat)) if asked else np.sqrt(np.maximum(longest - (flat**2).sum(1), 0))])

    def index(batches):
        centres = shared.value[0]
        for batch in batches:
            far = (centres**2).sum(1) - 2 * lifted(batch["v"], False)[1] @ centres.T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far.argmin(1), pa.int32())], names=["id", "v", "list"])

    indexed = good.select("id", "v").mapInArrow(index, "id long, v array<double>, list int")
    sizes = np.zeros(lists, np.int64)
    for each, n in indexed.groupBy("list").count().collect():  # a row a list
        sizes[each] = n
    # Small lists share a part of about ``group`` rows; one that may hold a third of all vectors is dealt over many.
    parts = -(-sizes // group)
    small = np.cumsum(np.where(parts > 1, 0, sizes)) // group
    start = np.where(parts > 1, small.max() + 1 + np.cumsum(np.where(parts > 1, parts, 0)) - parts, small)
    parts = np.maximum(parts, 1)
    blocks = good.where("q").count() // 32768 + 1

    def visit(batches):
        centres = shared.value[0]
        for batch in batches:
            for low in range(0, len(batch), 1024):
                some = batch.slice(low, 1024)
                far = (centres**2).sum(1) - 2 * lifted(some["v"], True)[1] @ centres.T
                near = np.sort(np.argpartition(far, probes - 1, axis=1)[:, :probes], axis=1)
                at, part, own = [], [], []
                for i, row in enumerate(near):
                    met: dict[int, list[int]] = {}
                    for each in row.tolist():
                        for p in range(start[each], start[each] + parts[each]):
                            met.setdefault(p, []).append(each)
                    at += [i] * len(met)
                    part += met
                    own += met.values()
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(at)) for c in some.columns), pa.array(part, pa.int32()), pa.array(own, pa.list_(pa.int32()))], names=["id", "v", "part", "lists"])

    first, number = (F.array(*(F.lit(int(x)) for x in values)) for values in (start, parts))
    spread = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    row = indexed.select("id", "v", "list", (first[F.col("list")] + spread(number[F.col("list")])).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b"))
    query = good.where("q").select("id", "v").mapInArrow(visit, "id long, v array<double>, part int, lists array<int>").withColumn("b", spread(F.lit(blocks)))

    def read(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        if len(queries) and len(rows):
            turn, ids, asker, own = shared.value[1], rows["id"].to_numpy(), queries["id"].to_numpy(), rows["list"].to_numpy()
            exact, turned = lifted(rows["v"].combine_chunks(), False)
            turned = (turned @ turn).astype(np.float32)
            some_rows = np.linspace(0, len(ids) - 1, min(len(ids), 1024)).astype(int)  # their whole distances give a first limit
            glance = turned[some_rows]
            wanted = queries["lists"].combine_chunks()
            for low in range(0, len(asker), 64):
                plain, asked = lifted(queries["v"].combine_chunks()[low : low + 64], True)
                asked = (asked @ turn).astype(np.float32)
                reads = np.zeros((len(asked), lists), bool)
                some = wanted[low : low + 64]
                reads[np.repeat(np.arange(len(asked)), some.value_lengths()), some.flatten()] = True
                reads = reads[:, own]
                far = np.where(reads[:, some_rows], (asked**2).sum(1)[:, None] + (glance**2).sum(1) - 2 * asked @ glance.T, np.inf)
                limit = np.partition(far, k, axis=1)[:, k] if len(glance) > k else np.full(len(asked), np.inf)  # k + 1: one may be the query
                who, at = scan(asked, turned, reads, limit, 16, surety)
                cuts = np.searchsorted(who, np.arange(len(asked) + 1))
                for i, me in enumerate(asker[low : low + 64]):
                    mine = np.union1d(at[cuts[i] : cuts[i + 1]], some_rows[far[i] <= min(limit[i], np.finfo(np.float32).max)])
                    mine = mine[ids[mine] != me]
                    score = (exact[mine] * plain[i]).sum(1)
                    top = best(score, ids[mine], k)
                    for values, add in zip(found, (np.full(len(top), me), ids[mine][top], score[top])):
                        values.append(add)
        return pa.table([pa.array(np.concatenate(x)) for x in found], names=["query_id", key, "score"])

    near = query.groupBy("part", "b").cogroup(row.groupBy("part", "b")).applyInArrow(read, schema)
    return ranked(near)
