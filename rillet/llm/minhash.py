"""Near-duplicate documents by DartMinHash signatures and banded joins.

Each element of a weighted set owns a strip as wide as its weight.  Hashed darts fall on all strips at the same rate,
each with a rank and a coordinate of the signature; a coordinate keeps its dart of lowest rank.  Two sets agree in a
coordinate with the probability of their weighted Jaccard similarity.  Darts are thrown only up to the rank at which
every coordinate can be expected to be hit, so long texts cost little more than reading them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet._shipping import ship_package
from rillet.llm.components import connected
from rillet.llm.text import GOLDEN, alphanumeric_table, binary_rows, lower_table, mix, shingles, slices, span_hashes, whole_groups, word_spans
from rillet.session import shared_dir


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from hashes."""
    return ((hashes >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(elements: np.ndarray, weights: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """A row of ``size`` ranks for each of ``n_rows`` weighted sets; infinite throughout for a set without weight.

    ``elements`` are 64-bit hashes, each with its weight and set; within a set an element may be repeated, which counts
    once for equal weights.  Strips are cut into cells of width 1, and the darts of a cell arrive at the rate of 1.
    """
    cells = np.ceil(weights).astype(np.int64)
    depth = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    cell = mix(np.repeat(elements, cells) + depth.astype(np.uint64) * GOLDEN)
    width, row = np.minimum(1.0, np.repeat(weights, cells) - depth), np.repeat(rows, cells)
    total = np.bincount(row, width, n_rows)
    ranks = np.full(n_rows * size, np.inf)
    reach = size * (np.log(size) + 2) / np.maximum(total, 1e-300)
    left = np.arange(len(cell))
    while len(left):
        alive, rank, dart = left, np.zeros(len(left)), 0
        while len(alive):
            dart += 1
            hit = mix(cell[alive] ^ mix(np.array([dart], np.uint64)))
            rank = rank - np.log(uniform(hit))
            near = rank < reach[row[alive]]
            alive, rank, hit = alive[near], rank[near], mix(hit[near])
            inside = uniform(mix(hit + GOLDEN)) < width[alive]
            np.minimum.at(ranks, row[alive][inside] * size + (hit[inside] % np.uint64(size)).astype(np.int64), rank[inside])
        missed = np.isinf(ranks.reshape(n_rows, size)).any(1)
        reach = reach * 2  # a coordinate without a dart: those sets throw further
        left = left[missed[row[left]]]
    return ranks.reshape(n_rows, size)


def text_shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Word shingles of rows of text in lower case, punctuation left out, and the row of each."""
    data = lower_table()[data]
    starts, ends, first = word_spans(data, offsets, alphanumeric_table())
    found, at = shingles(span_hashes(data, starts, ends), first, words)
    return found, np.searchsorted(first, at, "right") - 1


def sign(docs: DataFrame, key: str, text: str, words: int, bands: int, rows: int) -> DataFrame:
    """``id``, ``copy`` (equal for equal texts) and ``bands``, a hash of each band of the signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                n = len(offsets) - 1
                found, own = text_shingles(data, offsets, words)
                ranks = signatures(found, np.ones(len(found)), own, n, bands * rows).view(np.uint64).reshape(n, bands, rows)
                total = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands))
                for i in range(rows):
                    total = mix(total * GOLDEN + ranks[:, :, i])
                flat = pa.array(total.ravel().view(np.int64))
                some = np.bincount(own, minlength=n) > 0  # a text without words resembles none
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), flat)
                lists = pa.array([None], lists.type).take(pa.array(np.zeros(n, np.int64))) if not some.any() else lists.take(pa.array(np.where(some, np.arange(n), -1), mask=~some))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), batch.column(2).slice(row, n), lists], names=["id", "copy", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.where(F.col(key).isNotNull()).select(key, text, F.md5(F.coalesce(text, F.lit(""))).alias("copy")).mapInArrow(run, f"id {kind}, copy string, bands array<long>")


def shingle_sets(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``id`` and ``shingles``, a text's distinct shingle hashes in order, 4 bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                n = len(offsets) - 1
                found, own = text_shingles(data, offsets, words)
                both = np.unique(own.astype(np.uint64) << np.uint64(32) | found >> np.uint64(32))
                first = np.searchsorted(both, np.arange(n + 1, dtype=np.uint64) << np.uint64(32))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), binary_rows(both.astype(np.uint32), first)], names=["id", "shingles"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"id {kind}, shingles binary")


def similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``id``, ``pivot`` whose sets have at least this Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(value.as_buffer(), np.uint32) for value in (x, y))
                low, high = sorted((len(x), len(y)))
                shared = 0
                if low >= threshold * high:
                    both = np.concatenate([x, y])
                    both.sort(kind="stable")  # merges the two runs
                    shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(shared >= threshold * (low + high - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"_{name}"))
    kind = pairs.schema["id"].dataType.simpleString()
    both = pairs.join(side("id"), "id").join(side("pivot"), "pivot")
    return both.select("id", "pivot", "_id", "_pivot").mapInArrow(run, f"id {kind}, pivot {kind}")


def spanning_links(values: np.ndarray, first: np.ndarray, label: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links from the sets after the first ``len(label)`` ones to those, by Jaccard similarity.

    ``values`` holds the elements of all sets, set i those from ``first[i]`` to ``first[i + 1]``.  Sets of equal
    ``label`` are known to be connected, and a set is linked to one of each label only, which connects these too.
    """
    sizes, others = np.diff(first), len(label)
    there = values[: first[others]]
    order = np.argsort(there, kind="stable")
    ranked, whose, links = there[order], np.repeat(np.arange(others), sizes[:others])[order], []
    for i in range(others, len(sizes)):
        mine = values[first[i] : first[i + 1]]
        low = np.searchsorted(ranked, mine)
        count = np.searchsorted(ranked, mine, "right") - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(whose[at], minlength=others)
        near = np.flatnonzero(shared >= threshold * (sizes[:others] + sizes[i] - shared))
        if len(near):
            labels, one = np.unique(label[near], return_index=True)
            links += [(i, j) for j in near[one].tolist()]
            if len(labels) > 1:
                label[np.isin(label, labels)] = labels[0]
    return links


def within_buckets(members: DataFrame, sets: DataFrame, threshold: float, block: int = 1024) -> DataFrame:
    """Links of the texts that aren't ``matched`` to any text of their ``bucket``.

    Each pair of blocks of a bucket's texts meets in one place.  Pairs are never rows: a task compares the sets
    themselves and returns only links that connect something new.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, ["bucket", "low", "high"]):
            ids, found = table["id"].combine_chunks(), []
            asking, matched = (table[name].to_numpy() for name in ("asking", "matched"))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                others = end - start - int(asking[start:end].sum())
                if 0 < others < end - start:
                    own = [np.frombuffer(value.as_buffer(), np.uint32) for value in table["shingles"][start:end]]
                    label = np.where(matched[start : start + others], 0, np.arange(1, others + 1))
                    found += [(start + i, start + j) for i, j in spanning_links(np.concatenate(own), np.cumsum([0, *map(len, own)]), label, threshold)]
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["id", "pivot"])

    blocks = lambda n: F.floor(n / block).cast("int") + 1
    counts = members.groupBy("bucket").agg(F.count_if(~F.col("matched")).alias("n"), blocks(F.count("*")).alias("highs")).where("n > 0")
    open_ = members.join(counts.select("bucket", blocks(F.col("n")).alias("lows"), "highs"), "bucket")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    place = lambda low, high, asking: F.struct(low.alias("low"), high.alias("high"), F.lit(asking).alias("asking"))
    places = F.transform(every("lows"), lambda low: place(low, own("highs"), False))
    places = F.when(F.col("matched"), places).otherwise(F.concat(places, F.transform(every("highs"), lambda high: place(own("lows"), high, True))))
    dealt = open_.select("bucket", "id", "matched", F.inline(places)).join(sets, "id")
    kind = sets.schema["id"].dataType.simpleString()
    return dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "asking", "id").mapInArrow(run, f"id {kind}, pivot {kind}")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, words: int = 5, bands: int = 14, rows: int = 4) -> DataFrame:
    """``key``, ``class_id`` (the smallest key of its class) and ``copies`` (documents in the class), a row for each key.

    Texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of ``threshold`` or more, and
    classes are the connected components.  Equal texts, empty and null ones among them, are always of one class.  Rows
    with a null key are left out, and rows that share a key are one document.

    Texts that agree in a band meet in a bucket: at a similarity of 0.8, 14 bands of 4 ranks miss 6 pairs in 10,000.
    A bucket's texts are compared with its pivot, the one that shares most buckets with others, as the
    source of many copies does.  Those that don't resemble it are then compared with all
    others of the bucket.
    """
    ship_package()
    shared_dir(docs.sparkSession)
    signed = sign(docs, key, text, words, bands, rows).checkpoint()
    texts = signed.groupBy("copy").agg(F.min(F.struct("id", "bands")).alias("first"))
    members = texts.select("first.id", F.explode("first.bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(crowded, "bucket").checkpoint()
    near = members.groupBy("id").agg(F.sum("n").alias("met")).checkpoint()
    left = members.select("bucket", "id").join(near, "id")
    sets = shingle_sets(docs.join(near.select(F.col("id").alias(key)), key, "left_semi").dropDuplicates([key]), key, text, words).checkpoint()

    pivot = left.groupBy("bucket").agg(F.max(F.struct("met", "id")).alias("best")).select("bucket", F.col("best.id").alias("pivot"), F.col("best.met").alias("met"))
    meet = left.select("bucket", "id").join(pivot, "bucket").where("id <> pivot").checkpoint()
    pairs = meet.groupBy("id", "pivot").agg(F.first("met").alias("met"))
    # Most texts resemble their foremost pivot, and pairs that it already connects need no look.
    foremost = pairs.groupBy("id").agg(F.max(F.struct("met", "pivot")).alias("best")).select("id", "best.pivot")
    star = similar(foremost, sets, threshold).checkpoint()
    through = lambda name: star.select(F.col("id").alias(name), F.col("pivot").alias(f"_{name}"))
    looked = pairs.select("id", "pivot").join(through("id"), "id", "left").join(through("pivot"), "pivot", "left")
    looked = looked.select("id", "pivot", (F.coalesce("_id", "id") == F.coalesce("_pivot", "pivot")).alias("connected")).checkpoint()
    found = similar(looked.where("not connected").select("id", "pivot"), sets, threshold).checkpoint()
    matched = looked.where("connected").select("id", "pivot").unionAll(found)
    known = meet.join(matched.withColumn("matched", F.lit(True)), ["id", "pivot"], "left").select("bucket", "id", F.coalesce("matched", F.lit(False)).alias("matched"))
    known = known.unionAll(pivot.select("bucket", F.col("pivot").alias("id"), F.lit(True))).checkpoint()
    links = star.unionAll(found).unionAll(within_buckets(known, sets, threshold))

    copies = signed.groupBy("copy").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    roots = connected(links.select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    copies = copies.join(roots, "id", "left").select("copy", "n", F.coalesce("root", "id").alias("class_id")).checkpoint()
    sizes = copies.groupBy("class_id").agg(F.sum("n").alias("copies"))
    classes = copies.select("copy", "class_id").join(sizes, "class_id")
    return signed.select(F.col("id").alias(key), "copy").join(classes, "copy").select(key, "class_id", "copies").dropDuplicates([key])
