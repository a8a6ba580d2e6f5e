"""An exact join of documents whose sets of word n-grams have a high Jaccard similarity.

One minus that similarity is a distance for which the triangle inequality holds, so pivots can divide the work:

1. Linked sets agree in most elements, so they share some of the first few in any fixed order.  A set that shares fewer
   than it would have to is linked with nothing.  The others that share an element form a region around a pivot, and
   each set's distance to its pivot is measured.  Elements that very many documents have stand last in the order, where
   they bring few sets together.
2. Sets within the linking distance of their pivot are linked with it, and through it with each other.  Any other set
   can only be linked with sets whose distance to the pivot differs from its own by no more than that.  Regions are cut
   into rings of this width, and each such set is copied to the neighbouring rings.
3. Within a ring more pivots divide the sets by the nearest one.  A set near a border is copied to all cells whose pivot
   is at most two linking distances farther than its nearest one, and cells are joined in the same way until they are
   small or no longer shrink.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet._shipping import ship_package
from rillet.llm.components import connected
from rillet.llm.minhash import spanning_links
from rillet.llm.text import GOLDEN, binary_rows, lower_table, mix, nonspace_table, shingles, slices, span_hashes, whole_groups, word_spans
from rillet.session import run_dir, shared_dir

FREQUENT = 1 << 20  # elements with more than one in so many of all occurrences go last; there can't be more of them
SPARE = 20  # one element in so many is listed beyond those of which linked sets share one
CELL = 256  # sets that are joined without further pivots
PIVOTS = 8


def ngrams(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and the row of each.  Words are what white space divides, A-Z in lower case."""
    data = lower_table()[data]
    starts, ends, first = word_spans(data, offsets, nonspace_table())
    found, at = shingles(span_hashes(data, starts, ends), first, words)
    return found >> np.uint64(1), np.searchsorted(first, at, "right") - 1


def ordered_sets(found: np.ndarray, own: np.ndarray, rows: int, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct elements in rising order, and where rows start.  Those in ``last`` get the highest bit."""
    if len(last):
        found = found | (last[np.minimum(np.searchsorted(last, found), len(last) - 1)] == found).astype(np.uint64) << np.uint64(63)
    order = np.lexsort((found, own))
    found, own = found[order], own[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (own[1:] != own[:-1])
    return found[new], np.searchsorted(own[new], np.arange(rows + 1))


def frequent(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """Elements that many documents have, sorted.  The join is right with any others too, but slower."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                found, counts = np.unique(ngrams(data, offsets, words)[0], return_counts=True)
                some = counts > 3
                element, n = np.append(found[some].view(np.int64), -1), np.append(counts[some], counts.sum())  # -1: all
                yield pa.RecordBatch.from_arrays([pa.array(element), pa.array(n)], names=["element", "n"])

    path = run_dir(docs.sparkSession, "frequent")
    docs.select(text).mapInArrow(run, "element long, n long").groupBy("element").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    total = counts.where("element = -1").first()
    most = counts.where((F.col("element") >= 0) & (F.col("n") > (total.n if total else 0) / FREQUENT)).select("element").toArrow()
    return np.sort(most["element"].to_numpy()).view(np.uint64)


def outlines(docs: DataFrame, key: str, text: str, words: int, percent: int, last: Broadcast) -> DataFrame:
    """``id``, ``copy`` (equal for equal sets, null for an empty one), ``size``, ``first`` and ``least``.

    ``first`` has so many of a set's elements that it shares ``least`` of them with each linked set, whose own ``first``
    has them too.  There are none if only equal sets are linked.

    Let t be ``percent`` per cent of the size, rounded up.  Linked sets share t elements or more, so without the t - 1
    last ones each has a shared element left, and one more for each further element that is listed.  A linked set has at
    least t elements, so it lists t / ``SPARE`` further ones or more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                n = len(offsets) - 1
                values, first = ordered_sets(*ngrams(data, offsets, words), n, last.value)
                sizes = np.diff(first)
                total = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ salt), dtype=np.uint64)]) for salt in (np.uint64(0), GOLDEN)]
                copy = binary_rows(np.column_stack([t[first[1:]] - t[first[:-1]] for t in total]).ravel(), 2 * np.arange(n + 1))
                copy = copy.take(pa.array(np.arange(n), mask=sizes == 0))
                shared = -(-percent * sizes // 100)
                some = np.where(sizes * (100 - percent) < percent, 0, sizes - shared + 1 + sizes // SPARE)
                chosen = np.arange(len(values)) - np.repeat(first[:-1], sizes) < np.repeat(some, sizes)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(some)]).astype(np.int32)), pa.array(values[chosen].view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), copy, pa.array(sizes), lists, pa.array(1 + shared // SPARE)], names=["id", "copy", "size", "first", "least"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.where(F.col(key).isNotNull()).select(key, text).mapInArrow(run, f"id {kind}, copy binary, size long, first array<long>, least long")


def element_sets(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``id`` and ``elements``, the first 4 bytes of each in rising order.

    So two sets of 300 elements seem to share one too many once in millions of pairs, which matters only right below the
    limit.
    """
    none = np.empty(0, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                n = len(offsets) - 1
                values, first = ordered_sets(*ngrams(data, offsets, words), n, none)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), binary_rows((values >> np.uint64(31)).astype(np.uint32), first)], names=["id", "elements"])

    return docs.select(key, text).mapInArrow(run, f"id {docs.schema[key].dataType.simpleString()}, elements binary")


def distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``id``, ``pivot`` with ``shared`` and ``either``, the sizes of intersection and union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, either = [], []
            for x, y in zip(batch.column(2), batch.column(3)):
                both = np.concatenate([np.frombuffer(value.as_buffer(), np.uint32) for value in (x, y)])
                both.sort(kind="stable")  # merges the two runs
                shared.append(np.count_nonzero(both[1:] == both[:-1]))
                either.append(len(both) - shared[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shared, pa.int64()), pa.array(either, pa.int64())], names=["id", "pivot", "shared", "either"])

    kind = pairs.schema["id"].dataType.simpleString()
    # Columns keep their names until the sets are joined, so that both joins read one shuffle of them.
    both = pairs.alias("pair").join(sets.alias("one"), F.expr("pair.id = one.id")).join(sets.alias("other"), F.expr("pair.pivot = other.id"))
    return both.select("pair.id", "pair.pivot", F.col("one.elements").alias("_id"), F.col("other.elements").alias("_pivot")).mapInArrow(run, f"id {kind}, pivot {kind}, shared long, either long")


def join_region(sets: list[np.ndarray], others: int, label: np.ndarray, alike: float) -> list[tuple[int, int]]:
    """Links from the sets after the first ``others`` to those, by pivots.

    Sets of equal ``label`` are known to be connected, so one link to each label is enough.
    """
    values, first = np.concatenate(sets), np.cumsum([0, *map(len, sets)])
    if len(sets) > CELL:
        apart = []
        for pivot in np.linspace(0, len(sets) - 1, PIVOTS).astype(int):
            near = sets[pivot]
            shared = np.add.reduceat(near[np.minimum(np.searchsorted(near, values), len(near) - 1)] == values, first[:-1], dtype=np.int64)
            apart.append(1 - shared / (np.diff(first) + len(near) - shared))
        apart = np.array(apart)
        inside = apart <= apart.min(0) + 2 * (1 - alike) + 1e-9
        if inside.sum(1).max() < 0.7 * len(sets):
            found = []
            for cell in map(np.flatnonzero, inside):
                own = int(np.searchsorted(cell, others))
                if 0 < own < len(cell):
                    found += [(cell[i], cell[j]) for i, j in join_region([sets[i] for i in cell], own, label[cell[:own]], alike)]
            return found
    return spanning_links(values, first, label.copy(), alike)


def within_regions(members: DataFrame, sets: DataFrame, percent: int, block: int = 1024) -> DataFrame:
    """Links of the sets that aren't ``linked`` with their ``pivot`` to others of its region.

    A ring's sets are dealt in blocks, and each block that asks meets each block of others in one place.  Pairs are never
    rows: a task compares the sets and returns only links that connect something new.
    """
    alike = percent / 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, ["place"]):
            ids, found = table["id"].combine_chunks(), []
            asking, linked = (table[name].to_numpy() for name in ("asking", "linked"))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                others = end - start - int(asking[start:end].sum())
                if 0 < others < end - start:
                    own = [np.frombuffer(value.as_buffer(), np.uint32) for value in table["elements"][start:end]]
                    label = np.where(linked[start : start + others], 0, np.arange(1, others + 1))
                    found += [(start + i, start + j) for i, j in join_region(own, others, label, alike) if ids[start + int(i)] != ids[start + int(j)]]
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["id", "pivot"])

    members = members.withColumn("ring", F.expr(f"cast((either - shared) * 100 div (either * {100 - percent}) as int)"))
    there = members.select("pivot", "ring", "id", "linked", F.lit(False).alias("asking"), F.lit(0).alias("step"))
    asking = members.where("not linked").select("pivot", "ring", "id", "linked", F.lit(True).alias("asking"), F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("step"))
    both = there.unionByName(asking).withColumn("ring", F.col("ring") + F.col("step"))
    counts = both.groupBy("pivot", "ring").agg(F.count_if(F.col("asking")).alias("asked"), F.count_if(~F.col("asking")).alias("there"), F.count_if(F.col("step") != 0).alias("guests"))
    counts = counts.where("asked > 0 and there > 0 and there + guests > 1")  # not a set alone with itself
    counts = counts.select("pivot", "ring", *(F.expr(f"cast({n} div {block} as int)").alias(name) for n, name in (("asked", "lows"), ("there", "highs"))))
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n) + 1).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n))
    dealt = both.join(counts, ["pivot", "ring"])
    dealt = dealt.withColumn("low", F.explode(F.when(F.col("asking"), own("lows")).otherwise(every("lows"))))
    dealt = dealt.withColumn("high", F.explode(F.when(F.col("asking"), every("highs")).otherwise(own("highs"))))
    dealt = dealt.select(F.xxhash64("pivot", "ring", "low", "high").alias("place"), "id", "linked", "asking").join(sets, "id")
    kind = sets.schema["id"].dataType.simpleString()
    return dealt.repartition("place").sortWithinPartitions("place", "asking", "id").mapInArrow(run, f"id {kind}, pivot {kind}")


def of_each_element(members: DataFrame, total: Column, name: str) -> DataFrame:
    """The members with an aggregate of all rows of their ``element``.

    An element's rows meet in one task, but for those of frequent ones, which are summed up before they are joined.
    """
    often, seldom = members.where("element < 0"), members.where("element >= 0")  # the highest bit marks frequent ones
    totals = often.groupBy("element").agg(total.alias(name))
    return often.join(totals, "element").unionByName(seldom.withColumn(name, total.over(Window.partitionBy("element"))))


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """``key``, ``n_shingles`` (distinct n-grams) and ``component_id``, the smallest key that links lead to.

    Documents are linked if their sets of ``words``-word n-grams have at least ``percent`` per cent of their elements in
    common.  A text of fewer words has one n-gram of all of them.  Null texts and those without words have none and are
    linked with nothing.  Rows with a null key are left out; rows that share a key should be one document, and each has
    its row.
    """
    ship_package()
    spark = docs.sparkSession
    shared_dir(spark)
    path = run_dir(spark, "jaccard")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    last = spark.sparkContext.broadcast(frequent(docs, text, words))  # 8 MB at most
    outline = stored(outlines(docs, key, text, words, percent, last), "outlines")
    texts = outline.where("copy is not null").groupBy("copy").agg(F.min(F.struct("id", "first")).alias("one"))
    members = of_each_element(texts.select("one.id", F.explode("one.first").alias("element")), F.count("*"), "n").where("n > 1")
    least, own = outline.where("copy is not null").groupBy("id").agg(F.first("least").alias("least")), Window.partitionBy("id")
    members = members.join(least, "id").select("id", "element", "least", F.sum("n").over(own).alias("met"), F.count("*").over(own).alias("shared"))
    members = stored(members.where("shared >= least").select("id", "element", "met", F.expr("(least - 1) div 2 as spare")), "members")

    # The set that shares most with others, as the source of many copies does, is an element's pivot.
    pivots = of_each_element(members, F.max(F.struct("met", "id")), "best").select("id", "spare", F.col("best.id").alias("pivot"))
    pairs = pivots.where("id <> pivot").groupBy("id", "pivot").agg(F.count("*").alias("n"), F.first("spare").alias("spare"))
    # Linked sets share ``least`` elements.  If each forgoes less than half as many, one is left that both still have.
    fewest = Window.partitionBy("id").orderBy("n", "pivot").rowsBetween(Window.unboundedPreceding, 0)
    pairs = stored(pairs.withColumn("forgone", F.sum("n").over(fewest)).where("forgone > spare").select("id", "pivot"), "pairs")

    met = stored(pairs.select("id").unionAll(pairs.select("pivot")).distinct(), "met")
    sets = element_sets(docs.join(met.select(F.col("id").alias(key)), key, "left_semi"), key, text, words)
    sets = stored(sets.dropDuplicates(["id"]), "sets")
    linked = F.expr(f"100 * shared >= {percent} * either").alias("linked")
    measured = stored(distances(pairs, sets).select("*", linked), "distances")
    region = measured.unionByName(measured.select("pivot").distinct().selectExpr("pivot as id", "pivot", "1L as shared", "1L as either", "true as linked"))
    links = measured.where("linked").select("id", "pivot").unionByName(within_regions(region, sets, percent))
    roots = connected(links.select(F.col("id").alias("a"), F.col("pivot").alias("b")))

    classes = outline.where("copy is not null").groupBy("copy").agg(F.min("id").alias("id")).join(roots, "id", "left").select("copy", F.coalesce("root", "id").alias("component_id"))
    filled = outline.where("copy is not null").join(classes, "copy")
    empty = outline.where("copy is null").withColumn("component_id", F.col("id"))
    return filled.unionByName(empty).select(F.col("id").alias(key), F.col("size").alias("n_shingles"), "component_id")
