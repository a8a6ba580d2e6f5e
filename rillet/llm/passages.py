"""Find passages that repeat across documents, small edits included, and cut all but the first copy.

Seeds are of two kinds.  Loose ones are three words close together, which edits around them leave alone.  Long runs of
equal words lead to a document that has most of a passage, where loose seeds may lead to others that have parts of it.
Each document's seeds are joined with the first document that has them, chained in order, with a cost for gaps, through a
Fenwick tree, and the chains are then aligned word by word.  A passage in thousands of documents so gives each of them a
few partners, never all pairs.

Words are runs of letters and digits in lower case; positions count words from 0.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet._shipping import ship_package
from rillet.llm.text import BASE, alphanumeric_table, lower_table, mix, shingles, slices, span_hashes, whole_groups, word_spans
from rillet.session import shared_dir

SEED = 8  # what a seed adds to a chain, in words
REACH = 3  # the second and third word of a loose seed are each picked from so many
SHARE = 2  # of so many loose seeds one is kept, by its hash alone
SHORT = 3  # words of so many bytes are only picked where there are no longer ones
BLOCK = 64  # stretches of text to align are cut at multiples of so many words
SLOTS = 31  # bits of a seed's hash that tell whether another document may have it
APART = 3  # words between the first and the last of a chain's loose seeds, at least
EDIT = 6  # words that an edit within a passage may span


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Marks each value that is the least of some ``window`` values in a row, which depends on nothing but those."""
    least = sliding_window_view(np.concatenate([hashes, np.full(window - 1, np.uint64(2**64 - 1))]), window).min(1)
    return hashes == sliding_window_view(np.concatenate([np.zeros(window - 1, np.uint64), least]), window).max(1)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, each row's first word, and the words' starts and ends in bytes."""
    data = lower_table()[data]
    starts, ends, first = word_spans(data, offsets, alphanumeric_table())
    return span_hashes(data, starts, ends), first, starts, ends


def loose_seeds(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word with one of the next ``REACH`` and one of the ``REACH`` after those, and the word's place.

    Picked are the words of least hash, so the same ones wherever the text is the same.
    """
    rank = mix(words) >> np.uint64(1) | np.where(sizes <= SHORT, np.uint64(1 << 63), np.uint64(0))
    at = np.flatnonzero(np.arange(len(words)) + 2 * REACH < np.repeat(first[1:], np.diff(first)))
    if not len(at):
        return words[:0], at
    picked = sliding_window_view(rank, REACH).min(1)
    return mix((words[at] * np.uint64(BASE) + picked[at + 1]) * np.uint64(BASE) + picked[at + 1 + REACH]), at


def seeds_of(column: pa.Array, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each seed's hash, row, and the word where it starts; odd hashes are long runs, even ones are loose seeds.

    Long runs have four fifths of ``least`` words, and any ``least`` words in a row hold one.
    """
    size = max(1, least * 4 // 5)
    for row, data, offsets in slices(column):
        words, first, starts, ends = words_of(data, offsets)
        loose, at = loose_seeds(words, first, ends - starts)
        keep = (loose >> np.uint64(32)) % np.uint64(SHARE) == 0
        runs, run_at = shingles(words, first, size)
        kept = winnow(runs, least - size + 1)
        hashes = np.concatenate([loose[keep] & ~np.uint64(1), runs[kept] | np.uint64(1)])
        at = np.concatenate([at[keep], run_at[kept]])
        own = np.searchsorted(first, at, "right") - 1
        long = np.diff(first)[own] >= least
        yield hashes[long], row + own[long], (at - first[own])[long]


def slots(hashes: np.ndarray) -> np.ndarray:
    """The last ``SLOTS`` bits of mixed hashes."""
    return (mix(hashes) & np.uint64((1 << SLOTS) - 1)).astype(np.int64)


def shared_slots(docs: DataFrame, text: str, least: int) -> np.ndarray:
    """A bit for every eight slots, set for all seeds that several documents have, and by chance for some others.

    It spares most seeds the way through joins.  In very large tables most bits are set, which costs time alone.  Slots
    travel as sorted runs of their last 16 bits, and each range of them returns its own part of the 32 MB of bits.
    """
    within = SLOTS - 7  # bits of a slot within its range, of which there are 128

    def list_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def send() -> pa.RecordBatch:
            found = np.sort(np.concatenate(waiting))
            waiting.clear()
            found = found[np.concatenate([[True, True], found[2:] != found[:-2]])[: len(found)]]  # twice is enough
            sizes = np.bincount(found >> 16, minlength=1 << SLOTS - 16).astype(np.uint32).reshape(128, -1)
            low = np.split(found.astype(np.uint16), np.cumsum(sizes.sum(1))[:-1])
            return pa.RecordBatch.from_arrays([pa.array(range(128), pa.int32()), pa.array([x.tobytes() for x in sizes], pa.binary()), pa.array([x.tobytes() for x in low], pa.binary())], names=["range", "sizes", "low"])

        for batch in batches:
            for hashes, own, _ in seeds_of(batch.column(0), least):
                found = slots(hashes)
                order = np.lexsort((found, own))
                found, own = found[order], own[order]
                new = np.concatenate([[True], (found[1:] != found[:-1]) | (own[1:] != own[:-1])])[: len(own)]
                waiting.append(found[new].astype(np.int32))
                if sum(map(len, waiting)) >= 1 << 22:
                    yield send()
        if waiting:
            yield send()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def part() -> pa.RecordBatch:
            bits = np.packbits(several.reshape(-1, 8).any(1), bitorder="little")
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([zlib.compress(bits.tobytes(), 1)], pa.binary())], names=["range", "bits"])

        now = None
        for batch in batches:
            for number, sizes, low in zip(*(column.to_pylist() for column in batch.columns)):
                if number != now:
                    if now is not None:
                        yield part()
                    now, once, several = number, np.zeros(1 << within, bool), np.zeros(1 << within, bool)
                sizes = np.frombuffer(sizes, np.uint32)
                found = np.repeat(np.arange(len(sizes)) << 16, sizes) | np.frombuffer(low, np.uint16)
                several[found[once[found]]] = True
                several[found[1:][found[1:] == found[:-1]]] = True
                once[found] = True
        if now is not None:
            yield part()

    listed = docs.select(text).mapInArrow(list_slots, "range int, sizes binary, low binary")
    bits = np.zeros((128, 1 << within - 6), np.uint8)
    for row in listed.repartition("range").sortWithinPartitions("range").mapInArrow(mark, "range int, bits binary").toLocalIterator():
        bits[row.range] = np.frombuffer(zlib.decompress(row.bits), np.uint8)
    return bits.ravel()


def seeds(docs: DataFrame, key: str, text: str, least: int) -> DataFrame:
    """``seed``, ``id`` and ``at``, the word where it starts, of all seeds that several documents have, and some others."""
    docs = docs.where(F.col(key).isNotNull()).select(key, text)
    bits = docs.sparkSession.sparkContext.broadcast(shared_slots(docs, text, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, own, at in seeds_of(batch.column(1), least):
                slot = slots(hashes) >> 3
                there = bits.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1
                yield pa.RecordBatch.from_arrays([pa.array(hashes[there].view(np.int64)), batch.column(0).take(pa.array(own[there])), pa.array(at[there].astype(np.int32))], names=["seed", "id", "at"])

    return docs.mapInArrow(run, f"seed long, id {docs.schema[key].dataType.simpleString()}, at int")


def chains(at: list[int], source: list[int], gap: float = 0.05) -> list[list[int]]:
    """Positions of the seeds in each chain; both places rise along it.  ``at`` must rise.

    A chain earns ``SEED`` for each seed and pays ``gap`` for each word passed in either text.  Since that cost is a
    difference of sums of places, the best forerunner is a greatest value over a prefix, which the Fenwick tree holds.
    """
    rank = {place: i + 1 for i, place in enumerate(sorted(set(source)))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)
    value, before, waiting = [], [], []
    for i, (x, y) in enumerate(zip(at, source)):
        best, j = (0.0, -1), rank[y] - 1
        while j:
            best = max(best, tree[j])
            j &= j - 1
        gain = best[0] - gap * (x + y)
        before.append(best[1] if gain > 0 else -1)
        value.append(SEED + max(0.0, gain))
        waiting.append((value[i] + gap * (x + y), i))
        if i + 1 == len(at) or at[i + 1] > x:
            for entry in waiting:
                j = rank[source[entry[1]]]
                while j < len(tree):
                    tree[j] = max(tree[j], entry)
                    j += j & -j
            waiting = []
    found, used = [], [False] * len(at)
    for i in sorted(range(len(at)), key=value.__getitem__, reverse=True):
        one = []
        while i >= 0 and not used[i]:
            used[i] = True
            one.append(i)
            i = before[i]
        if one:
            found.append(one[::-1])
    return found


def around(start: int, end: int) -> tuple[int, int]:
    """The blocks of words that hold these two places and what stands near them."""
    return max(0, start // BLOCK - 1) * BLOCK, (end // BLOCK + 2) * BLOCK


def pack_places(places: list[tuple[int, int, int]]) -> bytes:
    """Rows of numbers as compressed differences; neighbouring seeds differ little."""
    return zlib.compress(np.diff(np.array(places, np.int32), axis=0, prepend=np.int32(0)).T.tobytes(), 1)


def unpack_places(data: bytes) -> np.ndarray:
    """The columns of what ``pack_places`` was given."""
    return np.frombuffer(zlib.decompress(data), np.int32).reshape(3, -1).cumsum(1)


def chain_seeds(anchors: DataFrame) -> DataFrame:
    """Chains of each document with each source, those within the same blocks of words together, best first.

    ``places`` has a chain's number and both places for each seed, packed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, ["id", "source"]):
            ids, sources = (table[name].to_numpy() for name in ("id", "source"))
            at, source_at, long = (table[name].to_numpy() for name in ("at", "source_at", "long"))
            out = []
            for low, high in zip(edges[:-1], edges[1:]):
                if at[high - 1] - at[low] < APART and not long[low:high].any():
                    continue
                own, other, alone = at[low:high].tolist(), source_at[low:high].tolist(), long[low:high].tolist()
                near = defaultdict(list)
                for one in chains(own, other):
                    if own[one[-1]] - own[one[0]] >= APART or any(alone[i] for i in one):
                        near[*around(own[one[0]], own[one[-1]]), *around(other[one[0]], other[one[-1]])].append(one)
                for blocks, some in near.items():
                    places = [(number, own[i], other[i]) for number, one in enumerate(some) for i in one]
                    out.append((low, *blocks, pack_places(places)))
            if out:
                low, *columns, places = zip(*out)
                yield pa.RecordBatch.from_arrays([*(pa.array(values[list(low)]) for values in (ids, sources)), *(pa.array(c, pa.int32()) for c in columns), pa.array(places, pa.binary())], names=["id", "source", "low", "high", "source_low", "source_high", "places"])

    kind = anchors.schema["id"].dataType.simpleString()
    ordered = anchors.repartition("id").sortWithinPartitions("id", "source", "at", "source_at")
    return ordered.select("id", "source", "at", "source_at", "long").mapInArrow(run, f"id {kind}, source {kind}, low int, high int, source_low int, source_high int, places binary")


def stretches(docs: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """``wanted`` (``id``, ``low``, ``high`` and others) with the hashes, 4 bytes each, of the words ``low`` to ``high``.

    A text's rows are gathered to read it once; they are no more than it has seeds or pairs of blocks.
    """
    names = [name for name in wanted.columns if name != "id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                words, first, _, _ = words_of(data, offsets)
                words = (words >> np.uint64(32)).astype(np.uint32)
                own = batch.column(2).slice(row, len(first) - 1)
                at = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                columns = dict(zip(names, own.flatten().flatten()))
                cut = [words[first[i] : first[i + 1]][a:b].tobytes() for i, a, b in zip(at.tolist(), columns["low"].to_pylist(), columns["high"].to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(own)).take(pa.array(at)), *columns.values(), pa.array(cut, pa.binary())], names=["id", *names, "words"])

    listed = wanted.groupBy("id").agg(F.collect_list(F.struct(*names)).alias("wanted"))
    once = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    kinds = ", ".join(f"{name} {wanted.schema[name].dataType.simpleString()}" for name in ["id", *names])
    return once.join(listed, "id").select("id", "text", "wanted").mapInArrow(run, f"{kinds}, words binary")


def extend(x: np.ndarray, y: np.ndarray) -> tuple[int, int, int]:
    """How far two texts go on alike from their starts: words passed in each, and words matched.

    After a difference the texts must agree in three words again within ``EDIT`` words.
    """
    i = j = matched = 0
    while True:
        run, size = 0, 32
        while True:
            differ = x[i + run : i + run + size]
            other = y[j + run : j + run + size]
            n = min(len(differ), len(other))
            unlike = differ[:n] != other[:n]
            step = int(unlike.argmax()) if unlike.any() else n
            run += step
            if step < size:
                break
            size *= 2
        matched, i, j = matched + run, i + run, j + run
        same = x[i : i + EDIT + 3, None] == y[None, j : j + EDIT + 3]
        if min(same.shape) < 3:
            return i, j, matched
        again = np.argwhere(same[:-2, :-2] & same[1:-1, 1:-1] & same[2:, 2:])
        if not len(again):
            return i, j, matched
        a, b = again[again.sum(1).argmin()].tolist()
        i, j = i + a, j + b


def align(x: np.ndarray, y: np.ndarray, places: list[tuple[int, int]], least: int, alike: float) -> list[tuple[int, int, int, int, int]]:
    """Passages along a chain: start and end in both texts and words matched.

    Each seed not yet passed is extended both ways.  Neighbouring parts join while ``alike`` of the words match.
    """
    parts: list[list[int]] = []
    for i, j in places:
        if parts and (i < parts[-1][1] or j < parts[-1][3]):
            continue
        low = (parts[-1][1], parts[-1][3]) if parts else (0, 0)
        a, b, before = extend(x[low[0] : i][::-1], y[low[1] : j][::-1])
        c, d, after = extend(x[i:], y[j:])
        part = [i - a, i + c, j - b, j + d, before + after]
        if parts and parts[-1][4] + part[4] >= alike * max(part[1] - parts[-1][0], part[3] - parts[-1][2]):
            parts[-1] = [parts[-1][0], part[1], parts[-1][2], part[3], parts[-1][4] + part[4]]
        else:
            parts.append(part)
    return [tuple(p) for p in parts if p[1] - p[0] >= least and p[4] >= alike * max(p[1] - p[0], p[3] - p[2])]


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 50, alike: float = 0.8) -> DataFrame:
    """Passages of at least ``least`` words that an earlier document (by key) has too, ``alike`` of the words the same.

    Gives ``key``, start and end (words), source_id, source_start, source_end and matched (words).  A document may have
    several, which can overlap but, of one source, do not contain each other.  Next to their ends are no edits within three
    words.  The first document of a passage has no row for it, and repeats within one document alone do not count.  Null and short texts have none, and rows with a null key are left out; rows
    that share a key should be one document.
    """
    ship_package()
    shared_dir(docs.sparkSession)
    first = F.first(F.struct("id", "at")).over(Window.partitionBy("seed").orderBy("id", "at"))
    found = seeds(docs, key, text, least).withColumn("first", first).where("id <> first.id")
    anchors = found.selectExpr("id", "first.id as source", "at", "first.at as source_at", "seed % 2 <> 0 as long")
    chained = chain_seeds(anchors).checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, other = batch["low"].to_numpy(), batch["source_low"].to_numpy()
            out = []
            for i, (x, y, places) in enumerate(zip(batch["words"], batch["source_words"], batch["places"])):
                x, y = (np.frombuffer(value.as_buffer(), np.uint32) for value in (x, y))
                number, *at = unpack_places(places.as_buffer()) - np.array([[0], [low[i]], [other[i]]])
                covered = np.zeros(len(x), bool)
                for one in np.split(np.stack(at, 1), np.flatnonzero(np.diff(number)) + 1):
                    if covered[one[:, 0]].all():
                        continue
                    for a, b, c, d, matched in align(x, y, one.tolist(), least, alike):
                        if not covered[a:b].all():
                            covered[a:b] = True
                            out.append((i, a + low[i], b + low[i], c + other[i], d + other[i], matched))
            if out:
                i, *columns = zip(*out)
                start, end, source_start, source_end, matched = (pa.array(c, pa.int32()) for c in columns)
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(i)), start, end, batch["source"].take(pa.array(i)), source_start, source_end, matched], names=[key, "start", "end", "source_id", "source_start", "source_end", "matched"])

    kind = docs.schema[key].dataType.simpleString()
    sources = chained.selectExpr("source as id", "source_low as low", "source_high as high").distinct()
    sources = stretches(docs, sources, key, text).toDF("source", "source_low", "source_high", "source_words")
    both = stretches(docs, chained, key, text).join(sources, ["source", "source_low", "source_high"])
    aligned = both.mapInArrow(run, f"{key} {kind}, start int, end int, source_id {kind}, source_start int, source_end int, matched int")
    before = Window.partitionBy(key, "source_id").orderBy("start", F.desc("end"), F.desc("matched"), "source_start").rowsBetween(Window.unboundedPreceding, -1)
    return aligned.withColumn("_reach", F.max("end").over(before)).where("_reach is null or _reach < end").drop("_reach")  # the others lie within one


def cut_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the words of these passages; all columns and rows stay, and other texts are unchanged.

    What stood before and after a cut is joined by a line feed.
    """
    ship_package()
    names = docs.columns
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cuts = batch.column(at), batch.column(len(names)).to_pylist()
            new = []
            for value, spans in zip(texts, cuts):
                if not spans:
                    new.append(value.as_py())
                    continue
                data = np.frombuffer(value.as_py().encode(), np.uint8)
                _, _, starts, ends = words_of(data, np.array([0, len(data)]))
                kept, done = [], 0
                for span in sorted((span["start"], span["end"]) for span in spans):
                    start, end = max(span[0], done), span[1]
                    if end > start:
                        kept.append(data[ends[done - 1] if done else 0 : starts[start]].tobytes() if start > done else b"")
                        done = end
                kept.append(data[ends[done - 1] :].tobytes())
                parts = [part.decode().strip() for part in kept]
                new.append("\n".join(part for part in parts if any(c.isalnum() for c in part)))
            columns = [*batch.columns[: len(names)]]
            columns[at] = pa.array(new, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    spans = passages.groupBy(key).agg(F.collect_list(F.struct("start", "end")).alias("_cuts"))  # a text's own passages
    return docs.join(spans, key, "left").select(*names, "_cuts").mapInArrow(run, docs.schema)
