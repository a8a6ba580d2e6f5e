"""Score texts by a language model over subword lattices.

A word can be cut into the pieces of an existing vocabulary in many ways.  The model gives each piece a probability and
a text the sum over all its segmentations, which a forward recursion over byte positions finds in log space.  Pieces
never cross words, so a text's probability is the product of its words', and each distinct word is worked out once.

Piece probabilities start from the vocabulary's own scores and are then re-estimated on all training words (expected
counts over the lattice, as in expectation maximisation).  The vocabulary itself is never changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet._shipping import ship_package
from rillet.llm.text import BASE, GOLDEN, INVERSE, lower_table, mix, nonspace_table, slices, span_hashes, word_spans
from rillet.session import run_dir


def read_pieces(path: str) -> dict[bytes, float]:
    """Pieces of a sentencepiece model and their weights; a space stands for the mark of a word's start.

    Its BPE models score a piece by its merge rank, and rank to frequency follows Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces: dict[bytes, float] = {bytes([b]): 1e-7 for b in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            pieces[piece] = pieces.get(piece, 0.0) + 1 / (10 - model.get_score(i))
    return pieces


class Lattice:
    """All segmentations of many words at once."""

    def __init__(self, pieces: list[bytes], logs: np.ndarray) -> None:
        ends = np.cumsum([len(p) for p in pieces])
        hashes = span_hashes(np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(hashes)
        self.hashes, self.ids, self.logs = hashes[order], order, logs
        self.lengths = sorted(set(map(len, pieces)))
        self.maybe = np.zeros(1 << 20, bool)  # most substrings are no pieces, and this says so fast
        self.maybe[(hashes >> np.uint64(44)).astype(np.int64)] = True

    def edges(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Where pieces fit: first and last node, piece, and steps that can run at once; then each word's end nodes."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
        sizes = np.diff(offsets).astype(np.int64) + 1
        ends = np.cumsum(sizes)
        starts = ends - sizes
        data = np.full(ends[-1], 32, np.uint8)
        letters = np.ones(len(data), bool)
        letters[starts] = False
        data[letters] = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        values = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
        total = np.concatenate([[np.uint64(0)], np.cumsum(values[data] * np.cumprod(np.full(len(data), BASE, np.uint64)))])
        back = np.cumprod(np.full(len(data) + 1, INVERSE, np.uint64))
        word = np.repeat(np.arange(len(sizes)), sizes)
        room = ends[word] - np.arange(len(data))
        found = []
        for length in self.lengths:
            at = np.flatnonzero(room >= length)
            hashes = mix((total[at + length] - total[at]) * back[at])
            some = self.maybe[(hashes >> np.uint64(44)).astype(np.int64)]
            at, hashes = at[some], hashes[some]
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            same = self.hashes[place] == hashes
            at = at[same]
            found.append((at + word[at], at + word[at] + length, self.ids[place[same]], at + length - starts[word[at]]))
        source, target, piece, step = map(np.concatenate, zip(*found))
        order = np.lexsort((target, step))
        source, target, piece, step = source[order], target[order], piece[order], step[order]
        steps = np.searchsorted(step, np.arange(1, step[-1] + 2)) if len(step) else np.zeros(1, int)
        return source, target, piece, steps, starts + np.arange(len(sizes)), ends + np.arange(len(sizes))

    def forward(self, edges: tuple[np.ndarray, ...]) -> np.ndarray:
        """Log probability of all ways to each node."""
        source, target, piece, steps, first, last = edges
        ways = np.full(last[-1] + 1, -np.inf)
        ways[first] = 0
        logs = self.logs[piece]
        for low, high in zip(steps[:-1], steps[1:]):
            if high > low:
                at = target[low:high]
                runs = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
                ways[at[runs]] = np.logaddexp.reduceat(ways[source[low:high]] + logs[low:high], runs)
        return ways

    def score(self, words: pa.Array) -> np.ndarray:
        """Natural log of each word's probability, summed over its segmentations."""
        edges = self.edges(words)
        return self.forward(edges)[edges[5]]

    def expected(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in these words."""
        edges = source, target, piece, steps, first, last = self.edges(words)
        ways = self.forward(edges)
        rest = np.full(len(ways), -np.inf)
        rest[last] = 0
        logs = self.logs[piece]
        for low, high in zip(steps[-2::-1], steps[:0:-1]):
            np.logaddexp.at(rest, source[low:high], rest[target[low:high]] + logs[low:high])
        word = np.searchsorted(first, source, "right") - 1
        return np.bincount(piece, np.exp(ways[source] + logs + rest[target] - ways[last[word]]) * counts[word], len(self.logs))


def count_words(docs: DataFrame, train: Column, text: str = "text") -> DataFrame:
    """Each distinct word of all texts with its hash and its count in training texts (0 if only others have it)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower, inside = lower_table(), nonspace_table()
        hashes, counts, words, size = [], [], [], 0

        def merged() -> pa.RecordBatch:
            found, at, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            total = np.bincount(which, np.concatenate(counts), len(found)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.concat_arrays(words).take(pa.array(at)), pa.array(total)], names=["hash", "word", "n"])

        for batch in batches:
            trained = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for row, data, offsets in slices(batch.column(0), 2 << 20):
                data = lower[data]
                starts, ends, first = word_spans(data, offsets, inside)
                own = np.repeat(trained[row : row + len(first) - 1], np.diff(first))
                found, at, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                hashes.append(found)
                counts.append(np.bincount(which, own, len(found)))
                sizes = ends[at] - starts[at]
                to = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                letters = data[np.arange(to[-1]) + np.repeat(starts[at] - to[:-1], sizes)]
                words.append(pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(to), pa.py_buffer(letters)]))
                size += len(found)
                if size > 1_500_000:
                    part = merged()
                    hashes, counts, words, size = [part["hash"].to_numpy().view(np.uint64)], [part["n"].to_numpy()], [part["word"]], len(part)
                    if size > 750_000:
                        yield part
                        hashes, counts, words, size = [], [], [], 0
        if size:
            yield merged()

    return docs.select(text, train.alias("_train")).mapInArrow(run, "hash long, word binary, n long").groupBy("hash").agg(F.first("word").alias("word"), F.sum("n").alias("n"))


def score(docs: DataFrame, pieces: dict[bytes, float], train: Column, key: str = "doc_id", text: str = "text", rounds: int = 2, frequent: int = 400_000) -> DataFrame:
    """Learn from the texts that meet ``train`` and score all, whole and in lower case (A-Z only).

    Tokens are the words between ASCII white space and one end for each text.  One row for each input row: ``key``,
    trained, n_tokens, n_known (tokens that training texts have), train_tokens, base_score (log10 of the product of
    smoothed token frequencies: 0.1 is added to each count, and one unseen token is allowed for) and score (log10 of
    the lattice model's probability).  With no ``rounds`` of re-estimation the vocabulary's own scores count.  A null text is an empty one, with its end alone; a null key stays null.

    The distinct words are stored once under ``spark.checkpoint.dir``.  The most frequent ones, ``frequent`` at most, are
    broadcast; the others are joined.
    """
    ship_package()
    spark = docs.sparkSession
    train = F.coalesce(train, F.lit(False))
    path = run_dir(spark, "words")
    count_words(docs, train, text).write.parquet(path)
    words = spark.read.parquet(path)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    texts = docs.where(train).count()
    total, distinct = total + texts, distinct + (texts > 0)

    names = list(pieces)
    prior = np.array([pieces[name] for name in names] + [0.05 * sum(pieces.values())])  # the last is the text's end
    prior /= prior.sum()
    logs = np.log(prior)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((names, logs))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, found = Lattice(shared.value[0], shared.value[1]), np.zeros(len(shared.value[1]))
            for batch in batches:
                for low in range(0, len(batch), 8192):
                    part = batch.slice(low, 8192)
                    found += lattice.expected(part.column(0), part.column(1).to_numpy())
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["piece", "n"])

        expected = np.zeros(len(prior))
        for piece, n in words.where("n > 0").select("word", "n").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect():
            expected[piece] = n  # a row a piece
        expected[-1] = texts
        logs = np.log((expected + 100 * prior) / (expected.sum() + 100))

    shared = spark.sparkContext.broadcast((names, logs))
    base = lambda n: (F.log10(n + 0.1) - float(np.log10(total + 0.1 * (distinct + 1)))).cast("double")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        for batch in batches:
            for low in range(0, len(batch), 8192):
                part = batch.slice(low, 8192)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(lattice.score(part.column(1)) / np.log(10))], names=["hash", "n", "score"])

    scored_path = run_dir(spark, "word-scores")
    words.select("hash", "word", "n").mapInArrow(weigh, "hash long, n long, score double").withColumn("base", base(F.col("n"))).write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    size = F.floor(F.log2(F.col("n")) * 16)
    least, room = None, frequent
    for each, n in sorted(words.where("n > 0").groupBy(size).count().collect(), reverse=True):  # some hundred sizes
        if n > room:
            break
        least, room = each, room - n
    common = scored.where(size >= (2**40 if least is None else least)).orderBy("hash").toArrow()
    common = [common[name].to_numpy() for name in ("hash", "n", "base", "score")]
    table = spark.sparkContext.broadcast(common)  # at most ``frequent`` rows
    end_base = float(np.log10(texts + 0.1) - np.log10(total + 0.1 * (distinct + 1)))
    end_score = float(logs[-1] / np.log(10))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what its frequent words add up to, and one for each other word in it."""
        lower, inside = lower_table(), nonspace_table()
        known, counts, bases, scores = table.value
        for batch in batches:
            for row, data, offsets in slices(batch.column(0)):
                n = len(offsets) - 1
                data = lower[data]
                starts, ends, first = word_spans(data, offsets, inside)
                owner = np.repeat(np.arange(n), np.diff(first))
                found, which = np.unique(span_hashes(data, starts, ends).view(np.int64), return_inverse=True)
                at = np.minimum(np.searchsorted(known, found), max(0, len(known) - 1))
                there = known[at] == found if len(known) else np.zeros(len(found), bool)
                add = lambda values: np.bincount(owner, np.where(there, values[at], 0)[which], n) if len(known) else np.zeros(n)
                rare = np.flatnonzero(~there[which])
                rows = np.concatenate([np.arange(n), owner[rare]])
                fill = lambda values, dtype=np.float64: pa.array(np.concatenate([values, np.zeros(len(rare))]).astype(dtype))
                ids = batch.column(1).slice(row, n).take(pa.array(rows))
                word = np.concatenate([mix(np.arange(n, dtype=np.uint64)).view(np.int64), found[which[rare]]])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(word), pa.array((np.arange(len(rows)) >= n).astype(np.int32)), fill(np.diff(first) + 1, np.int64), fill(add(counts > 0) + (texts > 0), np.int64), fill(add(bases) + end_base), fill(add(scores) + end_score)],
                    names=["row", "hash", "times", "n_tokens", "n_known", "base_score", "score"],
                )

    numbered = docs.select(F.struct(F.monotonically_increasing_id().alias("at"), F.col(key).alias("key"), train.alias("trained")).alias("row"), text)
    kind = numbered.schema["row"].dataType.simpleString()
    parts = numbered.select(text, "row").mapInArrow(measure, f"row {kind}, hash long, times int, n_tokens long, n_known long, base_score double, score double")
    looked = parts.join(scored.select("hash", "n", F.col("base").alias("b"), F.col("score").alias("s")), "hash", "left")
    once = lambda value: F.when(F.col("times") > 0, value).otherwise(0)
    summed = looked.groupBy("row").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + once((F.col("n") > 0).cast("long"))).alias("n_known"),
        F.sum(F.col("base_score") + once(F.col("b"))).alias("base_score"),
        F.sum(F.col("score") + once(F.col("s"))).alias("score"),
    )
    return summed.select(F.col("row.key").alias(key), F.col("row.trained").alias("trained"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
