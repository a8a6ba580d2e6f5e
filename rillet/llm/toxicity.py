"""Score texts for toxicity with subword embeddings averaged into a linear softmax.

Each word is a bag of character n-grams, hashed to rows of an embedding table, so a misspelt or inflected insult shares
most of its rows with those seen in training.  A passage of a few words is the mean of its n-grams; a text is as toxic
as its worst passage.  Embeddings and softmax are trained together in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rillet._shipping import ship_package
from rillet.llm.text import alphanumeric_table, lower_table, slices, word_spans

SIZES = (3, 4, 5, 6)
BITS = 20


class Model(NamedTuple):
    weights: np.ndarray  # of each n-gram bucket, for toxic against not: embeddings times softmax
    scale: float
    shift: float


def grams(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of whole rows of text, and the passages of ``words`` words that they belong to.

    Returns a bucket for each place and n-gram size (-1 where an n-gram would cross a word's edge; the edge itself
    counts as a character), the places at which passages start, and the first passage of each row.
    """
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    spaced = np.full(len(data) + len(offsets), 32, np.uint8)
    inside = alphanumeric_table()
    folded = lower_table()[data]
    spaced[np.arange(len(data)) + rows + 1] = np.where(inside[data], folded, 32)
    starts, _, first = word_spans(spaced, offsets + np.arange(len(offsets)), inside)
    begin = np.concatenate([np.arange(a, b, words) for a, b in zip(first[:-1], first[1:])]) if len(starts) else np.empty(0, np.int64)
    begin = begin.astype(np.int64)

    outside = np.concatenate([[0], np.cumsum(spaced == 32, dtype=np.int32)])
    codes = (np.arange(256, dtype=np.uint32) + 1) * np.uint32(2654435761)
    values, n = codes[spaced], len(spaced)
    buckets = np.full((len(SIZES), n), -1, np.int32)
    total, power = np.zeros(n, np.uint32), np.uint32(1)
    for size in range(1, max(SIZES) + 1):
        m = n - size + 1
        if m <= 0:
            break
        total = total[:m] + values[size - 1 :] * power
        power = np.uint32(int(power) * 0x01000193 & 0xFFFFFFFF)
        if size in SIZES:
            whole = outside[size - 1 : size - 1 + m] == outside[1 : m + 1]
            mixed = (total ^ total >> np.uint32(15)) * np.uint32(0x9E3779B1)
            buckets[SIZES.index(size), :m] = np.where(whole, (mixed >> np.uint32(32 - BITS)).astype(np.int32), -1)
    return buckets, starts[begin] - 1, np.searchsorted(begin, first)


def passage_scores(weights: np.ndarray, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The mean weight of each passage's n-grams."""
    padded = np.append(weights, np.float32(0))  # -1 reads the last
    total = padded[buckets].sum(0)
    return np.add.reduceat(total, starts) / np.maximum(np.add.reduceat((buckets >= 0).sum(0), starts), 1)


def train(texts: pa.Array, toxic: np.ndarray, words: int = 8, width: int = 8, rounds: int = 6, steps: int = 25, rate: float = 0.5, seed: int = 3) -> Model:
    """Fit embeddings and softmax together.

    A label holds for a text, not for each passage.  So training starts from random passages, and each later round
    takes the passage of each text that looks worst so far: in toxic texts the likely cause of the label, in others
    the hardest counterexample.  The last step scales the scores of whole texts to probabilities.
    """
    rng = np.random.default_rng(seed)
    passages, owner, row = [], [], 0
    for at, data, offsets in slices(texts):
        buckets, starts, first = grams(data, offsets, words)
        if len(starts):
            there = buckets.T >= 0
            begin = np.concatenate([[0], np.cumsum(there.sum(1))])[np.append(starts, len(there))]
            passages.append((buckets.T[there], begin))  # every word has an n-gram, so no passage is empty
            owner.append(at + np.repeat(np.arange(len(first) - 1), np.diff(first)))
    if not passages or len(set(toxic[np.concatenate(owner)].tolist())) < 2:
        return Model(np.zeros(1 << BITS, np.float32), 1.0, float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))))
    counts = np.cumsum([0] + [len(begin) - 1 for _, begin in passages])
    owner = np.concatenate(owner)

    def take(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of some passages, one after the other, and each passage's first."""
        parts = []
        for k, (buckets, begin) in enumerate(passages):
            for i in chosen[(chosen >= counts[k]) & (chosen < counts[k + 1])] - counts[k]:
                parts.append(buckets[begin[i] : begin[i + 1]])
        sizes = np.fromiter(map(len, parts), np.int64)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum(sizes)[:-1]])

    def rate_all(weights: np.ndarray) -> np.ndarray:
        """The mean weight of each passage's n-grams, as in ``passage_scores``."""
        return np.concatenate([np.add.reduceat(weights[buckets], begin[:-1]) / np.diff(begin) for buckets, begin in passages])

    table = rng.uniform(-1 / width, 1 / width, (1 << BITS, width)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.3, (width, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen = [np.full_like(x, 1e-8) for x in (table, softmax, bias)]  # squared gradients so far
    chosen = np.sort(rng.permutation(len(owner))[: 2 * len(toxic)])
    for _ in range(rounds):
        ids, begin = take(np.sort(chosen))
        label = toxic[owner[np.sort(chosen)]].astype(int)
        used, ids = np.unique(ids, return_inverse=True)
        sizes = np.diff(np.append(begin, len(ids)))[:, None]
        share = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))[:, None]
        for _ in range(steps):
            mean = np.add.reduceat(table[used][ids], begin) / sizes
            logits = mean @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - np.eye(2)[label]) * share
            back = error @ softmax.T / sizes
            of_table = np.column_stack([np.bincount(ids, np.repeat(back[:, j], sizes[:, 0]), len(used)) for j in range(width)]).astype(np.float32)
            for values, squares, at, gradient in ((table, seen[0], used, of_table), (softmax, seen[1], slice(None), mean.T @ error), (bias, seen[2], slice(None), error.sum(0))):
                squares[at] += gradient**2
                values[at] -= rate * gradient / np.sqrt(squares[at])
        weights = table @ (softmax[:, 1] - softmax[:, 0])
        scores = rate_all(weights)
        worst = np.lexsort((-scores, owner))
        worst = worst[np.concatenate([[True], owner[worst][1:] != owner[worst][:-1]])]
        hard = np.flatnonzero(toxic[owner] == 0)
        hard = hard[np.argsort(-scores[hard])[: len(toxic)]]
        chosen = np.union1d(worst, hard)

    weights = weights - scores.mean()  # so that a text without words counts as an average passage
    peak = np.full(len(toxic), -np.inf)
    np.maximum.at(peak, owner, rate_all(weights))
    known = np.isfinite(peak)
    return Model(weights.astype(np.float32), *calibrate(peak[known], toxic[known]))


def calibrate(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic curve through labelled scores, with a small penalty that keeps them finite."""
    spread = x.std() + 1e-9
    points, found = np.column_stack([x / spread, np.ones(len(x))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(points @ found, -30, 30)))
        found -= np.linalg.solve(points.T @ (points * (p * (1 - p))[:, None]) + np.eye(2) * 0.1, points.T @ (p - label) + 0.1 * found)
    return float(found[0] / spread), float(found[1])


def fit(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 1200, longest: int = 20_000, words: int = 8) -> Model:
    """Train on labelled texts whose key meets ``learn``: at most ``sample`` of each label, of at most ``longest`` bytes.

    These bounds hold for training alone.  Texts with a null key or label are left out.
    """
    known = labels.where(learn)  # labels of other rows have no say, not even by their number
    known = known.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).where(F.col("_label").isNotNull())
    usable = docs.where(F.octet_length(text) <= longest).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    counts = dict(known.groupBy("_label").count().collect())
    chance = F.lit(0.0)
    for value, n in counts.items():  # about twice the wanted number go on to the exact cut
        chance = F.when(F.col("_label") == value, min(1.0, 2.5 * sample / n)).otherwise(chance)
    some = known.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 20)) < chance * (1 << 20))
    joined = usable.join(some, "_key")
    taken = None
    for value in sorted(counts):
        part = joined.where(F.col("_label") == value).select("_text", "_label").limit(sample)
        taken = part if taken is None else taken.unionAll(part)
    if taken is None:
        return train(pa.array([], pa.string()), np.zeros(0, int), words)
    table = taken.toArrow()
    return train(table["_text"].combine_chunks(), table["_label"].to_numpy(), words)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", words: int = 8) -> DataFrame:
    """``key`` and ``score`` (0 to 1) of each whole text, in a pass without a shuffle.

    A text without words, a null one too, has the score of a passage without n-grams.  A null key stays null.
    """
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))  # one table of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, scale, shift = shared.value
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                buckets, starts, first = grams(data, offsets, words)
                peak = np.zeros(len(first) - 1)
                some = np.diff(first) > 0
                if len(starts):
                    peak[some] = np.maximum.reduceat(passage_scores(weights, buckets, starts), first[:-1][some])
                odds = 1 / (1 + np.exp(-np.clip(scale * peak + shift, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(peak)), pa.array(odds)], names=[key, "score"])

    return docs.select(key, text).mapInArrow(run, StructType([StructField(key, docs.schema[key].dataType), StructField("score", DoubleType())]))
