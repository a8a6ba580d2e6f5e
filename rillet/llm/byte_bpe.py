"""Byte-level BPE encoding and decoding with a two-tier lookup.

Tier one is a minimal perfect hash over the vocabulary: a pre-token that is itself in the vocabulary gets its id by
one probe.  Tier two merges the rest pair by pair: the bytes form a linked list, and a heap yields the pair of lowest
rank.  The ids equal those of the tiktoken library for the same ranks and split pattern.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rillet._shipping import ship_package
from rillet.llm.text import GOLDEN, mix, span_hashes

#: The split pattern published with the GPT-2 vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash from byte strings to ids: n keys fill n slots, and a lookup probes one slot.

    Keys fall into n / 4 buckets.  From the largest bucket down, each gets the first seed that sends all its keys to
    free slots of their own.
    """

    def __init__(self, ids: dict[bytes, int]) -> None:
        keys = list(ids)
        n = self.n = np.uint64(max(1, len(keys)))
        hashes = self.hashes(keys)
        self.seeds = np.zeros(len(keys) // 4 + 1, np.int64)
        bucket = (hashes % np.uint64(len(self.seeds))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(len(self.seeds) + 1))
        slot_key = np.full(int(n), -1)
        free = iter(())
        for b in np.argsort(cuts[:-1] - cuts[1:], kind="stable"):
            members = order[cuts[b] : cuts[b + 1]]
            if len(members) > 1:
                self.seeds[b], slots = self.place(hashes[members], slot_key)
            elif len(members):  # a lone key takes any free slot; the slot itself stands for the seed
                slots = next(free, None)
                if slots is None:
                    free = iter(np.flatnonzero(slot_key < 0).tolist())
                    slots = next(free)
                self.seeds[b] = -1 - slots
                members = members[0]
            else:
                break
            slot_key[slots] = members
        self.keys = [keys[k] for k in slot_key] if keys else [b""]
        self.ids = [ids[k] for k in self.keys] if keys else [-1]

    def state(self) -> tuple:
        return self.n, self.seeds, self.keys, self.ids

    @classmethod
    def of(cls, state: tuple) -> PerfectHash:
        made = cls.__new__(cls)
        made.n, made.seeds, made.keys, made.ids = state
        return made

    def place(self, hashes: np.ndarray, taken: np.ndarray) -> tuple[int, np.ndarray]:
        """The first seed under which these keys meet neither each other nor a taken slot, and their slots."""
        low = 0
        while True:
            seeds = np.arange(low, low + 64)
            slots = np.sort(self.slots(hashes[None, :], seeds[:, None]), axis=1)
            good = (taken[slots] < 0).all(axis=1) & (slots[:, 1:] > slots[:, :-1]).all(axis=1)
            if good.any():
                return (seed := int(seeds[good.argmax()])), self.slots(hashes, np.array([seed]))
            low += 64

    def slots(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(hashes + seeds.astype(np.uint64) * GOLDEN) % self.n).astype(np.int64)

    @staticmethod
    def hashes(keys: list[bytes]) -> np.ndarray:
        ends = np.cumsum(np.fromiter(map(len, keys), np.int64, len(keys)))
        return span_hashes(np.frombuffer(b"".join(keys), np.uint8), np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(keys)], ends)

    def get(self, keys: list[bytes]) -> list[int]:
        """The id of each key, or -1 for a key that isn't in the set."""
        hashes = self.hashes(keys)
        seeds = self.seeds[(hashes % np.uint64(len(self.seeds))).astype(np.int64)]
        slots = np.where(seeds < 0, -1 - seeds, self.slots(hashes, seeds))
        own, ids = self.keys, self.ids
        return [ids[slot] if own[slot] == key else -1 for slot, key in zip(slots.tolist(), keys)]


def merge_bytes(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """BPE of one pre-token: a heap of adjacent pairs by rank and place over a linked list of parts.

    ``after`` and ``before`` link the parts by their first bytes; ``pair`` holds the rank of a part joined with the
    next one, so a heap entry whose rank differs from it is out of date.
    """
    n, rank_of = len(token), ranks.get
    after, before = list(range(1, n + 1)), list(range(-1, n))
    pair = [rank_of(token[i : i + 2], -1) for i in range(n - 1)]
    pair.append(-1)
    heap = [rank << 32 | i for i, rank in enumerate(pair) if rank >= 0]
    heapq.heapify(heap)
    while heap:
        entry = heapq.heappop(heap)
        i = entry & 0xFFFFFFFF
        if pair[i] != entry >> 32:
            continue
        gone = after[i]
        end = after[i] = after[gone]
        pair[gone] = -1
        before[end] = i
        rank = pair[i] = rank_of(token[i : after[end]], -1) if end < n else -1
        if rank >= 0:
            heapq.heappush(heap, rank << 32 | i)
        left = before[i]
        if left >= 0:
            rank = pair[left] = rank_of(token[left:end], -1)
            if rank >= 0:
                heapq.heappush(heap, rank << 32 | left)
    out, i = [], 0
    while i < n:
        out.append(ranks[token[i : after[i]]])
        i = after[i]
    return out


class Encoder:
    """Encodes texts and decodes ids.  ``known`` holds the ids of up to ``remember`` pre-tokens met before."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, whole: PerfectHash | None = None, known: dict[str, tuple] | None = None, remember: int = 600_000) -> None:
        import regex

        self.ranks, self.remember = ranks, remember
        self.split = regex.compile(pattern).findall
        self.whole = whole or PerfectHash(ranks)
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.known = {} if known is None else known

    def learn(self, parts: set[str]) -> None:
        """Look up new pre-tokens: first whole, then by merging."""
        new = list(parts.difference(self.known))
        if len(self.known) + len(new) > self.remember:
            self.known.clear()
            new = list(parts)
        keys = [part.encode() for part in new]
        for part, key, i in zip(new, keys, self.whole.get(keys) if new else ()):
            self.known[part] = (i,) if i >= 0 else tuple(merge_bytes(key, self.ranks))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of whole texts of any length, as tiktoken's ``encode_ordinary`` gives them."""
        cut = [self.split(text) for text in texts]
        self.learn(set(chain.from_iterable(cut)))
        return [list(chain.from_iterable(map(self.known.__getitem__, parts))) for parts in cut]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def map_ids(docs: DataFrame, ranks: dict[bytes, int], derive: Callable[[list[int], Encoder], tuple], schema: str, key: str = "doc_id", text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Encode every text and give ``derive(ids, encoder)``, a tuple of the columns after ``key`` in ``schema``.

    One row for each input row, in a pass without a shuffle; other columns are left out.  A null text is an empty one
    and a null key stays null.
    """
    ship_package()
    # The vocabulary's size doesn't depend on the data.  A Python worker keeps a broadcast value for all its tasks, and
    # with it what the encoder has learnt.
    shared = docs.sparkSession.sparkContext.broadcast((ranks, PerfectHash(ranks).state(), {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, whole, known = shared.value
        encoder = Encoder(ranks, pattern, PerfectHash.of(whole), known)
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            for low in range(0, len(batch), 64):
                keys, texts = batch.slice(low, 64).columns
                rows = [derive(ids, encoder) for ids in encoder.encode([text or "" for text in texts.to_pylist()])]
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, zip(*rows))], names=names)

    return docs.select(key, text).mapInArrow(run, schema)


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``key`` and ``ids``, the token ids of each whole text."""
    kind = docs.schema[key].dataType.simpleString()
    return map_ids(docs, ranks, lambda ids, _: (np.array(ids, np.int32),), f"{key} {kind}, ids array<int>", key, text, pattern)


def decode(encoded: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and ``text``, the texts that ``encode`` was given; null ids give an empty text."""
    ship_package()
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kind = encoded.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = {i: token for token, i in shared.value.items()}
        for batch in batches:
            texts = [b"".join(map(of.__getitem__, row.as_py() or [])).decode("utf-8", "replace") for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[key, "text"])

    return encoded.select(key, ids).mapInArrow(run, f"{key} {kind}, text string")
