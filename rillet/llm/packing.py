"""Pack token sequences of many lengths into as few fixed-size training sequences as possible.

Pieces differ only by their length here, and there are at most ``capacity`` lengths.  So Spark counts the pieces of
each length, the driver plans over that bounded table, and the tasks deal the pieces to the planned places.  The plan
follows the minimum-bin-slack rule: each sequence takes the longest piece that is left, and a subset-sum over the other
lengths, kept as bits of an integer, finds the combination that fills it best.  Equal sequences are planned once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet._shipping import ship_package
from rillet.llm.text import lower_table
from rillet.session import shared_dir

if TYPE_CHECKING:
    from tokenizers import Tokenizer

CAPACITY = 2048


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The fullest combination of at most ``room``, as copies by length, preferring long pieces.

    Bit s of ``sums`` says that some combination of the lengths so far adds up to s.
    """
    steps, sums = [], 1
    mask = (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, part = min(counts[length], room // length), 1
        while left:  # 1, 2, 4 ... copies make up every number of copies
            copies = min(part, left)
            steps.append((length, copies, sums))
            sums |= sums << length * copies & mask
            left, part = left - copies, part * 2
        if sums >> room & 1:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + copies
            total -= length * copies
    return taken


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How many sequences hold which copies by length; each piece in ``counts`` is used exactly once."""
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        longest = max(left)
        rest = {length: n - (length == longest) for length, n in left.items() if n > (length == longest)}
        bin_ = {longest: 1}
        for length, copies in fill(rest, capacity - longest).items():
            bin_[length] = bin_.get(length, 0) + copies
        times = min(left[length] // copies for length, copies in bin_.items())
        plan.append((times, bin_))
        for length, copies in bin_.items():
            left[length] -= times * copies
            if not left[length]:
                del left[length]
    return plan


def pack(pieces: DataFrame, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece"), capacity: int = CAPACITY) -> DataFrame:
    """Give each row its ``sequence_id`` and its ``offset`` there; offsets leave no gaps from 0.

    ``length`` must lie between 1 and ``capacity``; rows with a null length are left out.  Rows keep all their columns,
    and rows that are equal in all columns are separate pieces.  The input is read twice, so it should be a stored table.
    """
    ship_package()
    spark = pieces.sparkSession
    pieces = pieces.where(F.col(length).isNotNull())
    # A length may hold a third of all rows, so the places of its rows are counted in shares.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = pieces.withColumn("_share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    counted = spread.groupBy(length, "_share").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(length).orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    begun = counted.select(length, "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    totals = {row[0]: row[1] for row in counted.groupBy(length).agg(F.sum("_n")).collect()}  # at most ``capacity`` rows

    places, sequence, used = [], 0, dict.fromkeys(totals, 0)
    for times, bin_ in plan_bins(totals, capacity):
        offset = 0
        for size, copies in bin_.items():
            places.append((size, used[size], copies, sequence, offset))
            used[size] += copies * times
            offset += copies * size
        sequence += times
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(table)  # a few rows a length

    schema = StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, first, copies, sequence, start = shared.value.T
        where = {int(size): slice(*np.searchsorted(sizes, [size, size + 1])) for size in np.unique(sizes)}
        for batch in batches:
            size, rank = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (batch.num_columns - 2, batch.num_columns - 1))
            at = np.empty(len(size), np.int64)
            for each in np.unique(size).tolist():
                rows, own = size == each, where[each]
                at[rows] = own.start + np.searchsorted(first[own], rank[rows], "right") - 1
            place = rank - first[at]
            columns = [*batch.columns[:-2], pa.array(sequence[at] + place // copies[at]), pa.array(start[at] + place % copies[at] * size)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    within = Window.partitionBy(length, "_share").orderBy(*order)
    ranked = spread.withColumn("_rank", F.row_number().over(within) - 1).join(begun, [length, "_share"])
    return ranked.select(*pieces.columns, F.col(length).cast("long").alias("_size"), (F.col("_rank") + F.col("_before")).alias("_place")).mapInArrow(deal, schema)


def encode_words(tokenizer: Tokenizer, words: list[bytes], run: int = 64) -> Iterator[tuple[bytes, bytes]]:
    """Each word and its ids.  Runs of words are encoded together, with a control character between them as a mark."""
    mark = tokenizer.encode("\x01", add_special_tokens=False).ids
    plain = [word for word in words if b"\x01" not in word] if len(mark) == 1 else []
    runs = [plain[i : i + run] for i in range(0, len(plain), run)]
    for some, found in zip(runs, tokenizer.encode_batch_fast([b" \x01 ".join(some).decode() for some in runs], add_special_tokens=False)):
        ids = np.array(found.ids, np.uint32)
        data, ends = ids.tobytes(), [*(np.flatnonzero(ids == mark[0]) * 4).tolist(), len(ids) * 4]
        start = 0
        for word, end in zip(some, ends):
            yield word, data[start:end]
            start = end + 4
    if len(plain) < len(words):
        for word in set(words).difference(plain):
            yield word, np.array(tokenizer.encode(word.decode(), add_special_tokens=False).ids, np.uint32).tobytes()


def tokenize(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Cut each whole text into pieces of at most ``capacity`` token ids; its ids end with the id ``end``.

    ``tokenizer`` is the JSON of a word-based tokenizer of the tokenizers library that folds case.  Gives ``key``, ``piece`` (from 0),
    ``start`` (ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  A null text is an
    empty one, with the id ``end`` alone; a null key stays null.
    """
    ship_package()
    # One vocabulary.  A Python worker keeps a broadcast value, and with it its tokenizer and the ids of words it has met.
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, {}, []))
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        model, known, ready = shared.value
        if not ready:
            ready.append(Tokenizer.from_str(model))
            ready[0].encode_special_tokens = True  # words that become special strings in lower case are ordinary text
        words_of = ready[0]
        special = {f" {mark['content']}".encode(): np.uint32(mark["id"]).tobytes() for mark in json.loads(model)["added_tokens"] if mark["special"]}
        parts = re.compile(b"(%s)" % b"|".join(re.escape(mark[1:]) for mark in special)) if special else None
        last, lower = np.uint32(end).tobytes(), lower_table().tobytes()
        marks = {mark[0]: ids for mark, ids in encode_words(words_of, [b".", b",", b";", b":", b"!", b"?"])}
        for batch in batches:
            for low in range(0, len(batch), 256):
                keys, texts = batch.slice(low, 256).columns
                # The tokenizer folds case, and no token spans white space.  Special strings come before both.
                cut = []
                for text in texts.cast(pa.binary()).to_pylist():
                    text = text or b""
                    if parts and parts.search(text):
                        cut.append([word for i, part in enumerate(parts.split(text)) for word in ([b" " + part] if i % 2 else part.translate(lower).split())])
                    else:
                        cut.append(text.translate(lower).split())
                known.update(special)
                words = set().union(*cut)
                new = words.difference(known)
                if len(known) + len(new) > 800_000:  # most words are rare: keep those in use
                    kept = {word: known[word] for word in words.intersection(known)}
                    known.clear()
                    known.update(kept)
                # A mark after a letter is a token of its own, so "word." needs no more than "word".
                bare = {word: word[:-1] for word in new if len(word) > 1 and word[-1] in marks and 97 <= word[-2] <= 122}
                known.update(encode_words(words_of, list((new - bare.keys()).union(bare.values()).difference(known))))
                known.update((word, known[rest] + marks[word[-1]]) for word, rest in bare.items())
                rows = []
                for i, words in enumerate(cut):
                    ids = b"".join(map(known.__getitem__, words)) + last
                    rows += [(i, at // capacity, at, ids[4 * at : 4 * (at + capacity)]) for at in range(0, len(ids) // 4, capacity)]
                row, piece, start, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], names=[key, "piece", "start", "length", "ids"])

    return docs.select(key, text).mapInArrow(run, f"{key} {kind}, piece int, start long, length long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pack whole texts: the place of each piece, with a checksum of its ids (CRC-32 of their bytes).

    Only texts of more than ``capacity`` ids are cut.  The places are stored once under ``spark.checkpoint.dir``.
    """
    shared_dir(docs.sparkSession)
    pieces = tokenize(docs, tokenizer, key, text, capacity=capacity).select(key, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces.checkpoint(), order=(key, "piece"), capacity=capacity)
