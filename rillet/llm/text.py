"""Texts as flat UTF-8 byte arrays: word spans and hashes for whole batches at once.

Python functions on Spark tasks receive a text column as an Arrow array.  These helpers work on its byte buffer with
numpy, so the cost per word is a few array steps and never a Python call.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_table() -> np.ndarray:
    """Maps the bytes A-Z to a-z and keeps all others."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def alphanumeric_table() -> np.ndarray:
    """True for the bytes of a-z, A-Z, 0-9 and of every non-ASCII character."""
    table = np.zeros(256, bool)
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        table[low:high] = True
    return table


def nonspace_table() -> np.ndarray:
    """True for every byte but space, tab, line feed, vertical tab, form feed and carriage return."""
    table = np.ones(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = False
    return table


def slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes, which bounds the memory of what follows.

    Yields the run's first row, its bytes, and the offsets of its rows in them (one more than rows).
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``inside`` bytes, none of which crosses rows.

    The third array holds each row's first word, so row i has the words ``first[i]`` to ``first[i + 1]``.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    here = word[1:-1]
    starts = np.flatnonzero(here & (edge[:-1] | ~word[:-2]))
    ends = np.flatnonzero(here & (edge[1:] | ~word[2:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans: equal bytes give equal hashes, wherever they stand."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
    powers = np.cumprod(np.full(len(data) + 1, BASE, np.uint64))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:-1], out=total[1:])
    back = np.cumprod(np.full(len(data) + 1, INVERSE, np.uint64))
    return mix((total[ends] - total[starts]) * back[starts])


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the word at which each starts.

    A row with fewer words has one shingle of all of them; a row without words has none.
    """
    end = np.repeat(first[1:], np.diff(first))
    start = np.arange(len(words))
    whole = start + size <= end
    whole[first[:-1][np.diff(first) > 0]] = True
    start, end = start[whole], end[whole]
    total = np.zeros(len(start), np.uint64)
    for i in range(size):
        there = start + i < end
        total = total * np.uint64(BASE) + np.where(there, words[np.minimum(start + i, len(words) - 1)], np.uint64(1))
    return mix(total), start


def binary_rows(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Cut a flat array at ``first`` into one binary value a row."""
    data = np.ascontiguousarray(values)
    offsets = (np.asarray(first, np.int64) * data.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by ``keys`` (numbers), and the rows at which groups start or end.

    Of a task's rows only one batch and the group that it cuts are held at a time.
    """
    rest = None
    for batch in chain(batches, [None]):  # None: the end
        table = pa.Table.from_batches([batch]) if batch is not None else None
        if rest is not None:
            table = rest if table is None else pa.concat_tables([rest, table])
        if table is None or not len(table):
            continue
        new = np.zeros(len(table) - 1, bool)
        for key in keys:
            values = table[key].to_numpy()
            new |= values[1:] != values[:-1]
        edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]])
        if batch is not None:  # the last group may go on in the next batch
            rest, edges = table.slice(edges[-2]), edges[:-1]
        if len(edges) > 1:
            yield table.slice(0, edges[-1]), edges
