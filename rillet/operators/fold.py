"""A running fold of each key's rows with any associative function, one result per input row.

A loop over a key's rows would need all of them in one task.  Here the rows are cut into blocks of the ordering column:
each block is folded by itself, the blocks' totals are folded in order, and each block then starts again from what came
before it.  So a hot key is spread over as many tasks as it has blocks.  Rows are shuffled to their blocks once; only what
blocks start from is sent after them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet._shipping import ship_package
from rillet.functions import epoch_block


def plain(column: pa.Array) -> list:
    """``to_pylist``, which is slow for structs, with their fields read as columns."""
    if not pa.types.is_struct(column.type) or not column.type.num_fields:
        return column.to_pylist()
    names = [field.name for field in column.type]
    fields = zip(*(field.to_pylist() for field in column.flatten()))
    return [dict(zip(names, row)) if valid else None for valid, row in zip(column.is_valid().to_pylist(), fields)]


def rolling_fold(
    df: DataFrame, key: str, order_by: Sequence[str], value: str | Column, combine: Callable[[Any, Any], Any],
    out: str = "folded", block: int = 1 << 16,
) -> DataFrame:
    """``combine`` of all values of the key up to each row, in ``order_by`` order.

    ``combine(before, after)`` gets Python values, a struct as a dict, and returns one of the same type.  It must be
    associative, but the order of its arguments may matter.  The first value stands for itself; nulls are skipped, and the
    result is null while all values are null.  ``order_by`` names columns that together are unique within a key, of which
    the first is integral and cut at multiples of ``block``.  Null keys are one key.  Output: ``order_by``, ``key``, ``out``.
    ``value`` is a column's name, or an expression that is evaluated after the shuffle, which then needn't carry it.
    """
    ship_package()
    kind = {name: df.schema[name].dataType.simpleString() for name in [key, *order_by]}
    value = F.col(value) if isinstance(value, str) else value
    item = df.select(value).schema[0].dataType.simpleString()
    order = [f"o{i}" for i in range(len(order_by))]
    longest = max(df.columns, key=len)  # names made of it are new
    place, start, number = (longest + end for end in ("_block", "_start", "_number"))

    def in_order(rows: DataFrame) -> DataFrame:
        """Rows by block, numbered from 1, with their values; a block's ``start`` comes first.

        The window keeps a block together whatever becomes of the shuffles before it, and values are made after its sort.
        """
        window = Window.partitionBy(key, place).orderBy(F.isnull(start), *order_by)
        rows = rows.withColumn(number, F.row_number().over(window))
        return rows.select(F.col(key).alias("k"), F.col(place).alias("b"), F.col(number).alias("i"), F.isnull(start).alias("own"), F.coalesce(start, value).alias("v"), *(F.col(name).alias(o) for o, name in zip(order, order_by)))

    def add(total: Any, item: Any) -> Any:
        return total if item is None else item if total is None else combine(total, item)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each block, from rows in order."""
        at = total = None
        for batch in batches:
            done = []
            for k, b, i, item in zip(*(plain(batch[name]) for name in "kbiv")):
                if i == 1:
                    done.append((at, total))
                    at, total = (k, b), None
                total = add(total, item)
            yield table(done, batch.schema)
            schema = batch.schema
        if at is not None:
            yield table([(at, total)], schema)

    def table(done: list, schema: pa.Schema) -> pa.RecordBatch:
        done = [(*at, total) for at, total in done if at is not None]
        columns = zip(*done) if done else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(list(c), schema.field(name).type) for name, c in zip("kbv", columns)], names=["k", "b", "v"])

    def before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each block starts from, from totals in order."""
        key, total = None, None
        for batch in batches:
            found = []
            for k, item in zip(batch["k"].to_pylist(), plain(batch["v"])):
                if k != key:
                    key, total = k, None
                found.append(total)
                total = add(total, item)
            yield pa.RecordBatch.from_arrays([batch["k"], batch["b"], pa.array(found, batch.schema.field("v").type)], names=["k", "b", "v"])

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            found = []
            for i, item in zip(batch["i"].to_pylist(), plain(batch["v"])):
                total = add(None if i == 1 else total, item)
                found.append(total)
            columns = [*(batch[name] for name in order), batch["k"], pa.array(found, batch.schema.field("v").type)]
            yield pa.RecordBatch.from_arrays(columns, names=[*order_by, key, out]).filter(batch["own"])

    brief = f"k {kind[key]}, b long, v {item}"
    dealt = df.withColumn(place, epoch_block(order_by[0], block)).repartition(key, place).withColumn(start, F.lit(None).cast(item))
    in_blocks = in_order(dealt).select("k", "b", "i", "v").mapInArrow(totals, brief)
    starts = in_blocks.repartition("k").sortWithinPartitions("k", "b").mapInArrow(before, brief).where("v is not null")
    starts = starts.repartition("k", "b").select(F.col("k").alias(key), F.col("b").alias(place), F.col("v").alias(start))
    names = ", ".join(f"`{name}` {kind[name]}" for name in [*order_by, key])
    return in_order(dealt.unionByName(starts, allowMissingColumns=True)).mapInArrow(running, f"{names}, `{out}` {item}")
