"""One-to-one matching in time: each row takes the first free row of the other side that follows it soon enough."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet._shipping import ship_package


def activity_runs(rows: DataFrame, key: str, time: str, pause: int) -> DataFrame:
    """Add ``run``: a number that changes within a key only where its rows pause for more than ``pause``.

    Rows are first reduced to the blocks of time that a key is active in, so the window sees those and not the rows.
    """
    block = F.floor(F.col(time) / pause)
    ordered = Window.partitionBy(key).orderBy("block")
    active = rows.select(key, block.alias("block")).distinct()
    starts = F.when(F.col("block") - F.lag("block").over(ordered) == 1, 0).otherwise(1)
    runs = active.withColumn("starts", starts).select(key, "block", F.sum("starts").over(ordered).alias("run"))
    return rows.withColumn("block", block).join(runs, [key, "block"]).drop("block")


def match_in_turn(asks: DataFrame, offers: DataFrame, key: str, time: str, ask_id: str, offer_id: str, within: int) -> DataFrame:
    """Serve ``asks`` by time, then id: each takes the earliest offer of its key that is free and at most ``within`` later.

    ``time`` is an integer column of both sides; ties between offers go to the smaller ``offer_id``.  Every ask and every
    offer is in the result once: ``key``, ``ask_id`` (null if no ask took the offer) and the other columns of ``offers``
    (null if the ask got none).  Rows without key or time belong to neither side and are left out.

    Pauses longer than ``within`` cut a key's rows into runs that tasks work through on their own.  Within a run rows
    stream by in order, and only asks that still wait are held in memory.
    """
    ship_package()
    offered = F.struct(*[c for c in offers.columns if c not in (key, time)])
    kind = offers.select(offered.alias("offer")).schema["offer"].dataType
    both = asks.select(key, time, F.lit(0).alias("side"), F.col(ask_id).alias("id"), F.lit(None).cast(kind).alias("offer")).unionAll(
        offers.select(key, time, F.lit(1), F.col(offer_id), offered))
    runs = activity_runs(both.where(F.col(key).isNotNull() & F.col(time).isNotNull()), key, time, within)
    lined_up = runs.repartition(key, "run").sortWithinPartitions(key, time, "side", "id")

    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, current, keys, offer = deque(), None, None, None

        def alone(left: list) -> pa.RecordBatch:
            owners, ids = zip(*left)
            return pa.RecordBatch.from_arrays([pa.array(owners, keys), pa.array(ids, pa.int64()), pa.nulls(len(left), offer)], names=["key", "ask", "offer"])

        for batch in batches:
            keys, offer = batch.schema.types[0], batch.schema.types[4]
            left, takers, taken = [], [], []
            for i, (owner, at, side, own) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(4)))):
                if owner != current:
                    left += [(current, ask) for _, ask in waiting]
                    waiting.clear()
                    current = owner
                while waiting and waiting[0][0] < at - within:
                    left.append((current, waiting.popleft()[1]))
                if side == 0:
                    waiting.append((at, own))
                else:
                    taken.append(i)
                    takers.append(waiting.popleft()[1] if waiting else None)
            at = pa.array(taken, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), pa.array(takers, pa.int64()), batch.column(4).take(at)], names=["key", "ask", "offer"])
            if left:
                yield alone(left)
        if waiting:
            yield alone([(current, ask) for _, ask in waiting])

    schema = f"key {asks.schema[key].dataType.simpleString()}, ask long, offer {kind.simpleString()}"
    found = lined_up.select(key, time, "side", "id", "offer").mapInArrow(serve, schema)
    return found.select(F.col("key").alias(key), F.col("ask").alias(ask_id), "offer.*")
