"""Per-row results on streams that depend on all earlier rows of a key, however many rows a key has.

A micro-batch goes through the batch operator, which spreads a hot key over many tasks.  What the operator has to know
of earlier micro-batches fits into one row for each key, its carry, which takes part as if it were a row of the batch.
Results and new carries are committed together, so a repeated micro-batch neither loses nor repeats anything.

Each micro-batch stores the carries that it changed, and every ``SNAPSHOT``-th one those of all keys.  Results equal the
batch operator's as long as the ordering column never goes back from one micro-batch to the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillet.operators import joins, rolling
from rillet.streaming.runner import run
from rillet.streaming.tables import commit, read_committed

SNAPSHOT = 16


def latest_carries(spark: SparkSession, root: str, key: str, schema: StructType, batch_id: int) -> DataFrame:
    """Each key's carry before micro-batch ``batch_id``, with the key in the struct ``_k``, so that null is a key too."""
    since = (batch_id - 1) // SNAPSHOT * SNAPSHOT
    rows = read_committed(spark, root, "carry", schema, with_batch=True).where(F.col("batch_id").between(since, batch_id - 1))
    last = F.max_by(F.struct(*schema.fieldNames()), "batch_id").alias("row")
    return rows.groupBy(F.struct(F.col(key).alias("k")).alias("_k")).agg(last).select("_k", "row.*")


def run_carrying(
    stream: DataFrame, key: str, schema: str, step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
    out: str, checkpoint: str, every: str | None = None,
) -> StreamingQuery:
    """Write ``step(batch, carries)``, which gives the batch's results and its keys' new carries, to ``rows`` and ``carry``.

    ``carries`` has those of the batch's keys only; ``schema`` is that of a carry, ``key`` included.
    """
    fields = StructType.fromDDL(schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            known = latest_carries(batch.sparkSession, out, key, fields, batch_id)
            here = batch.select(F.struct(F.col(key).alias("k")).alias("_k")).distinct()
            rows, carry = step(batch, known.join(here, "_k", "left_semi").drop("_k"))
            if batch_id % SNAPSHOT == 0:
                carry = carry.unionByName(known.join(here, "_k", "left_anti").drop("_k"))
            commit(out, batch_id, {"rows": rows, "carry": carry.select(*fields.fieldNames())})
        finally:
            batch.unpersist()

    return run(stream.writeStream.foreachBatch(write), checkpoint, every)


def rolling_step(kind: str, key: str, order_by: str, value: str, time: str) -> Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
    """A step for the running ``sum``, ``min`` or ``min_by`` of ``value``.

    The carry looks like an input row: the sum so far at the last place, the minimum so far at the first place, or the
    row that holds the minimum.
    """
    place = F.struct(order_by, time)
    summaries = {
        "sum": (F.max(place), F.sum(value)),
        "min": (F.min(place), F.min(value)),
        "min_by": (F.coalesce(F.max_by(place, F.when(F.col(value).isNotNull(), F.struct(-F.col(value).cast("long"), order_by))), F.min(place)), F.min(value)),
    }

    def step(batch: DataFrame, carries: DataFrame) -> tuple[DataFrame, DataFrame]:
        first = batch.agg(F.min(order_by)).first()[0]
        both = batch.select(order_by, key, value, time).unionByName(carries)
        if kind == "sum":
            rows = rolling.rolling_sum(both, key, order_by, value)
        elif kind == "min":
            rows = rolling.rolling_min(both, key, order_by, value, [order_by, time])
        else:
            rows = rolling.rolling_min_by(both, key, order_by, value)
        at, total = summaries[kind]
        carry = both.groupBy(key).agg(at.alias("at"), total.alias(value)).select(f"at.{order_by}", key, value, f"at.{time}")
        return rows.where(F.col(order_by) >= F.lit(first)), carry

    return step


def as_of_step(*event_cols: str) -> Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
    """A step for events of a connected stream with the profile known at their arrival; a carry is a user's latest profile."""
    profile = ["guid", "arrival_ts", "update_id", "age", "city"]

    def step(batch: DataFrame, carries: DataFrame) -> tuple[DataFrame, DataFrame]:
        events = batch.where("side = 'event'").select(*dict.fromkeys([*event_cols, "guid", "arrival_ts"]))
        updates = batch.where("side = 'profile'").select(*profile).unionByName(carries)
        rows = joins.enrich_as_of(
            events, updates, key="guid", time="arrival_ts", update_order="update_id", event_cols=event_cols, attr_cols=["age", "city"])
        last = F.max_by(F.struct(*profile), F.struct("arrival_ts", "update_id")).alias("last")
        return rows, updates.groupBy("guid").agg(last).select("last.*")

    return step
