"""User logic with state and timers for each key of a stream.

A processor is a class with the methods of Spark's ``StatefulProcessor``.  It may keep single values, lists and maps,
let them expire, and set timers by event time or by the clock.  State lives in the checkpoint and outlasts restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from rillet._shipping import ship_package
from rillet.functions import tidy_name
from rillet.streaming.runner import run

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
CART_COLUMNS = ["cart_id", "guid", "abandoned_at", "adds", "items"]
USER_GROUPS = 256  # part of the state's layout: a checkpoint needs the number that it began with


def process_keyed(rows: DataFrame, key: str, processor: StatefulProcessor, schema: str, time: str = "none") -> DataFrame:
    """What ``processor`` makes of each key's rows.  ``time`` is that of its timers: ``none``, ``eventTime`` or ``processingTime``.

    Timers by event time need a watermark on ``rows``.  Frames with text should have the type ``object``.  Start the
    result with :func:`run_keyed`.
    """
    ship_package()
    return rows.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=StructType.fromDDL(schema), outputMode="Append", timeMode=time)


def run_keyed(rows: DataFrame, out: str, checkpoint: str, every: str | None = None, clock: bool = False) -> StreamingQuery:
    """Append the result of :func:`process_keyed` to Parquet.

    With timers by the ``clock`` a live query goes on without input; a draining one would never end, so it leaves
    timers that are still open to the next run.
    """
    conf = rows.sparkSession.conf
    wanted = {STATE_STORE: ROCKSDB, **({IDLE_BATCHES: "false"} if clock and every is None else {})}
    before = {name: conf.get(name) for name in wanted}
    try:  # a query keeps the settings that it starts with
        for name, value in wanted.items():
            conf.set(name, value)
        return run(rows.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, every)
    finally:
        for name, value in before.items():
            conf.set(name, value)


def gather(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    """A key's rows of a micro-batch in order."""
    return pd.concat(list(rows), ignore_index=True).sort_values(order, kind="stable", ignore_index=True)


class IdleFeeds(StatefulProcessor):
    """Tells when a feed has been silent for ``timeout_ms`` by the clock, and again when it resumes.

    The first alert has no ``idle_to``.  Gaps between rows that arrive together are told as well.
    """

    def __init__(self, timeout_ms: int) -> None:
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "us long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        us = np.sort(np.concatenate([part["us"].to_numpy(np.int64) for part in rows]))
        before = np.concatenate([[self.last.get()[0] if self.last.exists() else us[0]], us[:-1]])
        self.last.update((int(max(us[-1], before[0])),))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.timeout_ms)
        gap = us - before > self.timeout_ms * 1000
        yield pd.DataFrame({"source": [key[0]] * int(gap.sum()), "idle_from": before[gap], "idle_to": us[gap]}, dtype=object)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"source": [key[0]], "idle_from": [self.last.get()[0]], "idle_to": [None]}, dtype=object)

    def close(self) -> None:
        pass


def idle_feeds(lines: DataFrame, timeout_ms: int = 3000) -> DataFrame:
    """``source``, ``idle_from`` and ``idle_to`` of each silence of a feed; run it with ``clock``."""
    rows = lines.select("source", F.unix_micros("arrival_ts").alias("us"))
    found = process_keyed(rows, "source", IdleFeeds(timeout_ms), "source string, idle_from long, idle_to long", "processingTime")
    return found.select("source", *(F.timestamp_micros(name).alias(name) for name in ("idle_from", "idle_to")))


class AbandonedCarts(StatefulProcessor):
    """Follows the open carts of a group of users and tells when one has been left alone for ``silence_us``.

    State is read and written once for the whole group, as calls to the state store cost far more than rows.  It holds
    users with an open cart or recent events only.  Rows come in order of arrival, so one that isn't after its user's
    last one is a copy of it.
    """

    def __init__(self, silence_us: int) -> None:
        self.silence_us = silence_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.users = handle.getListState("users", "guid string, seen_us long, seen_id long, cart_id long, last_us long, adds long, items array<string>")

    def closes(self, cart: tuple) -> int:
        """The first millisecond at which nothing can join the cart any more."""
        return (cart[1] + self.silence_us) // 1000 + 1

    def abandoned(self, guid: str | None, cart: tuple, items: dict[str, None]) -> tuple:
        return cart[0], guid, cart[1] + self.silence_us, cart[2], list(items)

    def load(self) -> dict:
        """Each user's last row seen, open cart (its id, last addition and number of additions) and items in order."""
        return {guid: ((us, log_id), None if cart[0] is None else tuple(cart), dict.fromkeys(items)) for guid, us, log_id, *cart, items in self.users.get()}

    def save(self, users: dict, now_ms: int) -> None:
        """Store the users that still matter, and wake up when the first of their carts runs out."""
        rows = [(guid, *seen, *(cart or (None, None, None)), list(items)) for guid, (seen, cart, items) in users.items() if cart or seen[0] + self.silence_us >= now_ms * 1000]
        self.users.put(rows) if rows else self.users.clear()
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if ends := [self.closes(cart) for _, cart, _ in users.values() if cart]:
            self.handle.registerTimer(min(ends))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        users, out = self.load(), []
        columns = ["guid", "us", "log_id", "ordered", "item"]
        for guid, us, log_id, ordered, item in gather(rows, ["us", "log_id"])[columns].itertuples(index=False):
            seen, cart, items = users.get(guid, ((-(2**63), 0), None, {}))
            if (us, log_id) <= seen:
                continue
            if cart and us > cart[1] + self.silence_us:
                out.append(self.abandoned(guid, cart, items))
                cart = None
            if ordered:
                cart = None
            else:
                cart = (cart[0], us, cart[2] + 1) if cart else (log_id, us, 1)
                items = items if cart[2] > 1 else {}
                if item is not None:
                    items[item] = None
            users[guid] = (us, log_id), cart, items if cart else {}
        self.save(users, timerValues.getCurrentWatermarkInMs())
        yield pd.DataFrame(out, columns=CART_COLUMNS, dtype=object)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        users, now_ms = self.load(), timerValues.getCurrentWatermarkInMs()
        over = {guid: (cart, items) for guid, (_, cart, items) in users.items() if cart and self.closes(cart) <= now_ms}
        self.save(users | {guid: (users[guid][0], None, {}) for guid in over}, now_ms)
        yield pd.DataFrame([self.abandoned(guid, *left) for guid, left in over.items()], columns=CART_COLUMNS, dtype=object)

    def close(self) -> None:
        pass


def abandoned_carts(events: DataFrame, silence_s: int = 1800) -> DataFrame:
    """A row for each cart to which its user neither added anything nor ordered for ``silence_s`` seconds.

    ``events`` arrive in order of ``arrival_ts``, then ``log_id``.  ``items`` are the cart's distinct items, first added
    first.  The watermark on the arrival time closes carts while their users are silent.
    """
    name = tidy_name("event_id")
    steps = events.withWatermark("arrival_ts", "0 seconds").where(name.isin("addcart", "submitorder"))
    rows = steps.select(
        F.pmod(F.xxhash64("guid"), F.lit(USER_GROUPS)).alias("users"), F.col("guid").cast("string").alias("guid"), "log_id", "arrival_ts",
        F.unix_micros("arrival_ts").alias("us"), (name == "submitorder").alias("ordered"), F.col("event_info")["itemId"].alias("item"))
    schema = "cart_id long, guid string, abandoned_at long, adds long, items array<string>"
    found = process_keyed(rows, "users", AbandonedCarts(silence_s * 1_000_000), schema, "eventTime")
    return found.withColumns({"guid": F.col("guid").cast("long"), "abandoned_at": F.timestamp_micros("abandoned_at")})
