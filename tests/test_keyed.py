"""Keyed user logic with state and timers on streams, over restarts and by the clock."""

import random
import time

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from rillet.streaming import keyed


class Visits(StatefulProcessor):
    """Counts a user's visits and pages, and tells them five seconds after the last visit."""

    def init(self, handle):
        self.handle = handle
        self.count = handle.getValueState("count", "n long")
        self.order = handle.getListState("order", "page string")
        self.pages = handle.getMapState("pages", "page string", "n long")

    def handleInputRows(self, key, rows, timerValues):
        rows = pd.concat(list(rows))
        self.count.update(((self.count.get()[0] if self.count.exists() else 0) + len(rows),))
        for page in rows.sort_values("second").page:
            self.order.appendValue((page,))
            self.pages.updateValue((page,), ((self.pages.getValue((page,))[0] if self.pages.containsKey((page,)) else 0) + 1,))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(int(rows.second.max() + 5) * 1000)
        yield pd.DataFrame({"user": [], "told": []}, dtype=object)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        pages = sorted((page[0], n[0]) for page, n in self.pages.iterator())
        yield pd.DataFrame({"user": [key[0]], "told": [f"{self.count.get()[0]} {''.join(row[0] for row in self.order.get())} {pages}"]}, dtype=object)

    def close(self):
        pass


def test_user_class_keeps_its_state_over_a_restart_and_fires_a_timer(spark, scratch):
    schema = "user string, page string, second long, ts timestamp"
    for rows in ([("a", "x", 1), ("b", "x", 2)], [("a", "y", 3), ("a", "x", 4)], [("c", "x", 60)]):
        spark.createDataFrame(rows, "user string, page string, second long").withColumn("ts", F.timestamp_seconds("second")).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in").withWatermark("ts", "0 seconds")
        keyed.run_keyed(keyed.process_keyed(stream, "user", Visits(), "user string, told string", "eventTime"), f"{scratch}/out", f"{scratch}/state")
    assert {r.user: r.told for r in spark.read.parquet(f"{scratch}/out").collect()} == {"a": "3 xyx [('x', 2), ('y', 1)]", "b": "1 x [('x', 1)]"}


def test_silent_feeds_are_told_by_the_clock_and_when_they_resume(spark, scratch):
    def land():
        spark.range(1).select(F.lit("feed").alias("source"), F.current_timestamp().alias("arrival_ts")).write.mode("append").parquet(f"{scratch}/in")

    def told(n):
        end = time.time() + 60
        while time.time() < end:
            query.exception()
            found = spark.read.schema("source string, idle_from timestamp, idle_to timestamp").parquet(f"{scratch}/out").collect()
            if len(found) >= n:
                return found
            time.sleep(0.5)
        raise AssertionError("no alert within a minute")

    land()
    stream = spark.readStream.schema("source string, arrival_ts timestamp").parquet(f"{scratch}/in")
    query = keyed.run_keyed(keyed.idle_feeds(stream), f"{scratch}/out", f"{scratch}/state", every="500 milliseconds", clock=True)
    try:
        first = told(1)
        assert [(r.source, r.idle_to) for r in first] == [("feed", None)]
        land()
        resumed = [r for r in told(2) if r.idle_to is not None]
        assert resumed[0].idle_from == first[0].idle_from and (resumed[0].idle_to - resumed[0].idle_from).total_seconds() > 3
    finally:
        query.stop()


def carts(events):
    """(cart_id, guid, last add, adds, items) of each abandoned cart by a plain loop over distinct events."""
    open_, out = {}, []
    for second, log_id, guid, name, item in sorted(set(events), key=lambda e: e[:2]) + [(10**6, 0, guid, "submitOrder", None) for guid in range(4)]:
        cart = open_.get(guid)
        if cart and second > cart[2] + 1800:
            out.append(open_.pop(guid))
            cart = None
        if name.strip().lower() == "submitorder":
            open_.pop(guid, None)
        elif name.strip().lower() == "addcart":
            cart = open_.setdefault(guid, [log_id, guid, second, 0, []])
            cart[2], cart[3] = second, cart[3] + 1
            if item and item not in cart[4]:
                cart[4].append(item)
    return sorted(out)


def test_abandoned_carts_equal_a_plain_loop(spark, scratch):
    rng = random.Random(3)
    names = ["addCart"] * 5 + [" ADDCART\n", "submitOrder", "pageView"]
    events = [(rng.randrange(1, 41) * 600, i, rng.randrange(4), rng.choice(names), rng.choice(["p", "q", "r", None])) for i in range(150)]
    events += events[::7]  # landed twice
    schema = "log_id long, guid long, event_id string, event_info map<string,string>, arrival_ts timestamp"
    for low, high in ((0, 9000), (9000, 9001), (9001, 10**5), (10**5, 10**7)):
        rows = [(i, g, name, {"itemId": item}, s) for s, i, g, name, item in [*events, (10**6, 999, -1, "submitOrder", None)] if low <= s < high]
        landed = spark.createDataFrame(rows, schema.replace("arrival_ts timestamp", "second long"))
        landed.select("log_id", "guid", "event_id", "event_info", F.timestamp_seconds("second").alias("arrival_ts")).write.mode("append").parquet(f"{scratch}/in")
        keyed.run_keyed(keyed.abandoned_carts(spark.readStream.schema(schema).parquet(f"{scratch}/in")), f"{scratch}/out", f"{scratch}/state")
    got = spark.read.parquet(f"{scratch}/out").select("cart_id", "guid", F.unix_seconds("abandoned_at") - 1800, "adds", "items")
    assert sorted(map(list, got.collect())) == carts(events)


class Kept:
    """State, timers and clock of one key, counting reads and writes."""

    def __init__(self):
        self.rows, self.timers, self.calls = [], [], 0

    def getListState(self, name, schema):
        return self

    def get(self):
        self.calls += 1
        return iter(self.rows)

    def put(self, rows):
        self.calls += 1
        self.rows = rows

    def clear(self):
        self.put([])

    def listTimers(self):
        return iter(self.timers)

    def deleteTimer(self, timer):
        self.timers.remove(timer)

    def registerTimer(self, timer):
        self.timers.append(timer)

    def getCurrentWatermarkInMs(self):
        return self.now


def test_carts_of_many_users_take_one_read_and_one_write_of_state():
    kept, processor = Kept(), keyed.AbandonedCarts(1_000_000)
    processor.init(kept)
    users = [str(2**60 + i) for i in range(500)]
    rows = pd.DataFrame({"guid": users, "us": range(500), "log_id": range(500), "ordered": False, "item": "p"})
    kept.now = 0
    assert sum(map(len, processor.handleInputRows((1,), iter([rows[:300], rows[300:]]), kept))) == 0
    assert kept.calls == 2 and kept.timers == [1001]
    kept.now = 1001
    told = pd.concat(processor.handleExpiredTimer((1,), kept, None))
    assert kept.calls == 4 and kept.timers == []
    assert sorted(told.guid) == sorted(users) and set(told.adds) == {1} and told["items"].tolist() == [["p"]] * 500
