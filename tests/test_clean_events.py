"""Clean events: tidy names, mended clocks and rejects, against plain Python."""

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from rillet.functions import clean_name
from rillet.plans import events
from rillet.sources import write_split
from tests.conftest import data_root

ARRIVAL_MS = 1_710_000_000_000


def test_names(spark):
    names = [" View​", "　ＡＤＤ　Cart\x85", "ﬁnd", "É", " ", "", None, "a\tb\n", "İ"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "name string").select(clean_name("name")).collect()]
    assert got == ["view", "add cart", "find", "É", "", "", None, "a\tb", "İ"]


def test_clocks_and_rejects(spark, scratch):
    day, minute = 86_400_000, 60_000
    clocks = [0, -day, -day - 1, minute, minute + 1, None, 2**62]
    rows = [(i, "view", None if c is None else c if c == 2**62 else ARRIVAL_MS + c) for i, c in enumerate(clocks)]
    rows += [(10, None, ARRIVAL_MS), (11, "​ ", ARRIVAL_MS), (12, "x" * 64, ARRIVAL_MS), (13, "𝒳" * 65, ARRIVAL_MS), (0, "view", ARRIVAL_MS)]
    frame = spark.createDataFrame(rows, "log_id long, event_id string, time_stamp long").selectExpr(
        "log_id", "7L AS guid", "1 AS session_id", "event_id", "time_stamp", "map() AS event_info", "'web' AS source", f"timestamp_millis({ARRIVAL_MS}) AS arrival_ts")
    frame = frame.withColumn("event_info", F.lit(None).cast("map<string,string>"))
    clean, rejected = write_split(*events.clean_events(frame), f"{scratch}/events")
    found = {r.log_id: (r.ms - ARRIVAL_MS, r.clock_mended) for r in clean.withColumn("ms", F.unix_millis("event_time")).collect()}
    assert found == {0: (0, False), 1: (-day, False), 2: (0, True), 3: (minute, False), 4: (0, True), 5: (0, True), 6: (0, True), 12: (0, False)}
    assert {r.log_id: r.event_id for r in rejected.collect()} == {10: None, 11: "​ ", 13: "𝒳" * 65}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_events(spark, scale):
    root = os.path.join(data_root(), scale)
    blanks = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f") + "​"
    want = {}
    for r in spark.read.parquet(f"{root}/event_log.parquet").select("log_id", "event_id").collect():
        name = unicodedata.normalize("NFKC", r.event_id or "").strip(blanks)
        if 1 <= len(name) <= 64:
            want[r.log_id] = "".join(c.lower() if c.isascii() else c for c in name)
    rows = events.clean_event_table(spark, root).collect()
    assert {r.log_id: r.event for r in rows} == want and len(rows) == len(want)
