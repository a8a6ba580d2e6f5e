"""Operators on small built inputs, with odd rows, against hand answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillet.operators import combine, dedupe, process, rolling, transforms


def ts(ms):
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)


def utc(value):
    """A collected timestamp as an aware UTC datetime (the session zone is UTC)."""
    return value.replace(tzinfo=dt.timezone.utc)


def test_min_against_min_by(spark):
    rows = [(0, "k", 2), (1, "k", 1), (2, "k", 4), (3, "k", 1), (4, None, None), (5, None, 3)]
    df = spark.createDataFrame(rows, "seq long, key string, v int")
    mins = {r.seq: r.min_v for r in rolling.rolling_min(df, "key", "seq", "v", ["seq"], out="min_v").collect()}
    assert mins == {0: 2, 1: 1, 2: 1, 3: 1, 4: None, 5: 3}
    last = {r.seq: r.min_seq for r in rolling.rolling_min_by(df, "key", "seq", "v", latest_wins=True).collect()}
    first = {r.seq: r.min_seq for r in rolling.rolling_min_by(df, "key", "seq", "v", latest_wins=False).collect()}
    assert last == {0: 0, 1: 1, 2: 1, 3: 3, 4: None, 5: 5}
    assert first == {0: 0, 1: 1, 2: 1, 3: 1, 4: None, 5: 5}


def test_rolling_sum_across_blocks_and_overflow(spark):
    big = 2**31 - 1
    rows = [(i, "w" if i % 3 else None, big if i % 2 else None) for i in range(40)]
    df = spark.createDataFrame(rows, "seq long, key string, v int")
    got = {r.seq: r.running_count for r in rolling.rolling_sum(df, "key", "seq", "v", block=4).collect()}
    want, totals, seen = {}, {}, {}
    for i, k, v in rows:
        if v is not None:
            totals[k] = totals.get(k, 0) + v
            seen[k] = True
        want[i] = totals.get(k) if seen.get(k) else None
    assert got == want


def test_parse_and_key(spark):
    vals = [b"7,view", b"007,buy", b"8,click,extra", b"9", b"9,", b"x,view"]
    topic = spark.createDataFrame([(0, i, v) for i, v in enumerate(vals)], "partition int, offset long, value binary")
    got = sorted((r.key_text, r.id, r.event) for r in transforms.keyed_pairs(topic).collect())
    assert got == [("007", 7, "BUY"), ("7", 7, "VIEW"), ("8", 8, "CLICK")]
    tee = transforms.tee_raw_and_pair(topic)
    assert tee.filter("tag = 'raw'").count() == 6
    assert tee.filter("tag = 'parsed'").count() == 4


def test_conform_rejects(spark):
    from rillet.plans.events import DATA_RECORD, data_record_exprs

    rows = [(1, 1, 42, "view", 1704067200000, {"k": "v"}), (2, 4294967297, 1, "x", 0, {}),
            (3, 1, 1, None, 0, {}), (4, 1, 2, "y", 0, {"k": None})]
    df = spark.createDataFrame(
        rows, "log_id long, guid long, session_id int, event_id string, time_stamp long, event_info map<string,string>")
    ok, bad = transforms.conform(df, DATA_RECORD, data_record_exprs(), keep=["log_id"])
    assert sorted(r.log_id for r in bad.collect()) == [2, 3]
    assert sorted((r.gid, r.sessionId, r.eventId, r.eventInfo.get("k")) for r in ok.collect()) == [
        (1, "2", "y", None), (1, "42", "view", "v")]


def test_connect_round_trip(spark):
    a = spark.createDataFrame([(1, 10, "e")], "guid long, log_id long, event_id string")
    b = spark.createDataFrame([(1, 5, None)], "guid long, update_id long, city string")
    c = combine.connect(a, b, left_side="event", right_side="profile", shared=["guid"],
                        left_payload=["log_id", "event_id"], right_payload=["update_id", "city"],
                        left_name="event", right_name="profile")
    assert c.filter("side = 'event'").select("guid", "event.*").collect() == a.collect()
    assert c.filter("side = 'profile'").select("guid", "profile.*").collect() == b.collect()


def test_co_map_and_co_flat_map(spark):
    tallies = spark.createDataFrame([(1, 2**31 - 1), (2, None)], "tally_id long, count int")
    lines = spark.createDataFrame([(7, "straße  b "), (8, ""), (9, None)], "line_id long, value string")
    got = {(r.side, r.id): r.value for r in combine.co_map_counts_and_lines(tallies, lines).collect()}
    assert got == {("left", 1): "21474836470", ("left", 2): None, ("right", 7): "STRASSE  B ", ("right", 8): "", ("right", 9): None}
    topic = spark.createDataFrame([(0, 5, b"7,,view,,"), (0, 6, b"\xe2\x82,a b")], "partition int, offset long, value binary")
    got = sorted((r.side, r.src, r.pos, r.token) for r in combine.co_flat_map_messages_and_lines(topic, lines.limit(2)).collect())
    assert got == [("left", "0/5", 0, "7"), ("left", "0/5", 1, ""), ("left", "0/5", 2, "view"), ("left", "0/6", 0, "\ufffd\ufffd"), ("left", "0/6", 1, "a b"),
                   ("right", "7", 0, "straße"), ("right", "7", 1, ""), ("right", "7", 2, "b"), ("right", "8", 0, "")]


def test_event_time_of_messages(spark):
    values = [b"1,2,view,1500", b"1,2,view,-1", b"1,2,view, 5", b"1,2,view", b"", b"1,2,view,9223372036854775807", b"1,2,view,0007,x"]
    topic = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary")
    times = transforms.event_time_from_field(topic).select("offset", F.unix_millis("event_time").alias("ms"))
    assert {r.offset: r.ms for r in times.collect()} == {0: 1500, 1: -1, 2: None, 3: None, 4: None, 5: None, 6: 7}


def test_retries_collapse_within_a_partition(spark):
    rows = [("t", 0, 4, None, b"a"), ("t", 0, 2, None, b"a"), ("t", 1, 3, None, b"a"), ("t", 0, 5, b"k", b"a"), ("t", 0, 6, None, b"A")]
    topic = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
    got = sorted((r.partition, r.offset, r.copies) for r in dedupe.collapse_retries(topic).collect())
    assert got == [(0, 2, 2), (0, 5, 1), (0, 6, 1), (1, 3, 1)]


def test_key_by_keeps_a_key_in_one_partition(spark):
    df = spark.range(0, 300, 1, 6).select("id", F.when(F.col("id") % 7 > 0, (F.col("id") % 7).cast("string")).alias("word"))
    homes = combine.key_by(df, "word", 5).withColumn("home", F.spark_partition_id())
    assert homes.groupBy("word").agg(F.count_distinct("home").alias("n")).where("n <> 1").count() == 0
    assert homes.select("home").distinct().count() > 1 and homes.count() == 300


def test_partition_logic_closes_also_on_failure(spark, tmp_path):
    class Logic:
        """Notes each call in a file of its task; fails on the value 13."""

        def open(self, task_id):
            self.log = tmp_path / f"{task_id}"
            self.log.write_text("open ")

        def process(self, batch):
            if (batch["id"] == 13).any():
                raise ValueError("thirteen")
            return batch

        def close(self):
            self.log.write_text(self.log.read_text() + "close")

    assert process.process_partitions(spark.range(0, 12, 1, 3), Logic, "id long").count() == 12
    assert [f.read_text() for f in tmp_path.iterdir()] == ["open close"] * 3
    with pytest.raises(Exception, match="thirteen"):
        process.process_partitions(spark.range(13, 14, 1, 1), Logic, "id long").collect()
    assert [f.read_text() for f in tmp_path.iterdir()] == ["open close"] * 4
