"""Jobs that run live, and outputs for rows that a job rejects."""

import time

from pyspark.sql import functions as F

from rillet.operators.transforms import decoded_messages, parse_event_lines, parse_records
from rillet.sources import message_log, write_split
from rillet.streaming import jobs


def land(spark, path, ids):
    spark.createDataFrame([(i,) for i in ids], "n long").write.mode("append").parquet(path)


def test_live_job_goes_on_after_a_restart(spark, scratch):
    source, out, state = (f"{scratch}/{name}" for name in ("in", "out", "state"))
    land(spark, source, [1, 2])
    for more in ([3], [4, 5]):
        query = jobs.run_to_parquet(spark.readStream.schema("n long").parquet(source), out, state, every="1 second")
        try:
            query.processAllAvailable()
            land(spark, source, more)
            time.sleep(1.5)
            query.processAllAvailable()
            assert query.isActive
        finally:
            query.stop()
    assert sorted(r.n for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4, 5]


def test_rejected_lines_are_those_marked_invalid(spark, scratch):
    values = [b"1,2,view,3", b"1,2,view", b"", b"x,2,view,3", b"1,2,,3,more", None]
    topic = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary")
    accepted, others = write_split(parse_event_lines(decoded_messages(topic)), F.col("is_valid"), f"{scratch}/parsed")
    rejected = {r.offset: r.line for r in others.collect()}
    assert {r.offset for r in accepted.collect()} == {0, 4}
    assert rejected == {1: "1,2,view", 2: "", 3: "x,2,view,3", 5: None}
    assert {r.offset for r in parse_records(topic).filter("is_valid").collect()} == {0, 4}


def test_message_log_reads_ranges_of_mixed_and_single_partitions(spark, scratch):
    rows = [("t", p, o, None, f"{p}-{o}".encode()) for p in (0, 1, 2) for o in range(25)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
    log.filter("partition < 2").coalesce(1).write.parquet(f"{scratch}/log")
    log.filter("partition = 2").coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    assert message_log._ends(message_log._index(f"{scratch}/log")) == {("t", 0): 25, ("t", 1): 25, ("t", 2): 25}
    message_log.register(spark)
    read = spark.read.format("message_log").option("path", f"{scratch}/log").option("rangeSize", 10).load()
    assert sorted(map(tuple, read.collect())) == sorted(rows)
    assert read.select(F.spark_partition_id()).distinct().count() == 9


def test_ranges_of_a_stored_log_open_only_their_own_segments(spark, scratch):
    rows = [("t", p, o, None, f"{p}-{o}".encode()) for o in range(400) for p in (0, 1)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary").repartition(4)
    for low in (0, 200):
        message_log.store_log(log.filter(F.col("offset").between(low, low + 199)), f"{scratch}/log", segment_rows=50)
    index = message_log._index(f"{scratch}/log")
    ranges = message_log._ranges({}, message_log._ends(index), 50, index)
    assert len(ranges) == 16 and sum(map(len, index.values())) >= 16
    assert all(1 <= len(r.files) <= 3 for r in ranges)
    message_log.register(spark)
    read = spark.read.format("message_log").option("path", f"{scratch}/log").option("rangeSize", 50).load()
    assert sorted(map(tuple, read.collect())) == sorted(rows)
