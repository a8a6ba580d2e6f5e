"""Tables committed together, carries of hot keys, and text files of bounded size."""

import os
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rillet.streaming import jobs, sinks


def fold(rows, kind):
    """(id, result) of each row by a plain loop over (id, word, count)."""
    state, first, out = {}, {}, []
    for i, word, count in rows:
        old = state.get(word)
        first.setdefault(word, i)
        if count is not None:
            if kind == "sum":
                state[word] = (old or 0) + count
            elif kind == "min":
                state[word] = count if old is None else min(old, count)
            elif old is None or count <= old[1]:
                state[word] = (i, count)
        new = state.get(word)
        out.append((i, new, first[word]) if kind == "min" else (i, *(new or (None, None))) if kind == "min_by" else (i, new))
    return out


def test_text_files_end_at_their_size(spark, scratch):
    lines = ["é" * (i * 37 % 90) for i in range(3000)] + ["", " tab\t ", "long " * 400]
    spark.createDataFrame([(line,) for line in lines], "value string").repartition(2).write.parquet(f"{scratch}/in")
    jobs.run_rolling_text(spark.readStream.schema("value string").parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/state", max_bytes=5000)
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == sorted(lines)
    sizes, short = [], 0
    for folder, _, names in os.walk(f"{scratch}/out"):
        for name in names:
            if name.endswith(".txt"):
                with open(f"{folder}/{name}", "rb") as file:
                    ends = list(accumulate(map(len, file)))
                sizes.append(ends[-1])
                assert len(ends) == 1 or ends[-2] < 5000
                short += ends[-1] < 5000
    assert len(sizes) > 20 and short <= 8  # only the last file of a task


def test_seen_ids_are_forgotten_after_the_horizon(spark, scratch):
    def land(*rows):
        spark.createDataFrame(rows, "message_id long, second long").withColumn("ts", F.timestamp_seconds("second")).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema("message_id long, second long, ts timestamp").parquet(f"{scratch}/in")
        return jobs.run_to_parquet(sinks.drop_seen_ids(stream, time="ts", horizon="1 minute"), f"{scratch}/out", f"{scratch}/state")

    land((1, 0), (1, 5), (2, 10))
    land((2, 30), (3, 40))
    last = land((4, 1000))
    assert sorted(r.message_id for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2, 3, 4]
    assert last.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
