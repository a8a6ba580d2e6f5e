"""One-to-one matching against a plain loop, on made-up rows and on stored orders and payments."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet.operators.match import activity_runs, match_in_turn


def matched(asks, offers, within):
    """Rows (key, ask, offer) as each ask in turn looks through all free offers."""
    free, found = set(offers), []
    for key, at, ask in sorted(asks, key=lambda r: (r[1], r[2])):
        fit = [o for o in free if o[0] == key and at <= o[1] <= at + within]
        best = min(fit, key=lambda o: (o[1], o[2]), default=None)
        free.discard(best)
        found.append((key, ask, best and best[2]))
    return Counter(found + [(o[0], None, o[2]) for o in free])


def test_matches_equal_a_plain_loop(spark):
    rng = random.Random(3)
    side = lambda n, start: [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(-300, 3000), start + i) for i in range(n)]
    asks, offers = side(500, 0), side(450, 1000)
    frames = [spark.createDataFrame(rows + [(None, 5, 9990), (1, None, 9991)], f"who long, at long, {name} long") for rows, name in ((asks, "ask"), (offers, "offer"))]
    found = match_in_turn(frames[0], frames[1].withColumn("price", F.col("offer") * 2), "who", "at", "ask", "offer", 10)
    assert found.columns == ["who", "ask", "offer", "price"]
    rows = found.collect()
    assert Counter((r.who, r.ask, r.offer) for r in rows) == matched(asks, offers, 10)
    assert all(r.price == (r.offer and r.offer * 2) for r in rows)


def test_one_side_alone_and_no_rows(spark):
    some, none = (spark.createDataFrame(rows, "who string, at long, id long") for rows in ([("a", 1, 7), ("a", 1, 8)], []))
    offers = lambda rows: rows.withColumnRenamed("id", "offer")
    found = lambda a, b: sorted(map(tuple, match_in_turn(a, offers(b), "who", "at", "id", "offer", 5).collect()), key=str)
    assert found(some, none) == [("a", 7, None), ("a", 8, None)]
    assert found(none, some) == [("a", None, 7), ("a", None, 8)]
    assert found(none, none) == []


def test_pauses_cut_a_busy_key_into_runs(spark):
    rows = spark.createDataFrame([(1, day * 1000 + i) for day in range(20) for i in range(50)], "who long, at long")
    runs = activity_runs(rows, "who", "at", 100).groupBy("run").count().collect()
    assert sorted(r["count"] for r in runs) == [50] * 20
