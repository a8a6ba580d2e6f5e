"""The running fold against a plain loop."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.operators.fold import plain, rolling_fold


def join_text(a, b):
    return (a + b)[-12:]  # the last letters: order matters


def join_range(a, b):
    return {"low": min(a["low"], b["low"]), "last": b["last"]}


@pytest.mark.parametrize("kind,combine", [("string", join_text), ("struct<low:int,last:string>", join_range)])
def test_fold_equals_a_plain_loop(spark, kind, combine):
    rng = random.Random(2)
    make = (lambda: rng.choice("abcdef")) if kind == "string" else (lambda: {"low": rng.randrange(1000), "last": rng.choice("xyz")})
    rows = [(i // 3 - 200, i % 3, rng.choice(["hot", "hot", "hot", None, "b"]), make() if rng.random() < 0.9 else None) for i in range(3000)]
    want, state = [], {}
    for at, place, key, value in rows:
        old = state.get(key)
        state[key] = old if value is None else value if old is None else combine(old, value)
        want.append((at, place, key, state[key]))
    table = spark.createDataFrame(rows, f"at long, place int, key string, value {kind}").repartition(5)
    folded = rolling_fold(table, "key", ["at", "place"], "value", combine, block=100)
    unpacked = lambda value: value.asDict() if hasattr(value, "asDict") else value
    assert sorted(((r.at, r.place, r.key, unpacked(r.folded)) for r in folded.collect()), key=lambda r: r[:2]) == want
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would merge tasks of a few rows
    try:
        assert folded.where("key = 'hot'").select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert rolling_fold(table.limit(0), "key", ["at", "place"], "value", combine).collect() == []


def test_rows_are_shuffled_once(spark):
    table = spark.createDataFrame([(i, i % 3 or None, -i) for i in range(300)], "at long, key int, less long")
    for value in ("less", F.col("at") * -1):
        folded = rolling_fold(table, "key", ["at"], value, lambda a, b: a + b, block=50)
        assert sorted(map(tuple, folded.collect())) == [(i, i % 3 or None, -sum(range(i % 3, i + 1, 3))) for i in range(300)]
        plan = folded._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
        # the rows to their blocks, totals to their keys, and what blocks start from
        assert plan.count("- Exchange") == 3 and plan.count("ReusedExchange") == 1


def test_plain_values_equal_those_of_pyarrow():
    structs = pa.array([{"a": 1, "b": {"c": "x"}}, None, {"a": None, "b": None}, {"a": 2, "b": {"c": None}}])
    for column in (structs, structs[1:3], structs[:0], pa.array([1, None]), pa.array([{}, None], pa.struct([]))):
        assert plain(column) == column.to_pylist()
