"""Values at the edges: locale, clock changes, large ids, and inputs of different pace."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from rillet.functions.text import upper_text
from rillet.functions.time import utc_hour_bucket
from rillet.streaming.jobs import cogroup_stream
from rillet.streaming.carry import as_of_step


def replay(spark, scratch, name, rows, schema):
    path = f"{scratch}/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return spark.readStream.schema(schema).parquet(path)


def drained(spark, scratch, frame, name):
    query = frame.writeStream.format("memory").queryName(name).option("checkpointLocation", f"{scratch}/{name}-state").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.table(name).collect()


def test_upper_case_ignores_locale(spark):
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        row = spark.createDataFrame([("tiß",)], "s string").select(upper_text("s").alias("u")).first()
    finally:
        locale.setDefault(before)
    assert row.u == "TISS"


def test_hour_bucket_when_clocks_go_back(spark):
    times = spark.createDataFrame([(datetime(2024, 11, 3, 6, 30, tzinfo=timezone.utc),)], "t timestamp").persist()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert times.select(utc_hour_bucket("t")).first()[0] == "2024-11-03--06"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_as_of_enrichment_keeps_large_ids(spark):
    large, at = 2**53 + 1, datetime(2024, 3, 9, 12)
    rows = [("profile", 1, at, None, large, 30, "x"), ("event", 1, at, large, None, None, None), ("event", 2, at, large + 2, None, None, None)]
    schema = "side string, guid long, arrival_ts timestamp, log_id long, update_id long, age int, city string"
    batch = spark.createDataFrame(rows, schema)
    enriched, carry = as_of_step("log_id")(batch, batch.limit(0).select("guid", "arrival_ts", "update_id", "age", "city"))
    got = {(r.log_id, r.update_id, r.age) for r in enriched.collect()}
    assert [r.update_id for r in carry.collect()] == [large]
    assert got == {(large, large, 30), (large + 2, None, None)}


def test_cogroup_waits_for_the_slower_input(spark, scratch):
    hour = 3_600_000
    events = replay(spark, scratch, "events", [(1, 10 * hour, 5), (1, 20 * hour, 6)], "guid long, time_stamp long, log_id long")
    payments = replay(spark, scratch, "payments", [(1, 10 * hour + 1, 7), (1, 11 * hour, 8)], "guid long, time_stamp long, pay_id long")
    got = drained(spark, scratch, cogroup_stream(events, payments), "cogroup_slow")
    assert {(tuple(r.log_ids), tuple(r.pay_ids)) for r in got} == {((5,), (7,))}
