"""Business reports over complete tables: payment funnel, unpaid orders, sessions, searches and topic lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions import decode_utf8, epoch_block, field, java_split, ms_to_ts, strict_long, tidy_name, tumbling_start_ms, utc_hour_start
from rillet.sources import read_table

HOUR_MS = 3_600_000
PAYMENT_TERM_MS = 900_000


def payment_funnel(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Carts, orders and successful payments per hour of event time and platform.

    A payment belongs to the platform of its session's first event (by id), which one partial aggregate finds; it is
    null where the session is unknown.  Repeated landings count once.
    """
    steps = events.select("log_id", "time_stamp", F.col("source").alias("platform"), tidy_name("event_id").alias("step"))
    steps = steps.where(F.col("step").isin("addcart", "submitorder")).dropDuplicates(["log_id"])
    first = events.where("session_id IS NOT NULL").groupBy("guid", "session_id").agg(F.min(F.struct("log_id", "source")).alias("first"))
    paid = payments.where("status = 'success'").select("pay_id", "guid", "session_id", "time_stamp").dropDuplicates(["pay_id"])
    paid = paid.join(first, ["guid", "session_id"], "left").select("time_stamp", F.col("first.source").alias("platform"), F.lit("payment").alias("step"))
    both = steps.select("time_stamp", "platform", "step").unionByName(paid)
    count = lambda step: F.count_if(F.col("step") == step)
    return both.groupBy(ms_to_ts(tumbling_start_ms("time_stamp", HOUR_MS)).alias("window_start"), "platform").agg(
        count("addcart").alias("carts"), count("submitorder").alias("orders"), count("payment").alias("payments"))


def orders_without_payment(events: DataFrame, payments: DataFrame, term_ms: int = PAYMENT_TERM_MS) -> DataFrame:
    """Orders that no successful payment of the same user followed within ``term_ms``, both ends included.

    Time is cut into blocks of that length.  An order is paid if its own block's last payment isn't before it, or the
    next block's first payment isn't too late.  So a user's payments shrink to two times a block before the join, and
    a user with very many orders and payments never has them compared in pairs.
    """
    block = lambda time: epoch_block(time, term_ms)
    paid = payments.where("status = 'success'").groupBy("guid", block("time_stamp").alias("block")).agg(
        F.min("time_stamp").alias("first"), F.max("time_stamp").alias("last"))
    none = F.lit(None).cast("long")
    near = paid.select("guid", "block", "last", none.alias("next")).unionByName(
        paid.select("guid", (F.col("block") - 1).alias("block"), none.alias("last"), F.col("first").alias("next")))
    near = near.groupBy("guid", "block").agg(F.max("last").alias("last"), F.min("next").alias("next"))
    orders = events.where(tidy_name("event_id") == "submitorder").select("log_id", "guid", "session_id", "time_stamp").dropDuplicates(["log_id"])
    known = orders.withColumn("block", block("time_stamp")).join(near, ["guid", "block"], "left")
    is_paid = (F.col("last") >= F.col("time_stamp")) | (F.col("next") <= F.col("time_stamp") + term_ms)
    return known.where(~F.coalesce(is_paid, F.lit(False))).select("log_id", "guid", "session_id", ms_to_ts("time_stamp").alias("order_time"))


def session_summary(events: DataFrame) -> DataFrame:
    """Start, end, size, entry page and exit page of each user's sessions; repeated landings count once."""
    own = events.where("session_id IS NOT NULL").select("log_id", "guid", "session_id", "time_stamp", F.col("event_info")["pageId"].alias("page"))
    seen = F.when(F.col("page").isNotNull(), F.struct("time_stamp", "log_id", "page"))
    found = own.dropDuplicates(["log_id"]).groupBy("guid", "session_id").agg(
        F.min("time_stamp").alias("start"), F.max("time_stamp").alias("end"), F.count("*").alias("events"),
        F.min(seen).alias("entry"), F.max(seen).alias("exit"))
    return found.select("guid", "session_id", ms_to_ts("start").alias("session_start"), ms_to_ts("end").alias("session_end"),
                        "events", F.col("entry.page").alias("entry_page"), F.col("exit.page").alias("exit_page"))


def top_searches(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keywords searched most in each hour of event time; ties go to the first in code point order."""
    searches = events.select("log_id", "time_stamp", F.col("event_info")["keyword"].alias("keyword")).where("keyword IS NOT NULL")
    counts = searches.dropDuplicates(["log_id"]).groupBy(ms_to_ts(tumbling_start_ms("time_stamp", HOUR_MS)).alias("window_start"), "keyword").agg(
        F.count("*").alias("searches"))
    best = Window.partitionBy("window_start").orderBy(F.desc("searches"), "keyword")  # each task keeps k an hour before the shuffle
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("window_start", "rank", "keyword", "searches")


def topic_lag(topic: DataFrame) -> DataFrame:
    """How far append time lags behind event time, as exact percentiles per topic, partition and hour.

    Equal lags are counted before they are ordered, so what is sorted grows with the spread of lags, not with messages.
    """
    happened = strict_long(field(java_split(decode_utf8("value"), ","), 3))
    lags = topic.select("topic", "partition", utc_hour_start("timestamp").alias("hour_start"),
                        F.try_subtract(F.unix_millis("timestamp"), happened).alias("lag")).where("lag IS NOT NULL")
    group = ["topic", "partition", "hour_start"]
    counts = lags.groupBy(*group, "lag").agg(F.count("*").alias("n"))
    within = Window.partitionBy(*group)
    ranked = counts.select(*group, "lag", "n", F.sum("n").over(within.orderBy("lag")).alias("upto"), F.sum("n").over(within).alias("all"))
    percentile = lambda p: F.min(F.when(F.col("upto") * 100 >= F.col("all") * p, F.col("lag"))).alias(f"p{p}_ms")
    return ranked.groupBy(*group).agg(F.sum("n").alias("messages"), *map(percentile, (50, 95, 99)))


def payment_funnel_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Carts, orders and successful payments per platform and hour."""
    return payment_funnel(read_table(spark, root, "event_log"), read_table(spark, root, "payment_log"))


def unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that weren't paid within 15 minutes."""
    return orders_without_payment(read_table(spark, root, "event_log"), read_table(spark, root, "payment_log"))


def user_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row for each app session."""
    return session_summary(read_table(spark, root, "event_log"))


def hourly_top_searches(spark: SparkSession, root: str) -> DataFrame:
    """The ten most searched keywords of every hour."""
    return top_searches(read_table(spark, root, "event_log"))


def topic_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of the topic's append lag per partition and hour."""
    return topic_lag(read_table(spark, root, "topic_records"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
PAYMENT_FUNNEL_SQL = r"""
WITH e AS (SELECT DISTINCT log_id, guid, session_id, source, time_stamp, lower(trim(event_id, E' \t\r\n')) AS name FROM event_log),
s AS (SELECT guid, session_id, arg_min(source, log_id) AS source FROM e WHERE session_id IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT pay_id, guid, session_id, time_stamp FROM payment_log WHERE status = 'success'),
u AS (
  SELECT time_stamp, source AS platform, name FROM e WHERE name IN ('addcart', 'submitorder')
  UNION ALL SELECT p.time_stamp, s.source, 'payment' FROM p LEFT JOIN s ON p.guid = s.guid AND p.session_id = s.session_id)
SELECT make_timestamp((time_stamp - (time_stamp % 3600000 + 3600000) % 3600000) * 1000) AS window_start, platform,
       count(*) FILTER (WHERE name = 'addcart') AS carts, count(*) FILTER (WHERE name = 'submitorder') AS orders,
       count(*) FILTER (WHERE name = 'payment') AS payments
FROM u GROUP BY ALL
"""

UNPAID_ORDERS_SQL = r"""
SELECT DISTINCT log_id, guid, session_id, make_timestamp(time_stamp * 1000) AS order_time FROM event_log e
WHERE lower(trim(event_id, E' \t\r\n')) = 'submitorder' AND NOT EXISTS (
  SELECT 1 FROM payment_log p
  WHERE p.guid = e.guid AND p.status = 'success' AND p.time_stamp BETWEEN e.time_stamp AND e.time_stamp + 900000)
"""

SESSION_SUMMARY_SQL = """
WITH e AS (
  SELECT DISTINCT log_id, guid, session_id, time_stamp, map_extract(event_info, 'pageId')[1] AS page
  FROM event_log WHERE session_id IS NOT NULL)
SELECT guid, session_id, make_timestamp(min(time_stamp) * 1000) AS session_start, make_timestamp(max(time_stamp) * 1000) AS session_end,
       count(*) AS events, first(page ORDER BY time_stamp, log_id) FILTER (WHERE page IS NOT NULL) AS entry_page,
       last(page ORDER BY time_stamp, log_id) FILTER (WHERE page IS NOT NULL) AS exit_page
FROM e GROUP BY guid, session_id
"""

HOURLY_TOP_SEARCHES_SQL = """
WITH e AS (SELECT DISTINCT log_id, time_stamp, map_extract(event_info, 'keyword')[1] AS keyword FROM event_log),
c AS (
  SELECT make_timestamp((time_stamp - (time_stamp % 3600000 + 3600000) % 3600000) * 1000) AS window_start, keyword, count(*) AS searches
  FROM e WHERE keyword IS NOT NULL GROUP BY ALL)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY searches DESC, keyword) AS INTEGER) AS rank, keyword, searches
FROM c QUALIFY rank <= 10
"""

TOPIC_LAG_SQL = """
WITH f AS (SELECT topic, partition, timestamp, string_split(CAST(value AS VARCHAR), ',')[4] AS stamp FROM topic_records),
l AS (
  SELECT topic, partition, make_timestamp(epoch_us(timestamp) // 3600000000 * 3600000000) AS hour_start,
         TRY_CAST(CAST(epoch_us(timestamp) // 1000 AS HUGEINT) - TRY_CAST(stamp AS BIGINT) AS BIGINT) AS lag
  FROM f WHERE regexp_full_match(stamp, '-?[0-9]+')),
r AS (SELECT *, cume_dist() OVER (PARTITION BY topic, partition, hour_start ORDER BY lag) AS share FROM l WHERE lag IS NOT NULL)
SELECT topic, partition, hour_start, count(*) AS messages, min(lag) FILTER (WHERE share >= 0.5) AS p50_ms,
       min(lag) FILTER (WHERE share >= 0.95) AS p95_ms, min(lag) FILTER (WHERE share >= 0.99) AS p99_ms
FROM r GROUP BY ALL
"""
