"""Joins of events with payments and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import joins
from rillet.sources import read_table

PROFILE_FIELDS = ["update_id", "age", "city", "arrival_ts"]


def window_join(spark: SparkSession, root: str) -> DataFrame:
    """Events and payments of one user in the same 20-second arrival window."""
    ev = read_table(spark, root, "event_log")
    pay = read_table(spark, root, "payment_log")
    return joins.window_join(
        ev, pay, key="guid", left_ts="arrival_ts", right_ts="arrival_ts", size_ms=20_000,
        left_cols=["log_id"], right_cols=["pay_id"])


def window_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Event and payment ids per user and 5-second event-time window."""
    ev = read_table(spark, root, "event_log")
    pay = read_table(spark, root, "payment_log")
    return joins.window_cogroup(
        ev, pay, key="guid", left_ms="time_stamp", right_ms="time_stamp", size_ms=5000,
        left_value="log_id", right_value="pay_id", left_out="log_ids", right_out="pay_ids")


def profile_snapshot(profiles: DataFrame) -> DataFrame:
    """Current profile per user: latest arrival, ties to the greatest update id."""
    return joins.latest_per_key(
        profiles, key="guid", order=["arrival_ts", "update_id"], fields=PROFILE_FIELDS)


def latest_profile_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One current profile row per user."""
    snap = profile_snapshot(read_table(spark, root, "profile_updates"))
    return snap.select("guid", "update_id", "age", "city", "arrival_ts")


def broadcast_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its user's current profile (broadcast when small)."""
    ev = read_table(spark, root, "event_log")
    snap = profile_snapshot(read_table(spark, root, "profile_updates"))
    return joins.enrich_current(
        ev, snap, key="guid", event_cols=["log_id", "guid", "event_id"], attr_cols=["age", "city"])


def enrich_events_as_of(events: DataFrame, profiles: DataFrame, event_cols) -> DataFrame:
    """Events with the profile current at their arrival."""
    return joins.enrich_as_of(
        events, profiles, key="guid", time="arrival_ts", update_order="update_id",
        event_cols=event_cols, attr_cols=["age", "city"])


def asof_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every event with the profile as it stood when the event arrived."""
    ev = read_table(spark, root, "event_log")
    pr = read_table(spark, root, "profile_updates")
    return enrich_events_as_of(ev, pr, ["log_id", "guid"])


def city_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct users per city (as of arrival) and event-time hour."""
    ev = read_table(spark, root, "event_log")
    pr = read_table(spark, root, "profile_updates")
    enriched = enrich_events_as_of(ev, pr, ["log_id", "guid", "time_stamp"])
    hour = F.col("time_stamp") - F.pmod(F.col("time_stamp"), F.lit(3_600_000))
    return enriched.groupBy(F.timestamp_millis(hour).alias("window_start"), "city").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("guid").alias("users"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
EVENT_PAYMENT_20S_PAIRS_SQL = """
SELECT e.log_id, p.pay_id, e.guid,
       make_timestamp(epoch_us(e.arrival_ts) // 20000000 * 20000000) AS window_start,
       make_timestamp(epoch_us(e.arrival_ts) // 20000000 * 20000000 + 20000000) AS window_end
FROM event_log e JOIN payment_log p
  ON e.guid = p.guid AND epoch_us(e.arrival_ts) // 20000000 = epoch_us(p.arrival_ts) // 20000000
"""

EVENT_PAYMENT_5S_GROUPS_SQL = """
WITH u AS (
  SELECT guid, time_stamp - (time_stamp % 5000 + 5000) % 5000 AS ws, log_id, NULL::BIGINT AS pay_id FROM event_log
  UNION ALL
  SELECT guid, time_stamp - (time_stamp % 5000 + 5000) % 5000, NULL, pay_id FROM payment_log)
SELECT guid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       coalesce(list_sort(list(log_id) FILTER (WHERE log_id IS NOT NULL)), []) AS log_ids,
       coalesce(list_sort(list(pay_id) FILTER (WHERE pay_id IS NOT NULL)), []) AS pay_ids
FROM u GROUP BY guid, ws
"""

CURRENT_PROFILES_SQL = """
SELECT guid, update_id, age, city, arrival_ts FROM profile_updates
QUALIFY row_number() OVER (PARTITION BY guid ORDER BY arrival_ts DESC, update_id DESC) = 1
"""

EVENTS_WITH_CURRENT_PROFILE_SQL = """
WITH cur AS (""" + CURRENT_PROFILES_SQL + """)
SELECT e.log_id, e.guid, e.event_id, cur.age, cur.city FROM event_log e LEFT JOIN cur USING (guid)
"""

_AS_OF_PROFILES = """
WITH u AS (
  SELECT guid, arrival_ts, 1 AS side, NULL::BIGINT AS update_id, log_id, time_stamp, NULL AS p FROM event_log
  UNION ALL
  SELECT guid, arrival_ts, 0, update_id, NULL, NULL, {'update_id': update_id, 'age': age, 'city': city}
  FROM profile_updates),
x AS (
  SELECT *, last_value(p IGNORE NULLS) OVER (PARTITION BY guid ORDER BY arrival_ts, side, update_id
                                             ROWS UNBOUNDED PRECEDING) AS cur
  FROM u)
"""

EVENTS_WITH_PROFILE_AS_OF_ARRIVAL_SQL = _AS_OF_PROFILES + """
SELECT log_id, guid, cur.update_id AS update_id, cur.age AS age, cur.city AS city FROM x WHERE side = 1
"""

CITY_HOURLY_ACTIVITY_SQL = _AS_OF_PROFILES + """
SELECT make_timestamp((time_stamp - (time_stamp % 3600000 + 3600000) % 3600000) * 1000) AS window_start,
       cur.city AS city, count(*) AS events, count(DISTINCT guid) AS users
FROM x WHERE side = 1 GROUP BY ALL
"""
