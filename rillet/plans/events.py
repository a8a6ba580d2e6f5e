"""Jobs over the landed app events (``event_log``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType, IntegerType

from rillet.functions import clean_name, utc_hour_bucket
from rillet.operators import combine, transforms, windows
from rillet.operators.dedupe import distinct_events
from rillet.session import run_dir
from rillet.sources import read_table, write_split

EVENT_COLUMNS = ["log_id", "guid", "session_id", "event_id", "time_stamp", "event_info", "source", "arrival_ts"]
DAY_US, MINUTE_US = 86_400_000_000, 60_000_000
PLATFORMS = ["android", "ios", "web", "mini"]

# The data-record schema archived events must fit: every field required.
DATA_RECORD = StructType([
    StructField("gid", IntegerType(), False),
    StructField("ts", LongType(), False),
    StructField("eventId", StringType(), False),
    StructField("sessionId", StringType(), False),
    StructField("eventInfo", MapType(StringType(), StringType(), True), False),
])


def data_record_exprs() -> dict:
    """How event_log columns map onto :data:`DATA_RECORD`."""
    return {
        "gid": F.col("guid").try_cast("int"),
        "ts": F.col("time_stamp"),
        "eventId": F.col("event_id"),
        "sessionId": F.col("session_id").cast("string"),
        "eventInfo": F.col("event_info"),
    }


def map_rows(spark: SparkSession, root: str) -> DataFrame:
    """Upper-case every event name, one row out per row in."""
    ev = read_table(spark, root, "event_log")
    return transforms.upper_column(ev, "event_id", keep=["log_id"])


def filter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Events whose session id is even."""
    ev = read_table(spark, root, "event_log")
    return transforms.keep_even(ev, "session_id", keep=["log_id", "session_id", "event_id"])


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Per-platform event inputs merged back into one, duplicates kept."""
    ev = read_table(spark, root, "event_log").select(*EVENT_COLUMNS)
    parts = [ev.filter(F.col("source") == p) for p in PLATFORMS]
    others = ev.filter(~F.col("source").isin(PLATFORMS))
    return combine.union_all(*parts, others)


def connect_streams(spark: SparkSession, root: str) -> DataFrame:
    """Events and profile updates paired into one two-sided table."""
    ev = read_table(spark, root, "event_log")
    pr = read_table(spark, root, "profile_updates")
    return combine.connect(
        ev, pr, left_side="event", right_side="profile", shared=["guid", "arrival_ts"],
        left_payload=["log_id", "event_id", "time_stamp"], right_payload=["update_id", "age", "city"],
        left_name="event", right_name="profile",
    )


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Events conformed to the data-record schema; the others are stored apart from them."""
    staged, filled = transforms.fields_of(read_table(spark, root, "event_log"), DATA_RECORD, data_record_exprs(), keep=["log_id"])
    accepted, _ = write_split(staged, filled, run_dir(spark, "conformed-events"))
    return transforms.cast_fields(accepted, DATA_RECORD)


def clean_events(events: DataFrame) -> tuple[DataFrame, Column]:
    """Each event once, with ``event``, ``event_time`` and ``clock_mended``, and the condition that it is usable.

    A device's clock counts if it is at most 24 hours behind the arrival and 1 minute ahead of it; else the arrival does.
    """
    named = distinct_events(events.select(*EVENT_COLUMNS)).withColumn("event", clean_name("event_id"))
    arrival = F.unix_micros("arrival_ts")
    right = F.coalesce(F.col("time_stamp").between(F.ceil((arrival - DAY_US) / 1000), F.floor((arrival + MINUTE_US) / 1000)), F.lit(False))
    timed = named.withColumn("event_time", F.when(right, F.timestamp_millis("time_stamp")).otherwise(F.col("arrival_ts"))).withColumn("clock_mended", ~right)
    return timed, F.length("event").between(1, 64)


def clean_event_table(spark: SparkSession, root: str) -> DataFrame:
    """The events that reports read: each once, with tidy names and mended clocks; unusable ones are stored apart, unchanged."""
    accepted, _ = write_split(*clean_events(read_table(spark, root, "event_log")), run_dir(spark, "clean-events"))
    return accepted.select("log_id", "guid", "session_id", "event", "event_time", "clock_mended", "event_info", "source", "arrival_ts")


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Events as keyless topic messages with comma-joined UTF-8 values."""
    ev = read_table(spark, root, "event_log")
    return transforms.encode_lines(ev, ["guid", "session_id", "event_id", "time_stamp"], "events-out")


def dedupe_landed_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct log_id."""
    return distinct_events(read_table(spark, root, "event_log").select(*EVENT_COLUMNS))


def event_time_window(spark: SparkSession, root: str) -> DataFrame:
    """Events per event name in 5-second event-time windows."""
    ev = read_table(spark, root, "event_log")
    return windows.count_per_window_ms(ev, "time_stamp", 5000, ["event_id"])


def processing_time_window(spark: SparkSession, root: str) -> DataFrame:
    """Landed events per platform in 20-second arrival-time windows."""
    ev = read_table(spark, root, "event_log")
    return windows.count_per_window_ts(ev, "arrival_ts", "20 seconds", ["source"])


def hour_bucket(ts: str = "arrival_ts"):
    """Folder name of a row's UTC hour, e.g. ``2024-03-09--07``."""
    return utc_hour_bucket(ts)


def write_time_buckets(df: DataFrame, path: str, ts: str = "arrival_ts") -> None:
    """Write rows into one folder per hour of ``ts`` (``bucket=yyyy-MM-dd--HH``).

    No shuffle: each task writes the hours it holds.  Landed data is close to
    arrival order, so a task touches few hours; hashing by hour instead would
    put a whole hour into one task.
    """
    staged = df.withColumn("bucket", hour_bucket(ts))
    staged.write.mode("overwrite").partitionBy("bucket").parquet(path)


def read_time_buckets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an hourly folder tree back, the bucket recovered as text."""
    full = StructType([*schema.fields, StructField("bucket", StringType())])
    return spark.read.schema(full).option("basePath", path).parquet(path)


def sink_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Events written to hourly arrival folders, read back with the bucket."""
    ev = read_table(spark, root, "event_log").select("log_id", "guid", "time_stamp", "arrival_ts")
    out = run_dir(spark, "time-buckets")
    write_time_buckets(ev, out)
    return read_time_buckets(spark, out, ev.schema)


# Reference SQL (DuckDB dialect) stating what the jobs above return.
UPPERCASED_EVENT_NAMES_SQL = "SELECT log_id, upper(event_id) AS event_id FROM event_log"

EVEN_SESSION_EVENTS_SQL = """
SELECT log_id, session_id, event_id FROM event_log
WHERE session_id IS NOT NULL AND session_id % 2 = 0
"""

ALL_EVENTS_SQL = """
SELECT log_id, guid, session_id, event_id, time_stamp, event_info, source, arrival_ts FROM event_log
"""

CONFORMED_EVENTS_SQL = """
SELECT CAST(guid AS INTEGER) AS gid, time_stamp AS ts, event_id AS "eventId",
       CAST(session_id AS VARCHAR) AS "sessionId", event_info AS "eventInfo"
FROM event_log
WHERE guid BETWEEN -2147483648 AND 2147483647
  AND session_id IS NOT NULL AND event_id IS NOT NULL AND event_info IS NOT NULL
"""

ENCODED_EVENT_MESSAGES_SQL = """
SELECT 'events-out' AS topic, CAST(NULL AS BLOB) AS key,
       encode(coalesce(CAST(guid AS VARCHAR), 'null') || ',' || coalesce(CAST(session_id AS VARCHAR), 'null')
              || ',' || coalesce(event_id, 'null') || ',' || coalesce(CAST(time_stamp AS VARCHAR), 'null')) AS value
FROM event_log
"""

DISTINCT_EVENTS_SQL = """
SELECT DISTINCT ON (log_id) log_id, guid, session_id, event_id, time_stamp, event_info, source, arrival_ts
FROM event_log
"""

EVENT_NAME_5S_WINDOW_COUNTS_SQL = """
SELECT make_timestamp((time_stamp - (time_stamp % 5000 + 5000) % 5000) * 1000) AS window_start,
       make_timestamp((time_stamp - (time_stamp % 5000 + 5000) % 5000 + 5000) * 1000) AS window_end,
       event_id, count(*) AS n
FROM event_log GROUP BY ALL
"""

PLATFORM_20S_ARRIVAL_COUNTS_SQL = """
SELECT make_timestamp(epoch_us(arrival_ts) // 20000000 * 20000000) AS window_start,
       make_timestamp(epoch_us(arrival_ts) // 20000000 * 20000000 + 20000000) AS window_end,
       source, count(*) AS n
FROM event_log GROUP BY ALL
"""

HOURLY_ARRIVAL_BUCKETS_SQL = """
SELECT log_id, guid, time_stamp, arrival_ts, strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket
FROM event_log
"""
