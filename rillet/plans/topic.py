"""Jobs over the message topic (``topic_records``): decode, parse, dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import decode_utf8
from rillet.operators import transforms
from rillet.operators.dedupe import collapse_retries
from rillet.session import run_dir
from rillet.sources import read_table, write_split


def source_kafka(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its value decoded as text; keys not read."""
    t = read_table(spark, root, "topic_records")
    return t.select("topic", "partition", "offset", "timestamp", decode_utf8("value").alias("value"))


def parse_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed event columns and a validity flag for every message; rejected ones are stored apart, with their line."""
    parsed = transforms.parse_event_lines(transforms.decoded_messages(read_table(spark, root, "topic_records")))
    kept = parsed.withColumn("line", F.when(~F.col("is_valid"), F.col("line")))
    accepted, rejected = write_split(kept, F.col("is_valid"), run_dir(spark, "parsed-lines"))
    return accepted.unionAll(rejected).drop("line")


def keyed_process(spark: SparkSession, root: str) -> DataFrame:
    """Pairs keyed by raw id text, id parsed as int, event upper-cased."""
    return transforms.keyed_pairs(read_table(spark, root, "topic_records"))


def side_output_tee(spark: SparkSession, root: str) -> DataFrame:
    """Raw line and parsed pair outputs of every message, from one read."""
    return transforms.tee_raw_and_pair(read_table(spark, root, "topic_records"))


def assign_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event time of every message from its fourth comma-separated field."""
    return transforms.event_time_from_field(read_table(spark, root, "topic_records"), 3)


def topic_retry_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Producer retries collapsed: one row per distinct message per partition."""
    return collapse_retries(read_table(spark, root, "topic_records"))
