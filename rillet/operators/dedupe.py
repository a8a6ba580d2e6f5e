"""Duplicate removal: producer retries on a topic and repeated landings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_retries(topic: DataFrame) -> DataFrame:
    """One row per (topic, partition, key, value bytes): first offset and copies.

    Null keys equal each other (grouping treats nulls alike); values are
    compared as raw bytes.  Partial aggregation runs before the shuffle.
    """
    return topic.groupBy("topic", "partition", "key", "value").agg(
        F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies")
    ).select("topic", "partition", "offset", "key", "value", "copies")


def distinct_events(
    events: DataFrame, id_col: str = "log_id", arrival: str = "arrival_ts", delay: str = "10 minutes"
) -> DataFrame:
    """One row per event id.

    Batch: ``dropDuplicates`` on the id.  Stream: repeated landings share
    their arrival time, so deduplicating on (id, arrival) under a watermark on
    the arrival column lets Spark release the state once it is old.
    """
    if events.isStreaming:
        return events.withWatermark(arrival, delay).dropDuplicates([id_col, arrival])
    return events.dropDuplicates([id_col])
