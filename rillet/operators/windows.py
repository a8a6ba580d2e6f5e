"""Tumbling-window counts and sums on event time or processing time.

Windows are epoch-aligned ``[start, start + size)``.  The grouping key of the
shuffle is (window start, key), so partial aggregation runs before the
exchange and a hot key is spread over its windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import ms_to_ts, tumbling_start_ms


def _window_cols(start_ms: Column, size_ms: int) -> list[Column]:
    return [
        ms_to_ts(start_ms).alias("window_start"),
        ms_to_ts(start_ms + F.lit(size_ms)).alias("window_end"),
    ]


def count_per_window_ms(
    df: DataFrame, time_ms: str, size_ms: int, keys: Sequence[str], out: str = "n"
) -> DataFrame:
    """Rows per (tumbling window of epoch-ms column ``time_ms``, keys)."""
    start = tumbling_start_ms(time_ms, size_ms)
    counted = df.groupBy(start.alias("_ws"), *keys).agg(F.count(F.lit(1)).alias(out))
    return counted.select(*_window_cols(F.col("_ws"), size_ms), *keys, out)


def count_per_window_ts(
    df: DataFrame, ts: str, size: str, keys: Sequence[str], out: str = "n"
) -> DataFrame:
    """Rows per (tumbling window of timestamp column ``ts``, keys).

    Uses Spark's ``window`` so the same plan runs on a watermarked stream.
    """
    counted = df.groupBy(F.window(ts, size).alias("w"), *keys).agg(F.count(F.lit(1)).alias(out))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, out
    )


def sum_per_window_ts(
    df: DataFrame, ts: str, size: str, keys: Sequence[str], value: str, out: str
) -> DataFrame:
    """Sum of ``value`` per (tumbling window of ``ts``, keys)."""
    agg = df.groupBy(F.window(ts, size).alias("w"), *keys).agg(F.sum(value).alias(out))
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, out
    )
