"""Time expressions: epoch milliseconds, tumbling windows and order blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ms_to_ts(col: Column | str) -> Column:
    """Epoch milliseconds (bigint) to a UTC ``timestamp``."""
    return F.timestamp_millis(_c(col))


def ts_to_micros(col: Column | str) -> Column:
    """A ``timestamp`` as epoch microseconds."""
    return F.unix_micros(_c(col))


def tumbling_start_ms(col: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``col`` (epoch ms).

    ``pmod`` keeps the alignment correct for stamps before 1970.
    """
    c = _c(col)
    return c - F.pmod(c, F.lit(size_ms))


def epoch_block(col: Column | str, size: int) -> Column:
    """Integer block number of an integral ordering value: floor(col / size)."""
    c = _c(col)
    return ((c - F.pmod(c, F.lit(size))) / F.lit(size)).cast("bigint")


def utc_hour_bucket(col: Column | str) -> Column:
    """UTC hour of a timestamp as folder text ``yyyy-MM-dd--HH``, in any session zone."""
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(_c(col)).cast("decimal(18,6)"))
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since
    return F.date_format(wall, "yyyy-MM-dd--HH")


def utc_hour_start(col: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp (epoch-aligned, zone-independent)."""
    us = F.unix_micros(_c(col))
    return F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))
