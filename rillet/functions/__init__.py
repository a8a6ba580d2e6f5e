"""Column expressions shared by the operators."""

from rillet.functions.text import (
    clean_name,
    compatible,
    decode_utf8,
    field,
    java_split,
    null_text,
    strict_int,
    strict_long,
    tidy_name,
    upper_text,
)
from rillet.functions.time import (
    epoch_block,
    ms_to_ts,
    ts_to_micros,
    tumbling_start_ms,
    utc_hour_bucket,
    utc_hour_start,
)

__all__ = [
    "clean_name",
    "compatible",
    "decode_utf8",
    "epoch_block",
    "field",
    "java_split",
    "ms_to_ts",
    "null_text",
    "strict_int",
    "strict_long",
    "tidy_name",
    "ts_to_micros",
    "tumbling_start_ms",
    "upper_text",
    "utc_hour_bucket",
    "utc_hour_start",
]
