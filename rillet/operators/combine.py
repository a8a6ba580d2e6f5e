"""Two-input and many-input operators: union, connect, co-map, co-flat-map."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions import decode_utf8, java_split, upper_text


def union_all(*inputs: DataFrame) -> DataFrame:
    """Merge inputs of one schema, keeping duplicates (no shuffle)."""
    return reduce(lambda a, b: a.unionByName(b), inputs)


def connect(
    left: DataFrame, right: DataFrame, *, left_side: str, right_side: str,
    shared: Sequence[str], left_payload: Sequence[str], right_payload: Sequence[str],
    left_name: str, right_name: str,
) -> DataFrame:
    """Pair two differently typed inputs into one table one operator can consume.

    Each row keeps the ``shared`` columns, a ``side`` tag, and its payload as a
    struct named after its input; the other input's struct is null.  Filtering
    by side and unpacking the struct gives each input back.
    """
    lstruct = F.struct(*[F.col(c) for c in left_payload])
    rstruct = F.struct(*[F.col(c) for c in right_payload])
    l_out = left.select(
        F.lit(left_side).alias("side"), *shared,
        lstruct.alias(left_name), F.lit(None).cast(right.select(rstruct).schema[0].dataType).alias(right_name),
    )
    r_out = right.select(
        F.lit(right_side).alias("side"), *shared,
        F.lit(None).cast(left.select(lstruct).schema[0].dataType).alias(left_name), rstruct.alias(right_name),
    )
    return l_out.unionByName(r_out)


def co_map_counts_and_lines(tallies: DataFrame, lines: DataFrame) -> DataFrame:
    """Map integers to ten times their value as text and lines to upper case."""
    left = tallies.select(
        F.lit("left").alias("side"), F.col("tally_id").alias("id"),
        (F.col("count").cast("bigint") * 10).cast("string").alias("value"),
    )
    right = lines.select(
        F.lit("right").alias("side"), F.col("line_id").alias("id"), upper_text("value").alias("value"),
    )
    return left.unionByName(right)


def co_flat_map_messages_and_lines(topic: DataFrame, lines: DataFrame) -> DataFrame:
    """Flatten message values on commas and text lines on spaces into one stream."""
    left = topic.select(
        F.lit("left").alias("side"),
        F.concat_ws("/", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("src"),
        F.posexplode(java_split(decode_utf8("value"), ",")).alias("pos", "token"),
    )
    right = lines.select(
        F.lit("right").alias("side"), F.col("line_id").cast("string").alias("src"),
        F.posexplode(java_split("value", " ")).alias("pos", "token"),
    )
    return left.unionByName(right)


def key_by(df: DataFrame, key: str, num_partitions: int | None = None) -> DataFrame:
    """Co-locate all rows of a key in one partition, rows unchanged.

    Hash partitioning by the key (null keys hash alike) is all a keyed
    operator needs; nothing else is reordered.
    """
    if num_partitions is None:
        return df.repartition(F.col(key))
    return df.repartition(num_partitions, F.col(key))
