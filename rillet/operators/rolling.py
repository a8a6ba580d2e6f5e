"""Running per-key aggregates that emit one row per input row (batch form).

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, which fails when one key holds a large share of the data.  These
operators cut each key's rows into blocks of the ordering column instead:

1. aggregate each (key, block) partially (map-side combine, small output);
2. scan the block summaries per key in block order to get what every block
   carries in from the blocks before it (one row per key and block);
3. join that carry back on (key, block) and finish with a running window
   partitioned by (key, block), which reuses the join's partitioning.

A hot key is thus spread over as many tasks as it has blocks.  The ordering
column must be integral and unique within a key.  Keys are compared exactly,
and null keys form one key (the key is wrapped in a struct).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions import epoch_block

DEFAULT_BLOCK = 1 << 16

_U = Window.unboundedPreceding


def _blocked(df: DataFrame, key: str, order_by: str, block: int) -> DataFrame:
    return df.withColumn("_k", F.struct(F.col(key).alias("k"))).withColumn(
        "_b", epoch_block(order_by, block)
    )


def _carry(summary: DataFrame, carry_exprs: Sequence[Column]) -> DataFrame:
    w_before = Window.partitionBy("_k").orderBy("_b").rowsBetween(_U, -1)
    w_all = Window.partitionBy("_k")
    return summary.select(
        "_k", "_b", *[e(w_before, w_all) if callable(e) else e for e in carry_exprs]
    )


def rolling_sum(
    df: DataFrame, key: str, order_by: str, value: str, out: str = "running_count",
    keep: Sequence[str] = (), block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order_by`` order, one row per input.

    Sums are 64-bit; nulls are skipped, and the result is null while every
    value so far is null.  Output: ``order_by``, ``key``, ``keep`` columns, ``out``.
    """
    v = F.col(value).cast("bigint")
    rows = _blocked(df.select(order_by, key, value, *keep), key, order_by, block)
    summary = rows.groupBy("_k", "_b").agg(F.sum(v).alias("_bsum"))
    carry = _carry(summary, [lambda wb, wa: F.sum("_bsum").over(wb).alias("_carry")])
    w = Window.partitionBy("_k", "_b").orderBy(order_by).rowsBetween(_U, Window.currentRow)
    inner = F.sum(v).over(w)
    c = F.col("_carry")
    running = F.when(c.isNull() & inner.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(c, F.lit(0)) + F.coalesce(inner, F.lit(0))
    )
    return rows.join(carry, ["_k", "_b"]).select(order_by, key, *keep, running.alias(out))


def rolling_min(
    df: DataFrame, key: str, order_by: str, value: str, first_fields: Sequence[str],
    out: str = "min_count", first_prefix: str = "first_", block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Running minimum of ``value`` per key, other fields from the key's first row.

    ``min`` skips nulls and stays null while all values are null.  The fields
    in ``first_fields`` come from the key's first row in ``order_by`` order,
    whatever row holds the minimum; they appear as ``first_<name>``.
    """
    cols = list(dict.fromkeys([order_by, key, value, *first_fields]))
    rows = _blocked(df.select(*cols), key, order_by, block)
    first_struct = F.struct(F.col(order_by).alias("_o"), *[F.col(f) for f in first_fields])
    summary = rows.groupBy("_k", "_b").agg(
        F.min(value).alias("_bmin"), F.min(first_struct).alias("_bfirst")
    )
    carry = _carry(summary, [
        lambda wb, wa: F.min("_bmin").over(wb).alias("_carry"),
        lambda wb, wa: F.min("_bfirst").over(wa).alias("_first"),
    ])
    w = Window.partitionBy("_k", "_b").orderBy(order_by).rowsBetween(_U, Window.currentRow)
    running = F.least(F.col("_carry"), F.min(value).over(w))
    return rows.join(carry, ["_k", "_b"]).select(
        order_by, key, running.alias(out),
        *[F.col(f"_first.{f}").alias(first_prefix + f) for f in first_fields],
    )


def rolling_min_by(
    df: DataFrame, key: str, order_by: str, value: str, latest_wins: bool = True,
    holder_prefix: str = "min_", block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """The row holding the running minimum of ``value`` per key, after every row.

    Rows with a null value do not compete.  Among equal values the row with
    the greatest ``order_by`` wins when ``latest_wins`` (else the earliest).
    Output: ``order_by``, ``key``, ``min_<order_by>`` and ``min_<value>`` of the
    holding row, both null while no value so far is non-null.
    """
    rows = _blocked(df.select(order_by, key, value), key, order_by, block)
    tie = -F.col(order_by) if latest_wins else F.col(order_by)
    cand = F.when(
        F.col(value).isNotNull(),
        F.struct(F.col(value).alias("_v"), tie.alias("_t"), F.col(order_by).alias("_o")),
    )
    rows = rows.withColumn("_cand", cand)
    summary = rows.groupBy("_k", "_b").agg(F.min("_cand").alias("_bmin"))
    carry = _carry(summary, [lambda wb, wa: F.min("_bmin").over(wb).alias("_carry")])
    w = Window.partitionBy("_k", "_b").orderBy(order_by).rowsBetween(_U, Window.currentRow)
    holder = F.least(F.col("_carry"), F.min("_cand").over(w))
    return rows.join(carry, ["_k", "_b"]).select(
        order_by, key,
        holder["_o"].alias(holder_prefix + order_by), holder["_v"].alias(holder_prefix + value),
    )
