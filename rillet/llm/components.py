"""Connected components of links, found by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id of its component, for each id in the links ``a``, ``b``.

    Each round first links every id's larger neighbours to its smallest one, then its smaller neighbours likewise, until
    all links lead to a root.  The number of rounds grows with the logarithm of the longest chain.  A neighbourhood is
    never gathered: its smallest id is an aggregate, joined back.  Each round's links are a checkpoint.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    sign = lambda frame: tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = None
    while (state := sign(now)) != before:
        before = state
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        now = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        lower = now.join(least, "a")
        now = lower.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).where("a > b").distinct().checkpoint()
    return now.select(F.col("a").alias("id"), F.col("b").alias("root")).unionAll(now.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
