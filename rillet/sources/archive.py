"""An hourly Parquet archive that takes small appends and merges them later, while readers always see every row once.

Each append or merge writes files of its own and then one small file that lists it in the archive's log.  Readers see the
files of listed attempts except those that a later merge replaced, so a job that stops midway leaves nothing half done.
Replaced files stay in place for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rillet.streaming.tables import stored

LOG = "attempt string, replaced string"


def _write(rows: DataFrame, root: str, kind: str, replaced: list[str]) -> None:
    """Write rows by their ``bucket`` and make them visible in place of the ``replaced`` files."""
    attempt = f"{kind}-{uuid.uuid4().hex}"
    rows.write.partitionBy("bucket").parquet(f"{root}/data/attempt={attempt}")
    log = [(attempt, name) for name in replaced or [None]]
    rows.sparkSession.createDataFrame(log, LOG).coalesce(1).write.mode("append").parquet(f"{root}/_log")


def append(rows: DataFrame, root: str) -> None:
    """Add rows, which have a text column ``bucket``, to the archive at ``root``."""
    _write(rows, root, "landed", [])


def live_files(spark: SparkSession, root: str) -> DataFrame:
    """``name`` (below ``root/data``), ``bucket``, ``merged`` and ``length`` of each file that readers see."""
    log = stored(spark, f"{root}/_log", LOG)  # listed before the files: a merge that ends now is seen whole or not at all
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(f"{root}/data")
    name = F.substring_index("path", "/", -3)
    part = lambda i: F.substring_index(F.split_part(name, F.lit("/"), F.lit(i)), "=", -1)
    named = files.select(name.alias("name"), part(1).alias("attempt"), part(2).alias("bucket"), "length")
    seen = named.join(log, "attempt", "left_semi").join(log.select(F.col("replaced").alias("name")), "name", "left_anti")
    return seen.select("name", "bucket", F.col("attempt").startswith("merged-").alias("merged"), "length")


def _read(spark: SparkSession, root: str, names: list[str], schema: StructType) -> DataFrame:
    full = StructType([*schema.fields, StructField("bucket", StringType())])
    if not names:
        return spark.createDataFrame([], StructType([*full.fields, StructField("file", StringType()), StructField("_row", StringType())]))
    rows = spark.read.schema(full).option("basePath", f"{root}/data").parquet(*[f"{root}/data/{name}" for name in names])
    return rows.select(*full.fieldNames(), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("_row"))


def read_archive(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of the archive with their ``bucket`` and the ``file`` that holds them."""
    names = [r.name for r in live_files(spark, root).select("name").collect()]  # Spark keeps a scan's files there anyway
    return _read(spark, root, names, schema).drop("_row")


def merge_files(spark: SparkSession, root: str, schema: StructType, target: int = 100 << 20, at_once: int = 100 << 30) -> int:
    """Merge small files within their buckets and return how many were replaced; 0 if nothing is left to do.

    Files below ``target`` bytes are small.  A bucket's small files become one file, or several of about ``target`` bytes if
    they hold more.  A call takes as many buckets as hold ``at_once`` bytes, one at least, and makes them visible together:
    repeat it until it returns 0.  Only one job may merge an archive at a time; appends and readers need not wait.
    """
    small = live_files(spark, root).where(F.col("length") < target)
    buckets = small.groupBy("bucket").agg(F.sum("length").alias("size"), F.collect_list("name").alias("names"), F.bool_and("merged").alias("merged"))
    shares, names, taken = [], [], 0
    for r in buckets.where((F.size("names") > 1) & ~F.col("merged")).orderBy("bucket").toLocalIterator():
        shares.append((r["bucket"], max(1, r["size"] // target)))
        names += r["names"]
        taken += r["size"]
        if taken >= at_once:
            break
    if names:
        rows = _read(spark, root, names, schema).join(F.broadcast(spark.createDataFrame(shares, "bucket string, shares long")), "bucket")  # a row an hour
        rows = rows.repartition("bucket", F.pmod(F.col("_row"), F.col("shares")))
        _write(rows.select(*schema.fieldNames(), "bucket"), root, "merged", names)
    return len(names)
