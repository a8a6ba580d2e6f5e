"""Stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Column pruning and filters applied later reach the Parquet scan.
    """
    return spark.read.parquet(table_path(root, name))


def write_split(rows: DataFrame, accept: Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows to Parquet in one pass, those that meet ``accept`` apart from the others, and read both back.

    They are in the folders ``accepted=true`` and ``accepted=false`` under ``path``, each a table of its own.  Null
    counts as not accepted.
    """
    rows.withColumn("accepted", F.coalesce(accept, F.lit(False))).write.partitionBy("accepted").parquet(path)
    schema = StructType([*rows.schema.fields, StructField("accepted", BooleanType())])
    stored = rows.sparkSession.read.schema(schema).parquet(path)
    return stored.where("accepted").drop("accepted"), stored.where("NOT accepted").drop("accepted")
