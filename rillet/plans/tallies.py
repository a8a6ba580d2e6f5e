"""Jobs over the (word, count) tally stream (``word_tallies``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from rillet.operators import combine, rolling, transforms
from rillet.session import run_dir
from rillet.sources import read_table

TALLY_SCHEMA = StructType([
    StructField("tally_id", LongType()),
    StructField("word", StringType()),
    StructField("count", IntegerType()),
])


def key_by(spark: SparkSession, root: str) -> DataFrame:
    """Tally rows hash-partitioned by word, rows unchanged."""
    t = read_table(spark, root, "word_tallies").select("tally_id", "word", "count")
    return combine.key_by(t, "word")


def rolling_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Running per-word sum of counts after every row."""
    t = read_table(spark, root, "word_tallies")
    return rolling.rolling_sum(t, "word", "tally_id", "count", out="running_count")


def rolling_min(spark: SparkSession, root: str) -> DataFrame:
    """Running per-word minimum count, with the word's first row's id and arrival."""
    t = read_table(spark, root, "word_tallies")
    return rolling.rolling_min(t, "word", "tally_id", "count", ["tally_id", "arrival_ts"])


def rolling_min_by(spark: SparkSession, root: str) -> DataFrame:
    """Per word, the row holding the running minimum count; latest wins ties."""
    t = read_table(spark, root, "word_tallies")
    return rolling.rolling_min_by(t, "word", "tally_id", "count", latest_wins=True)


def write_routed(df: DataFrame, path: str) -> None:
    """Write each output of a tagged table to its own folder, in one pass.

    ``partitionBy("tag")`` gives ``tag=even`` and ``tag=main`` folders from a
    single scan of the input.
    """
    df.write.mode("overwrite").partitionBy("tag").parquet(path)


def side_output_route(spark: SparkSession, root: str) -> DataFrame:
    """Even counts to the ``even`` output, the rest to ``main``; both read back."""
    t = read_table(spark, root, "word_tallies").select("tally_id", "word", "count")
    out = run_dir(spark, "routed")
    write_routed(transforms.tag_even(t, "count"), out)
    full = StructType([*TALLY_SCHEMA.fields, StructField("tag", StringType())])
    return spark.read.schema(full).option("basePath", out).parquet(out)


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-delimited text with a header; values keep their spaces and quotes."""
    (df.write.mode("overwrite").option("header", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("escape", '"').csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read delimited text written by :func:`write_csv` back to typed rows."""
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"').csv(path))


def sink_csv(spark: SparkSession, root: str) -> DataFrame:
    """Tallies written as CSV and read back to the same typed rows."""
    t = read_table(spark, root, "word_tallies").select("tally_id", "word", "count")
    out = run_dir(spark, "csv")
    write_csv(t, out)
    return read_csv(spark, out, TALLY_SCHEMA)


# Reference SQL (DuckDB dialect) stating what the jobs above return.
RUNNING_WORD_SUMS_SQL = """
SELECT tally_id, word,
       CAST(sum(count) OVER (PARTITION BY word ORDER BY tally_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_count
FROM word_tallies
"""

RUNNING_WORD_MINIMA_SQL = """
SELECT tally_id, word,
       min(count) OVER (PARTITION BY word ORDER BY tally_id ROWS UNBOUNDED PRECEDING) AS min_count,
       first_value(tally_id) OVER (PARTITION BY word ORDER BY tally_id) AS first_tally_id,
       first_value(arrival_ts) OVER (PARTITION BY word ORDER BY tally_id) AS first_arrival_ts
FROM word_tallies
"""

RUNNING_WORD_MINIMUM_HOLDERS_SQL = """
WITH ranked AS (
  SELECT tally_id, word,
         arg_min(CASE WHEN count IS NOT NULL THEN {'c': count, 't': tally_id} END,
                 CASE WHEN count IS NOT NULL THEN {'c': count, 'neg': -tally_id} END)
           OVER (PARTITION BY word ORDER BY tally_id ROWS UNBOUNDED PRECEDING) AS h
  FROM word_tallies)
SELECT tally_id, word, h.t AS min_tally_id, h.c AS min_count FROM ranked
"""

ROUTED_TALLIES_SQL = """
SELECT tally_id, word, count, CASE WHEN count % 2 = 0 THEN 'even' ELSE 'main' END AS tag FROM word_tallies
"""

TALLY_ROWS_SQL = "SELECT tally_id, word, count FROM word_tallies"
