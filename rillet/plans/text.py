"""Jobs over the socket-feed text lines (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import combine, transforms
from rillet.operators.process import LineMeasure, process_partitions as run_per_task
from rillet.operators.watermarks import idle_periods
from rillet.session import run_dir
from rillet.sources import read_table


def flat_map_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per space-separated token of every line, with its position."""
    lines = read_table(spark, root, "text_lines")
    return transforms.tokens(lines, "line_id", "value", " ", "pos", "word")


def co_map(spark: SparkSession, root: str) -> DataFrame:
    """Tally counts times ten as text, and lines upper-cased, in one stream."""
    return combine.co_map_counts_and_lines(
        read_table(spark, root, "word_tallies"), read_table(spark, root, "text_lines"))


def co_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """Message values split on commas and lines on spaces, in one token stream."""
    return combine.co_flat_map_messages_and_lines(
        read_table(spark, root, "topic_records"), read_table(spark, root, "text_lines"))


def idle_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's silent periods longer than the 3-second idle timeout."""
    lines = read_table(spark, root, "text_lines")
    return idle_periods(lines, input_col="source", arrival="arrival_ts", timeout_us=3_000_000)


def process_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Per-task logic with setup and teardown measuring every line."""
    lines = read_table(spark, root, "text_lines").select("line_id", "value")
    return run_per_task(
        lines, LineMeasure, "line_id bigint, n_chars int, n_bytes int, task_id bigint")


def write_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """One UTF-8 line per row, one file per task, replacing the folder."""
    df.select(column).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder of text files, exactly as written (no trimming)."""
    return spark.read.format("text").load(path)


def sink_text_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Lines of ``text_lines`` written into ``out`` (replacing it) and read back."""
    write_lines(read_table(spark, root, "text_lines"), out)
    return read_lines(spark, out)


def sink_text(spark: SparkSession, root: str) -> DataFrame:
    """Lines written to a fresh folder and read back."""
    return sink_text_to(spark, root, run_dir(spark, "text"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
# Java-style split: trailing separators dropped, '' gives one empty token.
_JAVA_SPLIT_LINES = """
WITH t AS (
  SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines)
"""

LINE_TOKENS_SQL = _JAVA_SPLIT_LINES + """
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t
"""

IDLE_FEED_PERIODS_SQL = """
WITH g AS (
  SELECT source, lag(arrival_ts) OVER (PARTITION BY source ORDER BY arrival_ts, line_id) AS idle_from,
         arrival_ts AS idle_to
  FROM text_lines)
SELECT * FROM g WHERE idle_from IS NOT NULL AND epoch_us(idle_to) - epoch_us(idle_from) > 3000000
"""

LINE_VALUES_SQL = "SELECT value FROM text_lines"
