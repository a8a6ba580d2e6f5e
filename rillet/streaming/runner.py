"""Start a streaming query: live at an interval, or until its input is drained.

Without an interval jobs use ``trigger(availableNow=True)``: the query reads everything the
source holds at start (respecting per-trigger caps, so in several
micro-batches) and stops.  Running the same job again on the same checkpoint
resumes after the last committed micro-batch, which is how backfills and
restarts work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of files as a stream, oldest files first; a cap bounds each micro-batch."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of newline-delimited UTF-8 text files as a stream of lines.

    Lines keep their spaces, tabs and empty lines; files are taken oldest
    first, at most ``max_files_per_trigger`` per micro-batch if that is given,
    and the checkpoint records which files were consumed.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def drain(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Run ``writer`` until the source is drained; raise the query's error if any."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start ``writer`` live, with a micro-batch ``every`` interval, and return the running query; or drain the source."""
    if every is None:
        return drain(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def run_log(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """:func:`run` for a message log.

    After a crash a draining query on a Python data source redoes the open
    micro-batch and stops, so it is started again until nothing is left.
    """
    query = run(writer, checkpoint, every)
    while every is None and any(p.numInputRows for p in query.recentProgress):
        query = drain(writer, checkpoint)
    return query
