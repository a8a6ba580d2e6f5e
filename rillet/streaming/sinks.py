"""Restartable sinks: routed tables, text files of bounded size, message topics.

Spark's file sink is exactly-once by itself (its commit log lists the files
of every finished micro-batch and readers ignore the rest).  Sinks written
through ``foreachBatch`` commit their tables as in ``rillet.streaming.tables``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet._shipping import ship_package
from rillet.streaming.runner import run
from rillet.streaming.tables import commit


def routed_writer(root: str, tags: Sequence[str], tag: str = "tag"):
    """``foreachBatch`` function writing each tag's rows to a table of its own under ``root``, all visible together.

    The micro-batch is read from the source once and cached while every table is written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            commit(root, batch_id, {value: batch.filter(F.col(tag) == value) for value in tags})
        finally:
            batch.unpersist()

    return write


def topic_writer(topic_dir: str):
    """``foreachBatch`` function appending messages to a topic-shaped folder.

    Rows carry ``topic``, ``key``, ``value`` (and optionally a message id).
    Appending is at-least-once: a micro-batch replayed after a crash adds its
    messages again, exactly like a non-transactional Kafka producer.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(topic_dir)

    return write


def publish(
    messages: DataFrame, checkpoint: str, *, bootstrap_servers: str | None = None,
    topic_dir: str | None = None, every: str | None = None,
):
    """Stream ``topic``/``key``/``value`` rows to Kafka, or to a topic folder.

    With ``bootstrap_servers`` the Kafka sink is used (at-least-once); without
    it, messages are appended to ``topic_dir`` with the same semantics.  ``every``
    runs it live, as for other jobs.
    """
    if bootstrap_servers:
        w = messages.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
        return run(w, checkpoint, every)
    if topic_dir is None:
        raise ValueError("give bootstrap_servers or topic_dir")
    return run(messages.writeStream.foreachBatch(topic_writer(topic_dir)), checkpoint, every)


def drop_seen_ids(messages: DataFrame, id_col: str = "message_id", time: str | None = None, horizon: str = "1 day") -> DataFrame:
    """What a reader keeps after dropping messages whose id it has already seen.

    On a stream the seen ids are kept as state in the reader's checkpoint.  With a ``time`` column an id is forgotten
    ``horizon`` after its message: state stays bounded, and repeats within the horizon stay invisible.
    """
    if time and messages.isStreaming:
        return messages.withWatermark(time, horizon).dropDuplicatesWithinWatermark([id_col])
    return messages.dropDuplicates([id_col])


def number_files(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``file``: each task's lines in files of ``max_bytes`` UTF-8 bytes, which only a file's last line may exceed."""
    ship_package()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = size = 0
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy().astype(np.int64) + 1)
            files, start = np.empty(len(batch), np.int64), 0
            while start < len(batch):
                done = ends[start - 1] if start else 0
                full = int(np.searchsorted(ends, done + max_bytes - size)) + 1  # the line that fills the file still goes in
                files[start:full] = file
                if full <= len(batch):
                    file, size = file + 1, 0
                else:
                    size += int(ends[-1] - done)
                start = full
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(files)], names=["value", "file"])

    return lines.select("value").mapInArrow(cut, "value string, file long")
