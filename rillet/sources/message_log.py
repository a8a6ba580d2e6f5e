"""A user-defined source over a stored, partitioned message log.

The log is a table of ``topic, partition, offset, key, value`` (the layout of
a message topic).  The source splits every (topic, partition) into ranges of
at most ``range_size`` offsets and reads each range in its own task, as a
batch or as a stream.  A range is a pure function of its bounds, so any range
can be read again with identical rows, which is what makes restarts exact.

Options: ``path`` (the log's Parquet folder or file), ``rangeSize``, and
``startingOffsets``: ``earliest``, ``latest``, or JSON
``{"topic": {"partition": offset}}`` for positions to start from (partitions
missing from it start at ``latestFor`` / latest).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, InputPartition,
)
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

LOG_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])


@dataclass
class OffsetRange(InputPartition):
    topic: str
    partition: int
    start: int
    end: int  # exclusive
    files: tuple[str, ...]  # those that hold some of it


def store_log(log: DataFrame, path: str, segment_rows: int = 1_000_000) -> None:
    """Append messages to the log at ``path`` in segments: files sorted by topic, partition and offset."""
    place = ["topic", "partition", "offset"]
    ordered = log.repartitionByRange(*place).sortWithinPartitions(*place)
    ordered.write.mode("append").option("maxRecordsPerFile", segment_rows).parquet(path)


def _index(path: str) -> dict[tuple[str, int], list[tuple[int, int, str]]]:
    """For every (topic, partition) the smallest and largest offset in each file that has it.

    Row groups that hold one partition are answered by their file's footer, as most are in a log that
    :func:`store_log` wrote; only of the others are the positions read, a batch at a time.
    """
    import pyarrow as pa
    import pyarrow.dataset as ds

    index: dict[tuple[str, int], list[tuple[int, int, str]]] = {}
    for file in ds.dataset(path, format="parquet").get_fragments():
        mixed, found = [], {}

        def add(topic, partition, low, high):
            before = found.get((topic, int(partition)), (low, high))
            found[topic, int(partition)] = (min(before[0], low), max(before[1], high))

        for group in file.row_groups:
            bounds = [(group.statistics or {}).get(name) for name in ("topic", "partition", "offset")]
            if all(bounds) and all(b["min"] == b["max"] for b in bounds[:2]):
                add(bounds[0]["min"], bounds[1]["min"], bounds[2]["min"], bounds[2]["max"])
            else:
                mixed.append(group.id)
        if mixed:
            for batch in file.subset(row_group_ids=mixed).to_batches(columns=["topic", "partition", "offset"]):
                last = pa.table(batch).group_by(["topic", "partition"]).aggregate([("offset", "min"), ("offset", "max")])
                for row in last.to_pylist():
                    add(row["topic"], row["partition"], row["offset_min"], row["offset_max"])
        for key, (low, high) in found.items():
            index.setdefault(key, []).append((low, high, file.path))
    return index


def _ends(index: dict) -> dict[tuple[str, int], int]:
    """One past the largest offset of every (topic, partition)."""
    return {key: max(high for _, high, _ in files) + 1 for key, files in index.items()}


def _ranges(starts: dict, ends: dict, size: int, index: dict) -> list[OffsetRange]:
    """Ranges of up to ``size`` offsets, each with the files that hold some of it."""
    out = []
    for (topic, part), end in sorted(ends.items()):
        for low in range(starts.get((topic, part), 0), end, size):
            high = min(low + size, end)
            files = tuple(file for first, last, file in index.get((topic, part), []) if first < high and last >= low)
            out.append(OffsetRange(topic, part, low, high, files))
    return out


def _read_range(path: str, r: OffsetRange):
    import pyarrow.dataset as ds

    if not r.files:
        return
    f = ((ds.field("topic") == r.topic) & (ds.field("partition") == r.partition)
         & (ds.field("offset") >= r.start) & (ds.field("offset") < r.end))
    t = ds.dataset(list(r.files), format="parquet", filesystem=ds.dataset(path, format="parquet").filesystem).to_table(
        columns=["topic", "partition", "offset", "key", "value"], filter=f)
    yield from t.sort_by("offset").to_batches()


def _encode(pos: dict) -> dict:
    return {f"{t}|{p}": o for (t, p), o in pos.items()}


def _decode(pos: dict) -> dict:
    out = {}
    for k, o in pos.items():
        t, p = k.rsplit("|", 1)
        out[(t, int(p))] = int(o)
    return out


def _starting(option: str | None, ends: dict) -> dict:
    if option in (None, "", "earliest"):
        return {k: 0 for k in ends}
    if option == "latest":
        return dict(ends)
    given = json.loads(option)
    start = {}
    for k, end in ends.items():
        t, p = k
        start[k] = int(given.get(t, {}).get(str(p), end))
    return start


class MessageLogReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.size = int(options.get("rangeSize", 10_000))
        self.starting = options.get("startingOffsets")

    def partitions(self):
        index = _index(self.path)
        ends = _ends(index)
        return _ranges(_starting(self.starting, ends), ends, self.size, index)

    def read(self, partition):
        yield from _read_range(self.path, partition)


class MessageLogStreamReader(DataSourceStreamReader):
    """Offsets are per (topic, partition) positions; Spark checkpoints them."""

    def __init__(self, options):
        self.path = options["path"]
        self.size = int(options.get("rangeSize", 10_000))
        self.starting = options.get("startingOffsets", "latest")

    def initialOffset(self):
        return _encode(_starting(self.starting, _ends(_index(self.path))))

    def latestOffset(self):
        return _encode(_ends(_index(self.path)))

    def partitions(self, start, end):
        s, e = _decode(start), _decode(end)
        return [r for r in _ranges(s, e, self.size, _index(self.path)) if r.start < r.end]

    def read(self, partition):
        yield from _read_range(self.path, partition)

    def commit(self, end):
        pass


class MessageLogSource(DataSource):
    """Register with ``spark.dataSource.register(MessageLogSource)``; format ``message_log``."""

    @classmethod
    def name(cls):
        return "message_log"

    def schema(self):
        return LOG_SCHEMA

    def reader(self, schema):
        return MessageLogReader(self.options)

    def streamReader(self, schema):
        return MessageLogStreamReader(self.options)


def register(spark) -> None:
    """Make format ``message_log`` available in this session."""
    from rillet._shipping import ship_package

    ship_package()
    spark.dataSource.register(MessageLogSource)
