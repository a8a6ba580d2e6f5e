"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file opens with a version block; its number says which fields the header line of each record has, and the last
field is the length of what follows.  From these the converter makes what WARC wants besides: record ids, timestamps,
record types and payload digests.  Of responses with equal payloads one keeps the payload, the others become revisits.

Archives are plain or gzip files of up to 2 GB in any store that Spark reads.  A task reads whole files, and takes one
record after the other from the stream.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet._shipping import ship_package

#: Fields of a record's header line by the version block's number.
ARC_FIELDS = {
    1: ["url", "ip", "date", "content_type", "length"],
    2: ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}
ARC_SCHEMA = "arc_file string, arc_record long, url string, ip string, date string, content_type string, http string, payload binary, payload_digest string"
WARC_SCHEMA = "record_id string, record_type string, url string, date string, refers_to string, http string, payload binary, payload_bytes long, payload_digest string"


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[str | None, bytes]:
    """The header part of an HTTP message with its closing blank line, and its body; no header if it isn't one."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return (block[:end].decode("utf-8", "replace"), block[end:]) if end > 3 else (None, block)


def header_line(stream: BinaryIO) -> bytes:
    """The next line that isn't blank, without its end; empty at the end of the file."""
    while (line := stream.readline()) and not line.strip():
        pass
    return line.strip()


def arc_records(stream: BinaryIO, name: str) -> Iterator[tuple]:
    """Rows of ``ARC_SCHEMA``, the version block left out; ValueError where the file doesn't follow its version."""
    fields, at = ARC_FIELDS[1], 0
    while line := header_line(stream):
        parts = line.decode("utf-8", "replace").split(" ")
        if line.startswith(b"filedesc:"):
            block = stream.read(int(parts[-1]))
            version = int(block.split(b" ", 1)[0])
            if version not in ARC_FIELDS:
                raise ValueError(f"{name}: unknown ARC version {version}")
            fields = ARC_FIELDS[version]
            continue
        if len(parts) != len(fields):
            raise ValueError(f"{name}: {len(parts)} fields in a header line of {len(fields)}")
        record = dict(zip(fields, parts))
        block = stream.read(length := int(record["length"]))
        if len(block) < length:
            raise ValueError(f"{name}: cut off within {record['url']}")
        http, payload = split_http(block)
        yield name, at, record["url"], record["ip"], record["date"], record["content_type"], http, payload, digest(payload)
        at += 1


def warc_records(stream: BinaryIO, name: str) -> Iterator[tuple]:
    """Rows of ``WARC_SCHEMA``.  A revisit has the digest and length that it states, all others those of their payload."""
    while line := header_line(stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: no record where one should start")
        fields = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError(f"{name}: cut off within {fields['warc-record-id']}")
        http, payload = split_http(block)
        size, found = len(payload), None
        if fields["warc-type"] == "revisit":
            stated = [line.partition(":")[2] for line in (http or "").split("\r\n") if line.lower().startswith("content-length:")]
            size, payload, found = int(stated[0]) if stated else None, None, fields.get("warc-payload-digest", "").removeprefix("sha1:")
        yield fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-date"), fields.get("warc-refers-to"), http, payload, size, found if payload is None else digest(payload)


def read_records(spark: SparkSession, path: str, parse: Callable[[BinaryIO, str], Iterator[tuple]], schema: str, payloads: bool) -> DataFrame:
    ship_package()
    names = [part.split()[0] for part in schema.split(", ")]
    types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[part.split()[1]] for part in schema.split(", ")]
    bulk = names.index("payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), types)], names=names)
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream = io.BytesIO(memoryview(content.as_buffer()))
                rows, size = [], 0
                for row in parse(gzip.GzipFile(fileobj=stream) if stream.getvalue()[:2] == b"\x1f\x8b" else stream, file.rpartition("/")[2]):
                    size += len(row[bulk] or b"")
                    rows.append(row if payloads else (*row[:bulk], None, *row[bulk + 1 :]))
                    if size > 4 << 20 or len(rows) >= 4096:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of a folder's ARC files, each by the version that its file states."""
    return read_records(spark, path, arc_records, ARC_SCHEMA, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of a folder's WARC files; without ``payloads`` that column is null, digests and lengths stay."""
    return read_records(spark, path, warc_records, WARC_SCHEMA, payloads)


def convert(spark: SparkSession, arc: str, warc: str, order: Column | None = None) -> None:
    """Write the records of the ARC files in folder ``arc`` as gzip WARC files into the new folder ``warc``.

    Among HTTP responses with equal payloads, an empty one included, the first by ``order`` (a column over
    ``ARC_SCHEMA``; the date if not given) stays a response, and the others become revisits that refer to it.  Records
    without an HTTP header become resources.  Record ids are made from file, place, address and date, so converting
    again gives the same ids.
    """
    order = F.col("date") if order is None else order
    name = F.md5(F.concat_ws(" ", "arc_file", "arc_record", "url", "date"))
    part = lambda start, length: F.substring(name, start, length)
    record_id = F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", part(1, 8), part(9, 4), F.concat(F.lit("3"), part(14, 3)), F.concat(F.lit("a"), part(18, 3)), part(21, 12)), F.lit(">"))
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    marked = lambda records: records.withColumns({"record_id": record_id, "date": date, "_order": order})

    records = marked(read_arc(spark, arc))
    first = marked(read_arc(spark, arc, payloads=False)).where(F.col("http").isNotNull()).groupBy("payload_digest").agg(F.min(F.struct("_order", "record_id", "url", "date")).alias("first"))
    revisit = F.col("http").isNotNull() & (F.col("record_id") != F.col("first.record_id"))
    line = lambda field, value: F.concat(F.lit(f"{field}: "), value, F.lit("\r\n"))
    block = F.concat(F.coalesce("http", F.lit("")), F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    text = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(F.col("http").isNull(), "resource").when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")), line("WARC-Refers-To", F.col("first.record_id")), line("WARC-Refers-To-Target-URI", F.col("first.url")), line("WARC-Refers-To-Date", F.col("first.date")))).otherwise(""),
        line("Content-Type", F.when(F.col("http").isNull(), F.col("content_type")).otherwise("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    # The text sink writes each string's bytes and, after it, the two line ends that close a WARC record.
    records.join(first, "payload_digest", "left").select(text.alias("value")).write.text(warc, compression="gzip", lineSep="\r\n\r\n")


def resolve_revisits(records: DataFrame, capture: Column) -> DataFrame:
    """Add ``capture``, an id taken from each record, and ``refers_to_capture``, that of the record it refers to."""
    records = records.withColumn("capture", capture)
    held = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("capture").alias("refers_to_capture"))
    others = records.where("refers_to is null").withColumn("refers_to_capture", F.lit(None).cast(records.schema["capture"].dataType))
    return records.where("refers_to is not null").join(held, "refers_to", "left").unionByName(others)
