"""Legacy archives of both versions, converted and read back, against plain Python."""

import base64
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from rillet.llm import warc

HEAD = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}


def archive(version, pages):
    """The bytes of an archive with made-up pages: (id, payload or None for a record without an HTTP header)."""
    about = f"{version} 0 test\n{HEAD[version]}\n".encode()
    more = "200 - - 0 x.arc " if version == 2 else ""
    out = b"filedesc://x.arc 0.0.0.0 20240309000000 text/plain " + f"{more}{len(about)}\n".encode() + about
    for page, payload in pages:
        http = b"" if payload is None else f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        block = http + (b"dns data" if payload is None else payload)
        out += f"\nhttp://example.org/{page} 192.0.2.1 2024030900{page:04d} text/html {more}{len(block)}\n".encode() + block
    return out


PAGES = [(1, b"same"), (2, b""), (3, "ü\r\n\r\nWARC/1.0\r\n".encode()), (4, b"same"), (5, None), (6, b""), (7, b"x" * 300_000), (8, b"same"), (9, b"line\n")]


def test_converted_archives_keep_every_payload_once(spark, scratch):
    os.mkdir(f"{scratch}/arc")
    with open(f"{scratch}/arc/a.arc", "wb") as file:
        file.write(archive(1, PAGES[:4]))
    with gzip.open(f"{scratch}/arc/b.arc.gz", "wb") as file:
        file.write(archive(2, PAGES[4:]))
    assert warc.read_arc(spark, f"{scratch}/arc").count() == len(PAGES)
    warc.convert(spark, f"{scratch}/arc", f"{scratch}/warc")
    page = F.regexp_extract("url", r"(\d+)$", 1).cast("int")
    got = {r.capture: r for r in warc.resolve_revisits(warc.read_warc(spark, f"{scratch}/warc"), page).collect()}
    assert len(got) == len(PAGES)
    first = {}
    for number, payload in PAGES:
        row, body = got[number], b"dns data" if payload is None else payload
        assert (row.payload_digest, row.payload_bytes) == (base64.b32encode(hashlib.sha1(body).digest()).decode(), len(body))
        assert row.date == f"2024-03-09T00:{number // 100:02d}:{number % 100:02d}Z"
        if payload is None:
            assert (row.record_type, row.refers_to_capture) == ("resource", None)
        elif body in first:
            assert (row.record_type, row.refers_to_capture, row.payload) == ("revisit", first[body], None)
        else:
            first[body] = number
            assert (row.record_type, row.refers_to_capture, bytes(row.payload)) == ("response", None, body)


@pytest.mark.parametrize("broken", [archive(1, PAGES[:1])[:-2], archive(1, PAGES[:1]).replace(b"1 0 test", b"7 0 test"), archive(2, PAGES[:1]).replace(b"2 0 test", b"1 0 test")])
def test_broken_archives_are_refused(spark, scratch, broken):
    with open(f"{scratch}/a.arc", "wb") as file:
        file.write(broken)
    with pytest.raises(Exception, match="cut off|unknown ARC version|fields in a header line"):
        warc.read_arc(spark, scratch).collect()
