"""Archives: a round trip of invented pages, and reading damaged and foreign records."""

import base64
import gzip
import hashlib
import uuid
from collections import Counter

from gridlytics.llm import warc
from gridlytics.session import fresh_dir

LONG = "é漢" * 9_000 + "\r\n\r\nWARC/1.1\r\n" + "x\r\n" * 5_000


def archived(spark, rows, **options):
    path = fresh_dir(spark, "archives")
    warc.write(spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string"), path, **options)
    return warc.read(spark, path)


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_pages_return_from_archives(spark):
    texts = ["<p>one</p>", "", None, LONG, "<p>one</p>", "\r\n\r\n", "0\r\n\r\n", LONG, "end\r", LONG + "1"]
    rows = [(i, None if i == 3 else f"https://a.example/{i}\r\nWARC-Type: x", t, "clash") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "b", "<p>nobody</p>", None)]
    found = Counter((r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload and bytes(r.payload)) for r in
                    archived(spark, rows, segment_bytes=1_000).collect())
    largest = {t or "": max((i for i, _, x, _ in rows if (x or "") == (t or "") and i is not None), default=None) for _, _, t, _ in rows}
    name = lambda i, text: f"<urn:page:{'' if i is None else i}:{digest(text)}>"
    expected = Counter()
    for i, _, text, _ in rows:
        text = text or ""
        stored = largest[text] == i
        expected[name(i, text), "response" if stored else "revisit", None if stored else name(largest[text], text), digest(text),
                 text.encode() if stored else None] += 1
    assert found == expected


def test_short_payloads_are_stored_again(spark):
    rows = [(i, "u", "short", None) for i in range(3)] + [(i, "u", "longer text", None) for i in range(3, 5)]
    assert Counter(r.record_type for r in archived(spark, rows, revisit_bytes=6).collect()) == {"response": 4, "revisit": 1}


def test_no_pages(spark):
    assert archived(spark, []).count() == 0


def test_damaged_and_foreign_records(spark, tmp_path):
    """Made-up archive of one member per record: plain body, missing segment, segments out of order, junk, an end cut off."""
    def record(kind, name, block, **fields):
        lines = [f"WARC-Type: {kind}", f"warc-record-id: {name}", *[f"{k.replace('_', '-')}: {v}" for k, v in fields.items()]]
        return "\r\n".join(["WARC/1.0", *lines, f"content-length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\n\r\n"
    parts = [
        record("warcinfo", "info", b"software: any"), record("response", "plain", http + b"body\r\n"), b"junk\r\n\r\n",
        record("continuation", "c3", b"!", WARC_Segment_Number=3, WARC_Segment_Origin_ID="whole", WARC_Segment_Total_Length=len(http) + 3),
        record("continuation", "c2", b"k", WARC_Segment_Number=2, WARC_Segment_Origin_ID="whole"),
        record("continuation", "c2", b"k", WARC_Segment_Number=2, WARC_Segment_Origin_ID="whole"),
        record("response", "whole", http + b"o", WARC_Segment_Number=1), record("response", "gap", http, WARC_Segment_Number=1),
        record("continuation", "g3", b"z", WARC_Segment_Number=3, WARC_Segment_Origin_ID="gap", WARC_Segment_Total_Length=len(http) + 1),
        record("response", "chunks", b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n3;x=y\r\nabc\r\n0\r\n\r\n"),
        record("response", "bad", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nzz\r\nabc"), record("response", "cut", http + b"lost" * 9)[:-20],
    ]
    folder = tmp_path / uuid.uuid4().hex
    folder.mkdir()
    (folder / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    found = {r.record_id: r.payload and bytes(r.payload) for r in warc.read(spark, str(folder)).collect()}
    assert found == {"info": None, "plain": b"body\r\n", "whole": b"ok!", "gap": None, "chunks": b"abc", "bad": None, "cut": None}
