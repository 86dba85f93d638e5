"""Write web pages to WARC archives and read archives back.

Writing keeps each payload once: pages with the same payload refer to the record that holds it. Long
records are split into segments, and bodies are sent in chunks, as crawlers store them. Reading undoes
both: continuation records are grouped by the record they continue, put in order and checked against
the stated total length before the chunks are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gridlytics.llm.common import join_small, materialise

#: Ends the header of a record, and the record itself.
BLANK = b"\r\n\r\n"
#: Longer blocks are split into segments of this many bytes.
SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
#: Pages in one archive file at most; each file is read by one task.
FILE_RECORDS = 100_000
HEADER = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a payload in base 32, as archives state it: 20 bits at a time, from hexadecimal digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(fields: dict, block: bytes) -> bytes:
    """A record without its final blank line; fields without a value are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + BLANK + block


def _page_records(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with as many continuations as it needs."""
    fields = {"WARC-Type": "response", "WARC-Record-ID": page["record_id"], "WARC-Target-URI": page["uri"], "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{page['digest']}", "Content-Type": "application/http;msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["refers_to"]:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record(fields | {"WARC-Type": "revisit", "WARC-Refers-To": page["refers_to"], "WARC-Profile": profile}, http + b"\r\n")
        return
    body = page["payload"]
    chunks = [body[i : i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES)] + [b""]
    block = http + b"Transfer-Encoding: chunked" + BLANK + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks)
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    starts = range(0, len(block), segment_bytes)
    for number, start in enumerate(starts, 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"{page['record_id'][:-1]}:{number}>", "WARC-Date": date,
                      "WARC-Segment-Origin-ID": page["record_id"]}
        total = {"WARC-Segment-Total-Length": len(block)} if number == len(starts) else {}
        yield _record(fields | {"WARC-Segment-Number": number} | total, block[start : start + segment_bytes])


def write(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, revisit_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html, ...) as compressed archives into the new folder ``path``.

    Of pages with equal html of at least ``revisit_bytes`` bytes, the one with the largest id is
    stored and the others refer to it. A null html is empty, a null url is left out. Rows that repeat
    the stored page's id are stored as well. Other columns are ignored; no pages give no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    stored = materialise(rows.where(F.length("payload") >= revisit_bytes).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.max("page_id").alias("stored")).where("n > 1").drop("n"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), "digest", F.lit(">"))
    revisits = F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("page_id"))
    # A line break would end the field; it can't stand in an address anyway.
    planned = join_small(rows, stored, "digest", "left").select(
        name(F.col("page_id")).alias("record_id"), F.regexp_replace("url", r"[\r\n]+", "%0A").alias("uri"), "digest",
        F.when(revisits, name(F.col("stored"))).alias("refers_to"), F.when(~revisits, F.col("payload")).alias("payload"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                records = [r for page in batch.slice(start, 256).to_pylist() for r in _page_records(page, date, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # The blank line that ends every record is the line separator of the text writer.
    planned.mapInArrow(encode, "record binary").select(F.col("record").cast("string")).write.option(
        "maxRecordsPerFile", FILE_RECORDS).text(path, compression="gzip", lineSep=BLANK.decode())


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict, bytes]]:
    """Header fields and block of every record, from what stands between the blank lines of an archive.

    What doesn't begin like a record is skipped up to the next blank line. The block of a record that
    breaks off is shorter than its Content-Length.
    """
    data, fields, need = bytearray(), None, 1
    for piece in pieces:
        data += piece + BLANK
        while len(data) >= need:
            if fields is None:
                head, _, _ = data.partition(BLANK)
                del data[: len(head) + len(BLANK)]
                if head.startswith(b"WARC/"):
                    lines = [line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]]
                    fields = {key.strip().lower(): value.strip() for key, _, value in lines}
                    need = int(fields.get("content-length") or 0) + len(BLANK)
            else:
                yield fields, bytes(data[: need - len(BLANK)])
                del data[:need]
                fields, need = None, 1
    if fields is not None:
        yield fields, bytes(data[: -len(BLANK)])


def http_payload(block: bytes) -> bytes | None:
    """Body of an HTTP message, its chunks joined; None if it breaks off or is malformed."""
    head, blank, body = block.partition(BLANK)
    if not blank:
        return None
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            return None
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return None


@F.arrow_udf(BinaryType())
def _decode(blocks: pa.Array) -> pa.Array:
    return pa.array([None if b is None else http_payload(b) for b in blocks.to_pylist()], pa.binary())


def read(spark: SparkSession, path: str) -> DataFrame:
    """Records of the gzip-compressed archives under ``path``, with the payloads of responses.

    Returns (record_id, record_type, target_uri, refers_to, payload_digest, payload). Continuations are
    joined to the record they continue. The payload is null for revisits and for records that are
    incomplete: cut off, a segment missing, or not of the stated length. Segments that were delivered
    twice count once. An archive without records gives no rows.
    """
    def parse(segmented: bool):
        def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            pieces = (piece for batch in batches for piece in batch.column(0).to_pylist())
            for fields, block in split_records(pieces):
                number = fields.get("warc-segment-number")
                if bool(number) != segmented:
                    continue
                whole = len(block) == int(fields.get("content-length") or 0)
                row = {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
                       "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
                       "payload_digest": (fields.get("warc-payload-digest") or "").removeprefix("sha1:") or None}
                if segmented:
                    row |= {"origin": fields.get("warc-segment-origin-id", row["record_id"]), "number": int(number),
                            "total": int(fields.get("warc-segment-total-length") or 0), "block": block if whole else None}
                else:
                    row["payload"] = http_payload(block) if whole and row["record_type"] == "response" else None
                yield row
        return records

    def table(segmented: bool, columns: str) -> DataFrame:
        records = parse(segmented)

        def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for row in records(source):
                rows.append(row)
                size += len(row.get("block") or row.get("payload") or b"") + 500
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

        kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])
        # Compressed files aren't split, so a task sees whole archives, in their order.
        text = spark.read.text(path, lineSep=BLANK.decode(), pathGlobFilter="*.gz")
        return text.select(F.col("value").cast("binary")).mapInArrow(batches, columns)

    whole = table(False, f"{HEADER}, payload binary")
    segments = table(True, f"{HEADER}, origin string, number int, total bigint, block binary")
    first = lambda name: F.max(F.when(F.col("number") == 1, F.col(name))).alias(name)
    names = [c.split()[0] for c in HEADER.split(", ")]
    joined = segments.groupBy("origin").agg(
        *[first(name) for name in names], F.max("total").alias("total"),
        F.array_sort(F.collect_set(F.struct("number", F.col("block").cast("string").alias("block")))).alias("parts"))
    block = F.array_join("parts.block", "").cast("binary")
    complete = (F.length("block") == F.col("total")) & (F.col("parts")[F.size("parts") - 1]["number"] == F.size("parts"))
    joined = joined.withColumn("block", block).select(*names, _decode(F.when(complete, F.col("block"))).alias("payload"))
    return whole.unionByName(joined)
