"""Web pages as WARC archives: writing, and reassembling what was split.

Archives are gzip-compressed WARC 1.1 files of a bounded number of records. A page becomes a
``response`` record whose HTTP body has chunked transfer framing. Long records are cut into
segments: the first keeps the page's record id, ``continuation`` records name it as their
origin and carry a segment number, and the last one the total length. A page whose payload
(of at least ``REVISIT_BYTES``) another page has too is written as a ``revisit`` that refers
to the response.

Reading groups continuation records by origin, orders them by segment number, checks the
total length, and decodes the chunks. Records in one piece are decoded where they are read.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import hot_keys_from_counts, shuffle_partitions, skew_join
from .rows import filled, frozen

REVISIT_BYTES = 1000
SEGMENT_CHARS, CHUNK_CHARS = 1 << 16, 1 << 12
RECORDS_PER_FILE = 500
#: Records go to the file writer once they hold so much.
BATCH_BYTES = 1 << 20
VERSION, END = "WARC/1.1", "\r\n\r\n"
URN = "<urn:page:%s>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def chunked(payload: str, size: int = CHUNK_CHARS) -> str:
    """Chunked transfer framing, cut between characters; chunk sizes count bytes."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in parts) + "0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a chunked body; raises ``ValueError`` where the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        if line < 0:
            raise ValueError("a chunk has no size")
        size, start = int(body[at:line].split(b";")[0], 16), line + 2
        if size == 0:
            return b"".join(parts)
        if body[start + size : start + size + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than its size")
        parts.append(body[start : start + size])
        at = start + size + 2


def _record(kind: str, block: str, **headers: object) -> str:
    """One record without its closing empty lines, which the file writer puts between records."""
    named = {"WARC-Type": kind, **{k.replace("_", "-"): v for k, v in headers.items() if v is not None}}
    lines = "".join(f"{name}: {value}\r\n" for name, value in named.items())
    return f"{VERSION}\r\n{lines}Content-Length: {len(block.encode())}\r\n\r\n{block}"


def page_records(page_id: int, url: str, html: str, digest: str, refers_to: int | None, date: str) -> list[str]:
    """The records of one page: a revisit, or a response with its continuations."""
    common = {"WARC_Date": date, "WARC_Target_URI": re.sub(r"\s", "%20", url) or None, "WARC_Payload_Digest": f"sha1:{digest}"}
    if refers_to is not None:
        return [_record("revisit", "HTTP/1.1 200 OK\r\n\r\n", WARC_Record_ID=URN % page_id, WARC_Refers_To=URN % refers_to, WARC_Profile=SAME_PAYLOAD, **common)]
    block = HTTP_HEAD + chunked(html)
    parts = [block[i : i + SEGMENT_CHARS] for i in range(0, len(block), SEGMENT_CHARS)]
    if len(parts) == 1:
        return [_record("response", block, WARC_Record_ID=URN % page_id, **common)]
    records = [_record("response", parts[0], WARC_Record_ID=URN % page_id, WARC_Segment_Number=1, **common)]
    for number, part in enumerate(parts[1:], 2):
        total = len(block.encode()) if number == len(parts) else None
        own = {"WARC_Record_ID": URN % f"{page_id}:{number}", "WARC_Segment_Origin_ID": URN % page_id}
        records.append(_record("continuation", part, WARC_Date=date, WARC_Segment_Number=number, WARC_Segment_Total_Length=total, **own))
    return records


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write every page to archives in the new folder ``path``; of equal payloads the largest id is the response.

    Rows without an id are left out, as a record needs one. A row that is repeated gives as many
    equal records; different pages need different ids.
    """
    html = filled(html_col)
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), filled(url_col).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("digest")
    )
    long = frozen(rows.where(F.octet_length("html") >= REVISIT_BYTES).select("id", "digest"))
    same = long.groupBy("digest").agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
    hot = hot_keys_from_counts(same.select("digest", "n"), ["digest"], "n", shuffle_partitions(pages))
    revisits = skew_join(long, same.select("digest", "last"), "digest", hot=hot).where("id <> last").select("id", "digest", F.col("last").alias("refers_to")).distinct()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for row in range(len(batch)):
                found += page_records(*[column[row].as_py() for column in batch.columns], date)
                size += len(batch.column(2)[row].as_buffer())
                if size >= BATCH_BYTES or row == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["value"])
                    found, size = [], 0

    written = rows.join(revisits, ["id", "digest"], "left").select("id", "url", "html", "digest", "refers_to").mapInArrow(records, "value string")
    archives = written.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE)
    archives.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive."""
    at = 0
    while at < len(content):
        end = content.find(END.encode(), at)
        if end < 0 or not content.startswith(b"WARC/", at):
            raise ValueError(f"no record starts at byte {at}")
        lines = content[at:end].decode().split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + len(END)
        at = start + int(headers["content-length"])
        if at > len(content):
            raise ValueError("the archive ends inside a record")
        yield headers, content[start:at]
        at += len(END)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "origin", "kind", "segment", "total", "digest", "refers_to", "block"]
    types = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for head, block in parse_archive(gzip.decompress(content.as_py())):
                own, total = head["warc-record-id"], head.get("warc-segment-total-length")
                segment = head.get("warc-segment-number")
                rows.append((
                    own, head.get("warc-segment-origin-id", own), head["warc-type"], segment and int(segment), total and int(total),
                    head.get("warc-payload-digest", "").removeprefix("sha1:"), head.get("warc-refers-to"), block,
                ))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def payload_of(block: bytes) -> bytes:
    """The decoded HTTP body of a response block."""
    head, _, body = block.partition(END.encode())
    return dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [payload_of(block.as_py()) for block in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(payloads, pa.binary())], names=["record_id", "payload"])


def _reassemble(key: tuple, segments: pa.Table) -> pa.Table:
    segments = segments.sort_by("segment")
    numbers, blocks = segments.column("segment").to_pylist(), segments.column("block").to_pylist()
    copies = max(1, numbers.count(1))  # a repeated page has all its segments so many times
    block, total = b"".join(blocks[::copies]), segments.column("total")[-1].as_py()
    complete = numbers == [1 + i // copies for i in range(len(numbers))] and len(numbers) % copies == 0
    if not complete or len(block) != total or any(b"".join(blocks[i::copies]) != block for i in range(1, copies)):
        raise ValueError(f"record {key[0].as_py()} has {len(block)} bytes in {len(numbers)} segments; its total length is {total}")
    return pa.table({"record_id": [key[0].as_py()] * copies, "payload": pa.array([payload_of(block)] * copies, pa.binary())})


def read_responses(records: DataFrame) -> DataFrame:
    """``record_id`` and decoded ``payload`` of every response, put together from its segments.

    Fails on a response whose segments are missing or do not add up to the stated length.
    """
    whole = records.where("kind = 'response' and segment is null").select("record_id", "block")
    pieces = records.where("segment is not null").select("origin", "segment", "total", "block")
    schema = "record_id string, payload binary"
    return whole.mapInArrow(_decode, schema).unionByName(pieces.groupBy("origin").applyInArrow(_reassemble, schema))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, one row each, continuations apart."""
    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "record_id string, origin string, kind string, segment int, total long, digest string, refers_to string, block binary"
    return files.mapInArrow(_records, schema)
