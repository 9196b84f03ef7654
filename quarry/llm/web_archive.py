"""Web archives (WARC) of crawled pages, written and read as streams of chunks.

Each page is one gzip member holding a `response` record, or a `revisit`
record when a page with a smaller id has the same payload. Reading gives a
table of payload chunks: a payload of any size becomes rows of bounded size,
each with the digest of the payload up to its end, so no step holds a whole
record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shared_files import open_store, own_file

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
#: Every record gets this date, so that the same pages always make the same archive.
RECORD_DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("chunk", pa.int32()), ("last", pa.bool_()), ("digest", pa.string()),
    ("data", pa.binary()),
])


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _record(page_id: int, url: str | None, payload: memoryview, refers_to: int | None) -> Iterator[bytes | memoryview]:
    """A record's parts; a revisit has the headers of its response but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or ""),
        "WARC-Payload-Digest": f"sha1:{_base32(hashlib.sha1(payload).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else len(payload)),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to)}
    yield ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode()
    yield http
    for at in range(0, 0 if revisit else len(payload), CHUNK_BYTES):
        yield payload[at:at + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0) -> DataFrame:
    """Writes pages(page_id, url, html) as gzipped WARC files into an existing folder; returns their paths.

    Of pages with equal payloads of at least `min_payload` bytes, the one with
    the smallest page_id is a response and the others revisit it; smaller
    payloads are all responses. The payload is the html in UTF-8; null is an
    empty payload. page_id must be unique.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    path = own_file(folder, ".warc.gz")
                    store, inner = open_store(path)
                    out = store.open_output_stream(inner, compression=None)
                member = zlib.compressobj(1, zlib.DEFLATED, 31)
                for part in _record(page_id, url, memoryview((html or "").encode()), refers_to):
                    out.write(member.compress(part))
                out.write(member.flush())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(html, 256).alias("payload"), F.octet_length(html).alias("size"))
    digests = digests.where(F.col("size") >= min_payload)
    first = digests.groupBy("payload").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    revisits = (
        digests.join(first.where("n > 1"), "payload")
        .where("page_id > refers_to")
        .select(F.col("page_id").alias("revisit_id"), "refers_to")
    )
    rows = pages.join(revisits, pages["page_id"] == revisits["revisit_id"], "left")
    return rows.select(pages["page_id"], pages["url"], pages["html"], "refers_to").mapInArrow(write, "path string").checkpoint()


class _Inflated:
    """Buffered reader of the bytes of concatenated gzip members."""

    def __init__(self, source):
        self.source, self.member, self.compressed, self.ready = source, zlib.decompressobj(31), b"", bytearray()

    def _more(self) -> bool:
        """Adds at most a chunk to what is ready."""
        if self.member.eof:
            self.compressed, self.member = self.member.unused_data, zlib.decompressobj(31)
        self.compressed = self.compressed or self.source.read(CHUNK_BYTES)
        if not self.compressed:
            return False
        self.ready += self.member.decompress(self.compressed, CHUNK_BYTES)
        self.compressed = self.member.unconsumed_tail
        return True

    def head(self) -> dict[str, str] | None:
        """The fields up to the next blank line; None at the end of the archive."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                return None
        lines = self.ready[:end].decode().split("\r\n")
        del self.ready[:end + 4]
        return dict(line.split(": ", 1) for line in lines[1:])

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self._more():
                raise EOFError("the archive ends within a record")
        data = bytes(self.ready[:n])
        del self.ready[:n]
        return data


def _chunks(source) -> Iterator[tuple]:
    """Rows of CHUNKS for each record of an archive."""
    stream = _Inflated(source)
    while (fields := stream.head()) is not None:
        page_id = int(fields["WARC-Record-ID"][len("<urn:page:"):-1])
        refers_to = fields.get("WARC-Refers-To")
        refers_to = int(refers_to[len("<urn:page:"):-1]) if refers_to else None
        size = int(stream.head()["Content-Length"])
        shared = page_id, fields["WARC-Target-URI"], fields["WARC-Type"], refers_to, size
        stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if refers_to is not None:
            yield *shared, 0, True, stated, b""
        else:
            digest = hashlib.sha1()
            for chunk, at in enumerate(range(0, max(size, 1), CHUNK_BYTES)):
                data = stream.take(min(CHUNK_BYTES, size - at))
                digest.update(data)
                yield *shared, chunk, at + len(data) == size, _base32(digest.digest()), data
            if _base32(digest.digest()) != stated:
                raise ValueError(f"the payload of page {page_id} differs from its digest")
        stream.take(4)


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Payload chunks of the listed archives, one row at least for each record.

    Columns: page_id, url, record_type, refers_to, payload_bytes (of the whole
    payload), chunk (from 0), last, digest (SHA-1 in base 32 of the payload up
    to the end of this chunk) and data. A revisit has one row without data,
    with the size and digest of the payload that it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, inner = open_store(path)
                with store.open_input_stream(inner, compression=None) as source:
                    rows, held = [], 0
                    for row in _chunks(source):
                        rows.append(row)
                        held += len(row[-1]) + 200
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), CHUNKS.types)], schema=CHUNKS)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), CHUNKS.types)], schema=CHUNKS)

    return archives.repartition(max(1, archives.count())).mapInArrow(
        read,
        "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, chunk int, "
        "last boolean, digest string, data binary",
    )
