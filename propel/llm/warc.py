"""Web archives of page tables, compressed record by record with a dictionary per archive.

Every archive starts with a skippable Zstandard frame that holds a dictionary
trained on the archive's first records; every record after it is a frame of
its own.  An archive is closed once it reaches a fixed size, so each one can
be read back as a single value.  Archives are written by Spark's text writer,
one per file, so they are committed like any other output and need nothing but
a path that Spark can write.  The writer puts a separator after each value;
here that is an empty skippable frame, which decoders pass over.

Pages with equal payloads are stored once: the page with the smallest id is
the response, the others are revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import tables

MIN_SHARED_BYTES = 100
DICTIONARY_BYTES = 32 << 10
# Records of an archive that its dictionary is trained on, at most.
SAMPLE_BYTES = 2 << 20
# An archive takes no further record once its frames have this size.
ARCHIVE_BYTES = 32 << 20
LEVEL = 3
DICTIONARY_MAGIC = 0x184D2A5D
# An empty skippable frame: magic number 0x184D2A50 and length 0.
SEPARATOR = "P*M\x18\0\0\0\0"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "payload binary")


def build_record(page: dict, captured: str) -> bytes:
    """One WARC record; ``page`` has ``page_id, url, payload, payload_bytes, digest, refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    revisit = page["refers_to"] is not None
    block = http.encode() + (b"" if revisit else page["payload"] or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {captured}"]
    head.append(f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>")
    if page["url"] is not None:
        head.append("WARC-Target-URI: " + page["url"].replace("\r", "%0D").replace("\n", "%0A"))
    head.append(f"WARC-Payload-Digest: sha256:{page['digest']}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compress(records: Iterator[bytes], archive_bytes: int = ARCHIVE_BYTES) -> Iterator[bytes]:
    """Whole archives, each with its dictionary's frame first; too few records for a dictionary go without."""
    while first := _first_records(records):
        try:
            dictionary = zstandard.train_dictionary(
                DICTIONARY_BYTES, [r[:SAMPLE_BYTES // 16] for r in first], k=256, d=8)
            packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
            content = dictionary.as_bytes()
            archive = bytearray(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
        except zstandard.ZstdError:
            packer = zstandard.ZstdCompressor(level=LEVEL)
            archive = bytearray()
        for record in first:
            archive += packer.compress(record)
        first.clear()
        while len(archive) < archive_bytes and (record := next(records, None)) is not None:
            archive += packer.compress(record)
        yield bytes(archive)


def _first_records(records: Iterator[bytes]) -> list[bytes]:
    """The next records, up to the size that a dictionary is trained on."""
    first, size = [], 0
    while size < SAMPLE_BYTES and (record := next(records, None)) is not None:
        first.append(record)
        size += len(record)
    return first


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8").partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse(archive: bytes) -> Iterator[dict]:
    """The records of one archive; digests of responses are taken from their payloads."""
    dictionary = None
    if len(archive) >= 8:
        magic, size = struct.unpack_from("<II", archive)
        if magic == DICTIONARY_MAGIC:
            dictionary = zstandard.ZstdCompressionDict(archive[8:8 + size])
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    stream = io.BufferedReader(unpacker.stream_reader(io.BytesIO(archive), read_across_frames=True), 1 << 16)
    while stream.peek(1):
        head = _headers(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        stream.read(4)
        http = _headers(block)
        payload = block.read() if head["warc-type"] == "response" else None
        yield {
            "page_id": _page(head["warc-record-id"]), "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"], "refers_to": _page(head.get("warc-refers-to")),
            "payload_bytes": int(http["content-length"]) if payload is None else len(payload),
            "payload_digest": head["warc-payload-digest"].removeprefix("sha256:") if payload is None
            else hashlib.sha256(payload).hexdigest(),
            "payload": payload}


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) into archives of a bounded size under ``path``.

    A null page is an empty payload.  Payloads under 100 bytes are always
    stored.  Rows repeated with the smallest id are all responses, and pages
    without an id refer to one that has an id, if any.
    """
    html = F.coalesce("html", F.lit(""))
    read = pages.select("page_id", "url", html.cast("binary").alias("payload"), F.octet_length(html).cast("long")
                        .alias("payload_bytes"), F.sha2(html, 256).alias("digest"))
    shared = read.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page"))
    records = read.join(shared, "digest", "left").select(
        "page_id", "url", "payload_bytes", "digest", refers.alias("refers_to"),
        F.when(refers.isNull(), F.col("payload")).alias("payload"))

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = (build_record(dict(zip(batch.schema.names, row)), captured)
                 for batch in batches for row in zip(*[(v.as_py() for v in c) for c in batch.columns]))
        for archive in compress(built, archive_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], ["value"])

    packed = records.mapInArrow(archives, "value binary").select(F.col("value").cast("string"))
    packed.write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``; without ``payloads`` only what describes them."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse(content.as_py()):
                    if not payloads:
                        record["payload"] = None
                    rows.append(record)
                    size += 200 + len(record["payload"] or b"")
                    if size >= SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all ``pages`` and describe every record as read back from the archives."""
    path = scratch_path(spark, "archives")
    write_archives(tables.read(spark, source_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
