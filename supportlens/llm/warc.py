"""Web archives compressed with Zstandard: one frame per record, a shared dictionary in front.

An archive starts with a skippable frame that holds the dictionary of all its other
frames. Each record is a frame of its own, so a reader can start at any record.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm.words import small_batches

#: First four bytes of the frame with the dictionary, and of a frame without meaning.
DICTIONARY_MAGIC = 0x184D2A5D
PADDING_MAGIC = 0x184D2A50

#: Bytes of a dictionary, and records from which it is drawn.
DICTIONARY_BYTES = 32 << 10
DICTIONARY_RECORDS = 256

#: Bytes given to the decompressor at once.
READ_BYTES = 1 << 16

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_COLUMNS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, error string"
)
_RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri.replace("\r", "%0D").replace("\n", "%0A") if uri is not None else None),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Refers-To", f"<{refers_to}>" if refers_to else None),
        ("WARC-Profile", REVISIT_PROFILE if refers_to else None),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers if v is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write one record per page into archives under ``path``, which must not exist.

    Of pages with equal payloads of at least ``min_revisit_bytes``, that with the
    largest id is stored whole; the others become revisit records that refer to it. Rows
    that repeat both the id and the payload are one capture and all of its type. A null
    payload is empty; null ids are written without a number and refer to the group's
    largest id, if any has one.

    Spark's own text writer stores the frames, so archives can lie wherever Spark can
    write and a lost task leaves nothing behind. The line feed that it puts after each
    row is the content of a padding frame.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    largest = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    refers = F.when(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    typed = rows.join(largest, "digest", "left").select("id", "url", "payload", refers.alias("refers_to"))
    frames = typed.mapInArrow(lambda batches: compress_records(batches, date), "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.text(path)


def compress_records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """Frames of one archive, the dictionary first, from rows (id, url, payload, refers_to)."""
    padding = struct.pack("<II", PADDING_MAGIC, 1)
    compressor = None
    for batch in small_batches(batches, DICTIONARY_RECORDS):
        records = [
            record_bytes(
                f"urn:page:{'' if i is None else i}",
                url,
                payload,
                sha1_base32(payload),
                None if refers_to is None else f"urn:page:{refers_to}",
                date,
            )
            for i, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        ]
        frames = []
        if compressor is None:
            dictionary = archive_dictionary(records)
            compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
            if dictionary:
                content = dictionary.as_bytes()
                frames.append(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content + padding)
        frames += [compressor.compress(r) + padding for r in records]
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])


def archive_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary drawn from an archive's first records; None if they are too few or too short."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[:8192] for r in records])
    except zstandard.ZstdError:
        return None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives under ``path``, with the payload and any fault.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, for revisit
    records as their headers state it; their own ``payload`` is null. ``error`` says what
    is wrong with a record: its version line, a missing header, a length or a digest that
    doesn't hold; it is null for sound records. A broken frame ends its archive with a
    row that has only an error. An archive must fit in a task's memory.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse_archives, RECORD_COLUMNS)


def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        records, size = [], 0
        for raw in archive_frames(batch.column(0)[0].as_buffer()):
            records.append(parse_record(raw) if isinstance(raw, bytes) else {"error": str(raw)})
            size += len(raw) if isinstance(raw, bytes) else 0
            if size > 8 << 20:
                yield pa.RecordBatch.from_pylist(records, _RECORD)
                records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD)


def archive_frames(content: pa.Buffer) -> Iterator[bytes | Exception]:
    """The decompressed frames of an archive in order; an exception ends a broken one."""
    view, at = memoryview(content), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            yield ValueError("the archive ends within a frame's header")
            return
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == PADDING_MAGIC:
            if magic == DICTIONARY_MAGIC and at == 0:
                decompressor = zstandard.ZstdDecompressor(dict_data=load_dictionary(bytes(view[8 : 8 + size])))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof:
                if at >= len(view):
                    raise ValueError("the archive ends within a record")
                chunk = view[at : at + READ_BYTES]
                parts.append(frame.decompress(chunk))
                at += len(chunk) - len(frame.unused_data)
        except (zstandard.ZstdError, ValueError) as fault:
            yield fault
            return
        yield b"".join(parts)


def load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary of an archive, which may itself be compressed."""
    if content[:4] == zstandard.FRAME_HEADER:
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def parse_record(raw: bytes) -> dict:
    """Split a record into headers and payload and check what they state about each other."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    bare = {k: v.removeprefix("<").removesuffix(">") for k, v in headers.items()}
    length = headers.get("content-length", "")
    block = rest[: int(length)] if length.isdecimal() else b""
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = [v for k, _, v in (x.partition(":") for x in http.decode("latin-1").split("\r\n")) if k.strip().lower() == "content-length"]
    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size = int(stated[0]) if stated and stated[0].strip().isdecimal() else len(payload)
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in headers]
    faults = (
        (not version.startswith("WARC/1."), "not a WARC record"),
        (missing, f"missing header {', '.join(missing)}"),
        (not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n", "the content length doesn't hold"),
        (kind == "response" and size != len(payload), "the payload length doesn't hold"),
        (kind == "response" and digest is not None and digest != sha1_base32(payload), "the payload digest doesn't hold"),
    )
    return {
        "record_id": bare.get("warc-record-id"),
        "record_type": kind,
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": bare.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": None if kind == "revisit" else payload,
        "error": next((said for wrong, said in faults if wrong), None),
    }
