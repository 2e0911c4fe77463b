"""Web archives: writing pages as WARC records and reading archives in byte ranges.

Each record is a gzip member of its own, so a reader can start anywhere: it
looks for the bytes that begin a member, decodes the start of each candidate,
and takes it for a record only if a WARC header comes out. A range owns the
records that start inside it and reads past its end to finish the last one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 16
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes bigint, payload binary, complete boolean, path string, position bigint"
)


class Window:
    """Reads a file at any position through one buffered megabyte."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.start, self.data = file, 0, b""

    def read(self, at: int, size: int) -> bytes:
        if not self.start <= at <= self.start + len(self.data) - size:
            self.start, self.data = at, self.file.read_at(max(size, 1 << 20), at)
        return self.data[at - self.start : at - self.start + size]


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file and the path there; Spark's names for S3 paths are known, too."""
    uri = re.sub("^s3[an]:", "s3:", uri)
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the record holding it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", record_id), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if uri is not None:
        fields.append(("WARC-Target-URI", quote(uri, safe="%/:=&?~#+!$,;'@()*[]")))
    if refers_to:
        fields += [("WARC-Refers-To", refers_to), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def record_name(value) -> str:
    return f"<urn:record:{'' if value is None else quote(str(value), safe='')}>"


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """Write every page as a record under ``folder`` and return the finished archives: ``path, length, records``.

    Of pages with the same payload of at least ``revisit_bytes``, the one with
    the smallest id holds it and the others refer to it. A null payload is
    empty; a null id or repeated id is written as it is, and a page without
    any smaller id in its group holds its own payload. A task that is run
    again writes a new file, and only files of finished tasks are returned, so
    store the result before reading the archives.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    ready = pages.select(F.col(id_column).alias("id"), F.col(uri_column).cast("string").alias("uri"), payload.alias("payload"))
    ready = ready.withColumn("digest", F.when(F.octet_length("payload") >= revisit_bytes, F.sha1("payload")))
    first = ready.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("first"))
    joined = ready.join(first, "digest", "left").select("id", "uri", "payload", F.when(F.col("first") < F.col("id"), F.col("first")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, records, path = None, 0, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for key, uri, data, holder in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    system, at = open_folder(path)
                    system.create_dir(at.rpartition("/")[0])
                    out = system.open_output_stream(at, compression=None)
                digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
                out.write(record(record_name(key), uri, data, digest, None if holder is None else record_name(holder)))
                records += 1
        if out is not None:
            length = out.tell()
            out.close()
            yield pa.record_batch([pa.array([path]), pa.array([length]), pa.array([records])], ["path", "length", "records"])

    return joined.mapInArrow(run, "path string, length bigint, records bigint")


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """``path, length`` of the files that match; their content isn't read."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def read_archives(files: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """All records of ``files`` (``path, length``), each range of ``range_bytes`` read by a task of its own.

    ``payload`` is null for revisits, whose size and digest come from their
    headers. A record that is cut off or fails its checksum or digest has
    ``complete`` false. Bytes between records are passed over.
    """
    ranges = files.where("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start")
    )
    tasks = ranges.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                system, at = open_folder(part["path"])
                with system.open_input_file(at) as raw:
                    file, held, size = Window(raw), [], 0
                    for found in records_between(file, part["start"], part["start"] + range_bytes):
                        held.append(found | {"path": part["path"]})
                        size += len(found["payload"] or b"") + 500
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in RECORDS.split(", "))])
    return ranges.repartition(max(1, min(tasks, 20_000)), "path", "start").mapInArrow(run, RECORDS)


def records_between(file: Window, start: int, end: int) -> Iterator[dict]:
    """The records whose first byte lies from ``start`` up to ``end``."""
    at = start
    while (at := next_magic(file, at, end)) is not None:
        found, after = member_at(file, at)
        if found is None:
            at += 1
            continue
        yield found | {"position": at}
        at = after


def next_magic(file: Window, start: int, end: int) -> int | None:
    while start < end:
        data = file.read(start, min(BLOCK, end - start) + len(MAGIC) - 1)
        if (k := data.find(MAGIC)) >= 0:
            return start + k
        if len(data) < len(MAGIC):
            return None
        start += len(data) - len(MAGIC) + 1
    return None


def member_at(file: Window, at: int) -> tuple[dict | None, int]:
    """The record in the gzip member at a position and where the member ends; none if it isn't one."""
    unpack, parts, read, sound = zlib.decompressobj(31), [], 0, True
    while not unpack.eof:
        data = file.read(at + read, BLOCK if parts else 2048)
        read += len(data)
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            sound = False
        if len(parts) <= 1 and not (parts and parts[0].startswith(b"WARC/1.")):
            return None, at
        if not sound or not data:
            break
    sound = sound and unpack.eof
    after = at + read - len(unpack.unused_data) if sound else at + 1
    head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    if "warc-record-id" not in fields or not fields.get("content-length", "").isdigit():
        return None, at
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    revisit = fields.get("warc-type") == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size = len(payload)
    if revisit:
        sizes = [x.partition(b":")[2] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        size = int(sizes[0]) if sizes else None
    else:
        actual = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        sound = sound and len(block) == int(fields["content-length"]) and digest in (None, actual)
        digest = digest or actual
    return {
        "record_id": fields["warc-record-id"], "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else payload, "complete": sound,
    }, after


def named(record_id: str | None) -> str | None:
    """The id that ``record_name`` was given."""
    return None if record_id is None else unquote(record_id.removeprefix("<urn:record:").removesuffix(">"))
