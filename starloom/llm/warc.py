"""WARC archives: a writer and a reader that splits files.

Every record is a gzip member of its own, as archives are written everywhere. The
reader cuts files into byte ranges and gives each to a task. A task looks for the
first bytes of a gzip member in its range and decodes the beginning of each candidate:
only if that is the header of a WARC record does a record begin there, and not by
chance inside compressed data. A task owns the records that begin in its range, and
reads the last one to its end beyond it. So each record is read once, however the
ranges lie, and one large file keeps many tasks busy.

The writer stores equal payloads once. Of the records with equal payloads the one with
the largest id is a response; the others are revisits that refer to it.

Files are opened through Arrow's file systems (local and shared folders, HDFS, S3, GCS).
A file appears under its name when it is complete, and a repeated task writes the same
name again, so lost executors leave neither gaps nor double records.

Defined results: a NULL payload is an empty one, a NULL address gives a record without
one, and repeated rows give a record each. An empty table gives no files and reads as no
records. A damaged record fails the reader, which names the file and the place.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_work_dir

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16_000_000
READ_BYTES = 1 << 20
#: Tasks that read archives, at most; each then has several ranges.
READERS = 50_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "record_id string, record_type string, refers_to string, target string,"
    " payload_bytes long, payload_digest string, payload binary"
)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def member(record_id: str, target: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A record as a gzip member."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if target is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", target))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parsed(record: bytes) -> tuple:
    """The columns of a decoded record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[: int(fields["content-length"])]
    if len(block) < int(fields["content-length"]):
        raise ValueError("the record's block is shorter than it says")
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    kind, stated = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
    size = len(payload)
    if kind == "revisit":
        said = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        size = int(said[1]) if said else None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if stated and stated != digest:
            raise ValueError("the payload doesn't match its digest")
        stated = digest
    clean = lambda x: x.strip("<>") if x else None
    return clean(fields["warc-record-id"]), kind, clean(fields.get("warc-refers-to")), fields.get("warc-target-uri"), size, stated or None, payload


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decoded records that begin in a byte range of an archive."""
    at, held = start, b""
    while at < end:
        if len(held) < len(MAGIC):
            file.seek(at)
            held = file.read(READ_BYTES)
        found = held.find(MAGIC)
        if found < 0:
            if len(held) < len(MAGIC):
                return
            at += len(held) - len(MAGIC) + 1
            held = b""
            continue
        at, held = at + found, held[found:]
        if at >= end:
            return
        unpacker, out, used = zlib.decompressobj(31), [], 0
        file.seek(at + len(held))
        try:
            chunk = held
            while not unpacker.eof and chunk:
                out.append(unpacker.decompress(chunk))
                used += len(chunk)
                if len(out) == 1 and len(out[0]) >= 7 and not out[0].startswith(b"WARC/1."):
                    break
                chunk = b"" if unpacker.eof else file.read(READ_BYTES)
        except zlib.error:
            if out and out[0].startswith(b"WARC/1."):
                raise ValueError(f"damaged record at byte {at}") from None
        if not out or not b"".join(out[:2]).startswith(b"WARC/1."):
            at, held = at + 1, held[1:]  # the magic bytes stood there by chance
            continue
        if not unpacker.eof:
            raise ValueError(f"cut-off record at byte {at}")
        yield b"".join(out)
        held = unpacker.unused_data
        at += used - len(held)


def write_archives(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write rows of `id` (long), `target` and `payload` (string) as archives below a
    folder. Returns the files that were written, with their sizes and records."""
    keyed = records.select(
        F.col("id").cast("long").alias("id"), "target", F.coalesce("payload", F.lit("")).alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    last = keyed.groupBy("digest").agg(F.max("id").alias("first_copy"))
    rows = keyed.join(last, "digest").select("id", "target", F.when(F.col("id") == F.col("first_copy"), F.lit(None)).otherwise(F.col("first_copy")).alias("refers_to"), "payload")

    system, top = opened(folder)
    system.create_dir(top, recursive=True)  # so that an empty table leaves a folder to read

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = opened(folder)
        name = f"{top}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        part, n, size = f"{name}.{uuid.uuid4().hex}.tmp", 0, 0
        out = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    out = system.open_output_stream(part, compression=None)
                refers = f"urn:page:{row['refers_to']}" if row["refers_to"] is not None else None
                data = member(f"urn:page:{row['id']}", row["target"], row["payload"].encode(), refers, date)
                out.write(data)
                n, size = n + 1, size + len(data)
        if out is not None:
            out.close()
            system.move(part, name)
            yield pa.RecordBatch.from_pylist([{"path": name, "bytes": size, "records": n}])

    return rows.mapInArrow(write, "path string, bytes long, records long")


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives below a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    ranges = files.where("length > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
        names = [x.split()[0] for x in RECORDS.split(",")]
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for row in batch.to_pylist():
                system, path = opened(row["path"])
                with system.open_input_file(path) as file:
                    rows, held = [], 0
                    try:
                        for record in records_in(file, row["start"], row["start"] + range_bytes):
                            rows.append(parsed(record))
                            held += len(record)
                            if held > 8 * READ_BYTES:
                                yield batch_of(rows)
                                rows, held = [], 0
                    except ValueError as wrong:
                        raise ValueError(f"{row['path']}: {wrong}") from None
                    if rows:
                        yield batch_of(rows)

    # A stated number of tasks, as Spark would join these small rows into one.
    return ranges.repartition(max(1, min(ranges.count(), READERS))).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, read them back, and describe every record."""
    archives = new_work_dir(spark, "archives")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    write_archives(pages.select(F.col("page_id").alias("id"), F.col("url").alias("target"), F.col("html").alias("payload")), archives).write.format("noop").mode("overwrite").save()
    number = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).cast("long")
    return read_archives(spark, archives).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
