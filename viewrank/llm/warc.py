"""WARC archives of web pages, written and read as a table of chunks.

A payload never travels whole through a task. It is a run of rows, each with
the record's id, the chunk's number and up to a megabyte of bytes. The writer
compresses chunk by chunk; the reader cuts a stream into the same rows and
carries each record's digest from one chunk to the next.

Archives are gzip files with one member per record, so other tools can read
them and cut them at any record.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
# An archive takes records until it has so many compressed bytes.
ARCHIVE_BYTES = 1 << 30
# Shorter payloads are stored again instead of referring to an equal one.
MIN_REVISIT_BYTES = 100

CHUNKS = "page_id long, url string, refers_to long, payload_bytes long, payload_digest string, chunk int, data binary"
RECORDS = (
    "record_id string, record_type string, url string, refers_to string, chunk int, data binary, "
    "payload_bytes long, payload_digest string"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URN = "urn:page:"


def page_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The pages as rows of CHUNKS, with a reference wherever an equal payload is stored already.

    ``pages`` has page_id, url and html. Of pages with equal payloads of at
    least MIN_REVISIT_BYTES, the one with the smallest page_id holds the
    payload; the others refer to it and have a single chunk without data. A
    null html is an empty payload. Rows that are equal in page_id and payload
    all hold it, and a null page_id counts as larger than any other. An empty
    table gives no rows, and other columns are not read.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digested = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)}
    )
    shared = digested.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    )
    # A payload that many pages share makes one side of this join uneven; Spark splits such parts.
    joined = digested.join(shared.where("n > 1").drop("n"), "payload_digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    last = F.when(refers_to.isNull(), F.greatest(F.ceil(F.col("payload_bytes") / chunk_bytes) - 1, F.lit(0))).otherwise(0)
    numbered = joined.select(
        "page_id", "url", refers_to.alias("refers_to"), "payload_bytes", "payload_digest", "payload",
        F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("chunk"),
    )
    data = F.when(F.col("refers_to").isNull(), F.col("payload").substr(F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
    return numbered.select("page_id", "url", "refers_to", "payload_bytes", "payload_digest", "chunk", data.alias("data"))


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path[5:]  # as Spark lists local files
    return fs.FileSystem.from_uri(path)


class _Archive:
    """One archive file. It gets its final name when it is complete, so readers never see a part of it."""

    def __init__(self, folder: str, name: str):
        self.files, root = _located(folder)
        self.name = f"{root}/{name}"
        self.unfinished = f"{root}/_{name}-{uuid.uuid4().hex}"
        self.out = self.files.open_output_stream(self.unfinished, compression=None)

    def close(self) -> None:
        self.out.close()
        if self.files.get_file_info(self.name).type == fs.FileType.NotFound:
            self.files.move(self.unfinished, self.name)
        else:  # another attempt at this task has written the same records
            self.files.delete_file(self.unfinished)

    def abandon(self) -> None:
        self.out.close()
        self.files.delete_file(self.unfinished)


def _id(page_id: int | None) -> str:
    return f"<{URN}{'' if page_id is None else page_id}>"


def _head(row: dict, date: str) -> bytes:
    """The record's header and the HTTP header that stands before its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _id(row["page_id"]),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["payload_bytes"]),
    }
    if row["url"] is not None:
        fields["WARC-Target-URI"] = row["url"].replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _id(row["refers_to"])}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def write_archives(chunks: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> int:
    """Write rows of CHUNKS as records into archives in the folder ``path``; returns the number of records.

    A record's chunks must follow each other in one partition, as
    ``page_chunks`` leaves them. Every partition writes archives of its own,
    named by its number, so a repeated task writes the same files. ``path``
    must be a folder that all executors share and that pyarrow can open.
    """
    files, root = _located(path)
    files.create_dir(root)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, n, archive, member = TaskContext.get().partitionId(), 0, 0, None, None
        try:
            for batch in batches:
                datas = batch.column("data")
                for i, row in enumerate(batch.drop_columns("data").to_pylist()):
                    if row["chunk"] == 0:
                        if member:
                            archive.out.write(member.compress(b"\r\n\r\n") + member.flush())
                        if archive and archive.out.tell() >= archive_bytes:
                            archive.close()
                            archive, number = None, number + 1
                        archive = archive or _Archive(path, f"pages-{part:05d}-{number:03d}.warc.gz")
                        member, n = zlib.compressobj(wbits=31), n + 1
                        archive.out.write(member.compress(_head(row, date)))
                    if datas[i].is_valid:
                        archive.out.write(member.compress(datas[i].as_buffer()))
            if archive:
                archive.out.write(member.compress(b"\r\n\r\n") + member.flush())
                archive.close()
        except BaseException:
            if archive:
                archive.abandon()
            raise
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})

    return chunks.mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    """Header lines up to the next empty one; names in lower case."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def archive_rows(stream: gzip.GzipFile, payloads: bool, chunk_bytes: int) -> Iterator[tuple]:
    """The records of an open archive as rows of RECORDS; see ``read_archives``."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = _fields(stream)
        left = int(head["content-length"])
        size, digest = None, head.get("warc-payload-digest", "").removeprefix("sha256:")
        if head.get("content-type", "").startswith("application/http"):
            before = stream.tell()
            stream.readline()  # the status line
            size = _fields(stream).get("content-length")
            left -= stream.tell() - before
        about = (head.get("warc-record-id", "").strip("<>"), head.get("warc-type"), head.get("warc-target-uri"))
        about += (head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,)
        if head.get("warc-type") == "revisit":
            stream.read(left)
            yield *about, 0, None, None if size is None else int(size), digest or None
            continue
        seen, total, chunk = hashlib.sha256(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if len(data) < min(left, chunk_bytes):
                raise EOFError(f"{about[0]} is cut off")
            seen.update(data)
            left, total = left - len(data), total + len(data)
            if not left:
                yield *about, chunk, data if payloads else None, total, seen.hexdigest()
                break
            if payloads:
                yield *about, chunk, data, None, None
            chunk += 1


def read_archives(spark: SparkSession, path: str, payloads: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of all ``*.warc.gz`` files in a folder, as rows of RECORDS.

    A record's payload is the ``data`` of its chunks in order. Its last row
    also has the payload's size and SHA-256, taken from the bytes read; a
    revisit has one row, with the values its header gives for the payload it
    refers to. Without ``payloads``, every record has just its last row, and no
    data. An archive that breaks off raises an error.
    """
    schema = RECORDS
    types = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
        ("chunk", pa.int32()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), types)], schema=types)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                files, place = _located(name)
                held, size = [], 0
                with files.open_input_stream(place, compression=None, buffer_size=CHUNK_BYTES) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in archive_rows(stream, payloads, chunk_bytes):
                        held.append(row)
                        size += len(row[5] or b"") + 200
                        if size >= 4 * CHUNK_BYTES:
                            yield table(held)
                            held, size = [], 0
                if held:
                    yield table(held)

    # Spark lists the files and deals them out by size, without reading them itself.
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path).select("path")
    return listed.mapInArrow(read, schema)
