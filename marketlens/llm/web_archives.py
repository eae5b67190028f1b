"""WARC archives: writing pages as records, and reading archives in parallel splits.

Every record is a gzip member of its own, so an archive can be read from any member on.
A reading task gets a byte range, looks there for the gzip magic number, accepts a place
only if it decodes to the head of a WARC record, and owns the records that start in its
range, reading past its end to finish the last one.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.store import bound_batches, stored

REVISIT_BYTES = 1000
SPLIT_BYTES = 4 << 20
_CHUNK = 1 << 16
_MAGIC = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload binary, payload_digest string, payload_bytes long"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id, url, html``) and list the files.

    The payload is the html in UTF-8; null is empty. Of equal payloads of at least
    ``least_bytes`` the one with the largest page id is a response; the others are revisits
    that name it and carry no payload. Rows that repeat that largest id are responses too.
    Each task writes one file under a name of its own, so a repeated task leaves at most a
    file that the returned table of ``path`` and ``length`` does not list. Other columns are ignored.
    """
    bound_batches(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    digests = rows.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("digest"))
    responses = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    revisits = digests.join(responses.drop("least"), "digest").where("page_id < refers_to").distinct()
    rows = rows.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left")
    return stored(rows.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(_writer(folder), "path string, length long"), "archives")


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records of the archives in ``files`` (``path, length``).

    Returns ``page_id, url, record_type, refers_to, payload`` (null in revisits) and the
    ``payload_digest`` and ``payload_bytes`` of the full payload. Bytes that belong to no
    complete record are passed over.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    splits = files.where("length > 0").select("path", starts.alias("start"))
    tasks = max(1, splits.count())
    return splits.repartition(tasks).mapInArrow(_reader(split_bytes), _RECORDS)


def _writer(folder: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(folder)
        files.create_dir(top)
        name = f"{uuid.uuid4().hex}.warc.gz"
        length = 0
        with files.open_output_stream(f"{top}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    length += out.write(_member(date, *row))
        yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([length])], ["path", "length"])

    return write


def _member(date: str, page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    name = "" if page_id is None else page_id
    head = [
        f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}"] if url is not None else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
    ]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _reader(split_bytes: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [column.split()[0] for column in _RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string(), pa.int64()]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                files, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with files.open_input_file(name) as file:
                    for record in _members(file, start, start + split_bytes):
                        rows.append(_parsed(record))
                        held += len(record)
                        if held >= split_bytes:
                            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return read


def _members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decoded records whose gzip members start in [start, end)."""
    at, held = start, b""
    while at < end:
        if len(held) < len(_MAGIC):
            file.seek(at)
            if len(held := file.read(_CHUNK)) < len(_MAGIC):
                return
        found = held.find(_MAGIC)
        if found < 0:
            at, held = at + len(held) - len(_MAGIC) + 1, b""
            continue
        if found:
            at, held = at + found, held[found:]
        if at >= end:
            return
        if member := _decoded(file, at, held):
            record, at, held = member
            yield record
        else:
            at, held = at + 1, held[1:]


def _decoded(file: pa.NativeFile, at: int, held: bytes) -> tuple[bytes, int, bytes] | None:
    """The record at a place, where it ends, and the bytes read beyond it; nothing if none is there."""
    unpacker, record = zlib.decompressobj(31), bytearray()
    read = at + len(held)
    while True:
        try:
            record += unpacker.decompress(held)
        except zlib.error:
            return None
        if not b"WARC/".startswith(record[:5]) or unpacker.eof and len(record) < 5:
            return None
        if unpacker.eof:
            return bytes(record), read - len(unpacker.unused_data), unpacker.unused_data
        file.seek(read)
        if not (held := file.read(_CHUNK)):
            return None
        read += len(held)


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(text) if (text := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    return (
        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
        payload, fields["WARC-Payload-Digest"].removeprefix("sha1:"), number("WARC-Payload-Length"),
    )
