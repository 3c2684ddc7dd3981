"""Web archive (WARC 1.1) files: writing pages as gzip members and reading them back record by record.

Every record is one gzip member, so a reader can start at any record. A page whose payload equals another's is written as
a ``revisit`` record, which holds the HTTP headers only and refers to the ``response`` record with the payload.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.skew import with_key_facts
from dugout.llm.storage import new_file, open_output, open_stream
from dugout.sources.sinks import cut_lineage

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "file string, records long, bytes long"
RECORDS = (
    "record_id string, record_type string, uri string, date string, payload_bytes long, payload_digest string, "
    "refers_to string, payload binary"
)
READ_BYTES = 1 << 18
BATCH_BYTES = 8 << 20


class ArchiveError(ValueError):
    """An archive whose framing or digests do not hold."""


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    record_id: str, uri: str, payload: bytes, digest: str, date: str, refers_to: str | None = None
) -> bytes:
    """One record as a gzip member: a response, or with ``refers_to`` a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Target-URI", " ".join(uri.split())),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD), ("WARC-Truncated", "length")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO, name: str) -> Iterator[bytes]:
    """The content of each gzip member, from compressed chunks of bounded size."""
    unpacker, parts, chunk = zlib.decompressobj(31), [], stream.read(READ_BYTES)
    started = False
    while chunk:
        started = True
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error as error:
            raise ArchiveError(f"{name}: not a gzip member: {error}") from error
        if unpacker.eof:
            yield b"".join(parts)
            chunk, unpacker, parts, started = unpacker.unused_data, zlib.decompressobj(31), [], False
            if chunk:
                continue
        chunk = stream.read(READ_BYTES)
    if started:
        raise ArchiveError(f"{name}: the last record is cut short")


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def decode_record(member: bytes, name: str) -> dict:
    """Parse one record, checking its version line, content length and digests."""
    head, gap, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or not version.startswith(b"WARC/"):
        raise ArchiveError(f"{name}: a record without a WARC header")
    fields = _fields(lines)
    record_id, length = fields.get("warc-record-id", "").strip("<>"), int(fields.get("content-length", -1))
    if length < 0 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"{name}: the block of record {record_id} is not {length} bytes long")
    block = rest[:length]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = fields.get("warc-type", ""), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields.get("warc-block-digest", "").removeprefix("sha1:") != payload_digest(block):
        raise ArchiveError(f"{name}: the block of record {record_id} does not match its digest")
    if kind == "response" and payload_digest(payload) != digest:
        raise ArchiveError(f"{name}: the payload of record {record_id} does not match its digest")
    return {
        "record_id": record_id,
        "record_type": kind,
        "uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_bytes": int(_fields(http.split(b"\r\n")[1:]).get("content-length", len(payload))),
        "payload_digest": digest,
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload": payload if kind == "response" else None,
    }


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    uri: str = "url",
    payload: str = "html",
    id_prefix: str = "urn:page:",
    date: str = "1970-01-01T00:00:00Z",
    revisit_from_bytes: int = 0,
) -> DataFrame:
    """Write every page as a record and return the manifest: one row per archive file, with its records and bytes.

    Of pages with equal payloads of at least ``revisit_from_bytes`` bytes, the one with the largest key is written as a
    response and the others revisit it. Pages that share that key too are all responses. A NULL payload is written as an
    empty one, a NULL address as an empty address, and a NULL key as a record id without a number. Other columns are
    ignored. An empty table gives an empty manifest. The archives stay in ``folder``; only those in the manifest count.
    """
    rows = pages.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(uri).cast("string"), F.lit("")).alias("uri"),
        F.coalesce(F.encode(F.col(payload).cast("string"), "UTF-8"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    shared = F.octet_length("payload") >= revisit_from_bytes
    rows = with_key_facts(rows, "digest", {"original": ("max", F.when(shared, F.col("key")))}, ["key", "uri"])
    rows = rows.select(
        F.concat(F.lit(id_prefix), F.coalesce(F.col("key").cast("string"), F.lit(""))).alias("record_id"),
        "uri",
        "payload",
        "digest",
        F.when(
            shared & F.col("original").isNotNull() & ~F.col("key").eqNullSafe(F.col("original")),
            F.concat(F.lit(id_prefix), F.col("original").cast("string")),
        ).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, records, size = new_file(folder, ".warc.gz"), None, 0, 0
        for batch in batches:
            for record_id, page, body, sha1, original in zip(*batch.columns):
                out = out or open_output(path)
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                member = encode_record(record_id.as_py(), page.as_py(), body.as_py(), digest, date, original.as_py())
                out.write(member)
                records, size = records + 1, size + len(member)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path], "records": [records], "bytes": [size]})

    return cut_lineage(rows.mapInArrow(write, FILES), "archive-manifest")


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records of the archives that the ``file`` column of a manifest names.

    Each file is read from start to end in chunks, one gzip member at a time, so a task holds a few megabytes of records
    whatever the file's size. A record that breaks its content length or a digest ends the read with an error that names
    the file. A revisit has the length and digest of the payload it refers to, and a NULL payload. With ``with_payload``
    false every payload is checked and left out.
    """
    files = max(1, manifest.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_stream(path) as stream:
                    held, size = [], 0
                    for member in members(stream, path):
                        record = decode_record(member, path)
                        held.append(record if with_payload else record | {"payload": None})
                        size += 500 + len(record["payload"] or b"") * with_payload
                        if size >= BATCH_BYTES:
                            yield _batch(held)
                            held, size = [], 0
                    if held:
                        yield _batch(held)

    return manifest.select("file").repartition(files).mapInArrow(read, RECORDS)


def _batch(records: list[dict]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in records[0]])
    return pa.RecordBatch.from_pylist(records, schema=schema)
