"""Writing web pages as WARC archives and reading them back in parallel.

Archives are gzip files with one member per record, the usual form of crawl
archives, so that a reader can start at any record. Files are reached through
``pyarrow.fs``; the folder must be one that the driver and all executors share.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.staging import broadcast_if_small, staged

GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_END = b"\r\n\r\n"

MANIFEST_SCHEMA = "path string, size bigint, records bigint"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes bigint, "
    "refers_to string, payload binary, path string, offset bigint"
)


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path if re.match(r"\w[\w+.-]*:/", path) else f"file://{path}")


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Decide which records repeat the payload of another one.

    ``pages`` has ``record_id`` (orderable, distinct), ``target_uri`` and ``payload`` (string).
    Of records with equal payloads of at least ``min_bytes`` bytes the one with the largest id keeps
    the payload; the others get its id as ``refers_to``. A null payload is empty. A record without an id can only refer to others.

    Repeated payloads are found first, from ids and digests alone. If they are few, they are broadcast and no payload is shuffled.
    """
    payload = F.coalesce(F.col("payload"), F.lit(""))
    known = pages.select("record_id", "target_uri", payload.alias("payload"), F.sha1(F.encode(payload, "UTF-8")).alias("payload_digest"),
                         F.octet_length(payload).cast("bigint").alias("payload_bytes"))
    shared = staged(
        known.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest").agg(F.max("record_id").alias("kept_id"), F.count("*").alias("n"))
        .where("n > 1").select(F.col("payload_digest").alias("shared_digest"), "kept_id"),
        "warc-repeated-payloads")
    refers_to = F.when((F.col("payload_bytes") >= min_bytes) & ~F.col("kept_id").eqNullSafe(F.col("record_id")), F.col("kept_id"))
    # Short payloads have no partner; their ids spread them over all tasks if the join has to shuffle.
    key = F.when(F.col("payload_bytes") >= min_bytes, F.col("payload_digest")).otherwise(F.col("record_id").cast("string"))
    return known.join(broadcast_if_small(shared), key == F.col("shared_digest"), "left").select(*known.columns, refers_to.alias("refers_to"))


def _record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record as a gzip member; a revisit holds the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z"]
    if uri is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", uri))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + _HEADER_END + block + _HEADER_END) + packer.flush()


def write_warc(records: DataFrame, folder: str, id_prefix: str = "urn:page:") -> DataFrame:
    """Write the output of :func:`mark_revisits` to gzip WARC files in ``folder``, one per task.

    Returns the lazy manifest ``path, size, records``. Save it before use: each evaluation writes new
    files under new names, so files of failed or repeated tasks are never named in a saved manifest. The name of a record without an id is the bare prefix.
    """
    rows = records.select(F.col("record_id").cast("string"), F.col("target_uri").cast("string"),
                          F.encode("payload", "UTF-8"), "payload_digest", F.col("refers_to").cast("string"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _filesystem(folder)
        path, out, size, count = f"{base}/{uuid.uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            for record_id, uri, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                member = _record(id_prefix + (record_id or ""), uri, payload, digest, refers_to and id_prefix + refers_to)
                out.write(member)
                size, count = size + len(member), count + 1
        if out is not None:
            out.close()
            name = folder.rstrip("/") + "/" + path.rsplit("/", 1)[1]
            yield pa.RecordBatch.from_pydict({"path": [name], "size": [size], "records": [count]})

    return rows.mapInArrow(write, MANIFEST_SCHEMA)


def _member_starts(data: bytes, begin: int, end: int) -> Iterator[int]:
    at = data.find(GZIP_MAGIC, begin, end + len(GZIP_MAGIC) - 1)
    while at != -1:
        yield at
        at = data.find(GZIP_MAGIC, at + 1, end + len(GZIP_MAGIC) - 1)


def _is_record(head: bytes) -> bool:
    """Whether a gzip member that starts with these bytes begins a WARC record."""
    try:
        return zlib.decompressobj(31).decompress(head, 5) == b"WARC/"
    except zlib.error:
        return False


def records_in_range(source, size: int, begin: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each record whose gzip member starts in ``[begin, end)``.

    Compressed data may hold the gzip magic by chance, so a candidate counts only if its first
    bytes inflate to a WARC header. From the first record on, members follow each other.
    """
    source.seek(begin)
    window, at, start = source.read(min(_READ_BYTES, size - begin)), begin, None
    while start is None and at < end:
        for found in _member_starts(window, 0, min(len(window), end - at)):
            head = window[found:found + 4096]
            if len(head) < 4096 and at + found + len(head) < size:
                source.seek(at + found)
                head = source.read(4096)
            if _is_record(head):
                start = at + found
                break
        else:
            at += max(len(window) - len(GZIP_MAGIC) + 1, 1)
            source.seek(min(at, size))
            window = source.read(_READ_BYTES)
            if len(window) < len(GZIP_MAGIC):
                return
    if start is None:
        return
    source.seek(start)
    rest, position = b"", start
    while position < end:
        inflater, parts, offset = zlib.decompressobj(31), [], position
        while not inflater.eof:
            data = rest or source.read(_READ_BYTES)
            if not data:
                if position == size and not parts:
                    return
                raise ValueError(f"archive record at byte {offset} is cut off")
            parts.append(inflater.decompress(data))
            rest = inflater.unused_data
            position += len(data) - len(rest)
        yield offset, b"".join(parts)


def parse_record(content: bytes) -> dict:
    """The fields of one WARC record; the payload digest and size are those of the full payload."""
    head, _, rest = content.partition(_HEADER_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(_HEADER_END)
    revisit = fields["WARC-Type"] == "revisit"
    if revisit:
        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": fields["WARC-Type"],
        "target_uri": fields.get("WARC-Target-URI"), "payload_digest": digest, "payload_bytes": size,
        "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
        "payload": None if revisit else payload,
    }


def read_warc(spark: SparkSession, manifest: DataFrame, split_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """Read WARC files split into byte ranges; each range gives the records that start in it.

    ``manifest`` has ``path`` and ``size`` per file. ``payload`` is null for revisits, and for all
    records when ``with_payload`` is false.
    """
    ranges = manifest.select("path", "size", F.explode(F.expr(f"sequence(0L, greatest(size - 1, 0L), {split_bytes}L)")).alias("begin"))
    parts = int(ranges.count())
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.string()),
                        ("payload", pa.binary()), ("path", pa.string()), ("offset", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, begin in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = _filesystem(path)
                rows, held = [], 0
                with store.open_input_file(name) as source:
                    for offset, content in records_in_range(source, size, begin, min(begin + split_bytes, size)):
                        row = parse_record(content) | {"path": path, "offset": offset}
                        if not with_payload:
                            row["payload"] = None
                        rows.append(row)
                        held += len(row["payload"] or b"") + 500
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return ranges.repartition(max(min(parts, 10_000), 1)).mapInArrow(read, RECORD_SCHEMA)
