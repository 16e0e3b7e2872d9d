"""Write pages to WARC 1.1 archives (ISO 28500) and read them back.

A large record is stored as a first segment plus continuation records, which may span files. Reading
shuffles only those segments, partitioned by origin record id. All file I/O goes through Spark, so
any storage system it supports can be used.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketgraph.llm import arrays, documents
from marketgraph.llm.warc_files import iter_raw_records
from marketgraph.operators.skew import lookup_join

_FILE_BYTES = 64 << 20
_HTTP_CHUNK_BYTES = 2048
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "file": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "segments": pa.int64(),
        "problem": pa.string(),
        "file": pa.string(),
    }
)


def write_archive(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = 8192,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write each ``page_id, url, html`` row as a chunked HTTP response to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest page id gets
    the response record and the rest get revisit records. Null ids sort lowest, and ties are broken
    by record id. Blocks over ``segment_bytes`` are segmented, so pages can be any length. Null html
    becomes an empty payload, and a null or empty URL becomes ``about:blank``. Duplicate rows produce
    one record, other columns are ignored, and empty input produces an empty archive.

    Each record is a separate gzip member, as indexers expect, although Spark gives the files a
    ``.txt`` extension.
    """
    if not 0 < segment_bytes <= 8 << 20:
        raise ValueError("a segment holds between one byte and 8 MiB")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    row_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    uuid = F.regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    captures = (
        pages.select(F.col("page_id").cast("bigint"), "url", payload)
        .withColumn("content", F.sha2("payload", 256))
        .withColumn("record_id", uuid)
    )
    workspace = documents.Workspace(pages.sparkSession, "revisits")
    index = workspace.save(
        captures.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals = (
        index.groupBy("content")
        .agg(F.max(F.struct("page_id", "record_id", "url")).alias("original"))
        .where(F.count("*") > 1)
    )
    revisits = workspace.save(
        lookup_join(index, originals, ["content"])
        .where(F.col("record_id") != F.col("original.record_id"))
        .select("record_id", "original")
        .distinct()
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = (
        captures.drop("content")
        .dropDuplicates(["record_id"])
        .join(revisits, "record_id", "left")
        .mapInArrow(
            partial(_encode_gzip_members, date=date, segment_bytes=segment_bytes),
            "member binary",
        )
    )
    writer = members.select(F.col("member").cast("string")).write
    capped_writer = writer.option(
        "maxRecordsPerFile", _FILE_BYTES // max(segment_bytes, 1024)
    )
    capped_writer.text(output_dir, compression="none", lineSep="\0")
    workspace.discard(index, revisits)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives from a file or directory, reassembling segmented records.

    Columns: ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (a record id),
    ``payload`` without HTTP headers or chunk framing, ``payload_digest`` (base32 SHA-1),
    ``segments``, ``problem`` and ``file``. A revisit has a null payload and its declared digest.

    Corrupt data never raises and is never silently dropped. A record that fails segment, length,
    framing or digest validation has a ``problem`` and a null payload. Each unreadable byte range
    adds one such row, and later records are still read unless the file is a single gzip member.
    Duplicate segments count once. A task holds one compressed file and one record in memory.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    standalone = files.mapInArrow(
        _read_standalone_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", "file"
    )
    return standalone.unionByName(
        sorted_segments.mapInArrow(
            _reassemble_records, from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``: a struct of ``columns`` from the response a revisit refers to, or null."""
    responses = records.where(F.col("record_type") == "response").dropna(
        subset="record_id"
    )
    originals = responses.dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    base = records.drop("original")
    has_reference = F.col("refers_to").isNotNull()
    resolved = lookup_join(base.where(has_reference), originals, ["refers_to"], "left")
    return resolved.unionByName(base.where(~has_reference), allowMissingColumns=True)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def _encode_gzip_members(
    batches: Iterator[pa.RecordBatch], date: str, segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield gzip members minus their last byte, which the text writer's NUL separator restores.

    That byte is the most significant byte of the uncompressed size, so it is zero below 16 MiB.
    Larger members have an empty member appended.
    """
    compress = partial(zlib.compress, level=1, wbits=31)
    for chunk in arrays.chunks(batches, "payload"):
        page_records = (
            _serialise_page(page, date, segment_bytes) for page in chunk.to_pylist()
        )
        members = (compress(record) for records in page_records for record in records)
        truncated = [
            (member + compress(b"") if member[-1] else member)[:-1]
            for member in members
        ]
        yield pa.record_batch({"member": truncated})


def _serialise_page(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    payload = page["payload"]
    original = page["original"]
    record_id = page["record_id"]
    common_fields = {"WARC-Date": date, "WARC-Target-URI": _encode_uri(page["url"])}
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
    chunks = [] if original else [*_split_bytes(payload, _HTTP_CHUNK_BYTES), b""]
    block = _HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks
    )
    parts = _split_bytes(block, segment_bytes)
    for number, part in enumerate(parts, 1):
        if number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"{record_id[:-9]}{int(record_id[-9:-1], 16) ^ number:08x}>",
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if number == len(parts) else None
                ),
            }
        fields["WARC-Segment-Number"] = number if len(parts) > 1 else None
        all_fields = {**fields, **common_fields, "Content-Length": len(part)}
        header = "".join(
            f"{key}: {value}\r\n"
            for key, value in all_fields.items()
            if value is not None
        )
        yield b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), part)


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _parse_int(value: str | None) -> int | None:
    is_int64 = (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_int64 else None


def _read_raw_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, dict, bytes | None]]:
    """Yield each record's file path, header fields and block. Corrupt ranges have a None block."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield from ((path, *record) for record in iter_raw_records(content.as_py()))


def _batches(
    rows: Iterable[dict], schema: pa.Schema, binary_col: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(binary_col) or b"")
        if buffered_bytes >= arrays.CHUNK_BYTES or len(buffer) >= arrays.CHUNK_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _is_segment(fields: dict) -> bool:
    return "warc-segment-number" in fields or "warc-segment-origin-id" in fields


def _origin(fields: dict) -> str | None:
    """Return a segment's origin record id, or None for an unsegmented record."""
    if not _is_segment(fields):
        return None
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _read_standalone_records(
    files: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read the records that skip reassembly, including orphan segments with no id."""

    def to_row(file: str, fields: dict, block: bytes | None) -> dict:
        problem = "missing segments" if _is_segment(fields) else None
        return _build_record(
            file, fields, block, 1, "damaged file" if block is None else problem
        )

    rows = (
        to_row(*record) for record in _read_raw_records(files) if not _origin(record[1])
    )
    return _batches(rows, _RECORD_SCHEMA, "payload")


def _read_segments(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "origin": origin_id,
            "number": _parse_int(fields.get("warc-segment-number")),
            "fields": fields,
            "block": block,
            "file": file,
        }
        for file, fields, block in _read_raw_records(files)
        if (origin_id := _origin(fields))
    )
    return _batches(rows, _SEGMENT_SCHEMA, "block")


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (
        row for chunk in arrays.chunks(batches, "block") for row in chunk.to_pylist()
    )
    rows = (
        _merge_segments(*group) for group in groupby(segments, itemgetter("origin"))
    )
    return _batches(rows, _RECORD_SCHEMA, "payload")


def _merge_segments(origin_id: str, sorted_segments: Iterator[dict]) -> dict:
    segments, problem = {}, None
    for segment in sorted_segments:
        if segments.setdefault(segment["number"], segment)["block"] != segment["block"]:
            problem = "conflicting segments"
    parts = list(segments.values())
    block = b"".join(part["block"] for part in parts)
    total_length = _parse_int(
        dict(parts[-1]["fields"]).get("warc-segment-total-length")
    )
    if total_length is None or list(segments) != list(range(1, len(parts) + 1)):
        problem = "missing segments"
    elif total_length != len(block):
        problem = problem or "wrong total length"
    fields = {**dict(parts[0]["fields"]), "warc-record-id": origin_id}
    return _build_record(parts[0]["file"], fields, block, len(parts), problem)


def _build_record(
    file: str, fields: dict, block: bytes, segment_count: int, problem: str | None
) -> dict:
    digest_match = re.fullmatch(
        r"SHA1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "").upper()
    )
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest_match and digest_match[1],
        "segments": segment_count,
        "problem": problem,
        "file": file,
    }
    if problem or row["record_type"] == "revisit":
        return row
    http_headers, body = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, body = block.partition(b"\r\n\r\n")
    payload = decode_chunked_body(body) if _IS_CHUNKED.search(http_headers) else body
    if payload is None:
        return {**row, "problem": "broken chunks"}
    digest = _digest(payload)
    # Some crawlers compute the digest before removing the chunk framing.
    if digest_match and digest_match[1] != digest and digest_match[1] != _digest(body):
        return {**row, "problem": "wrong digest"}
    return {**row, "payload": payload, "payload_digest": digest}


def decode_chunked_body(body: bytes) -> bytes | None:
    """Strip chunk sizes, extensions and trailers from an HTTP body. Return None if malformed."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[size_match.end() : offset - 2])
    return None
