"""Parse records from the bytes of a plain or gzipped WARC file, recovering from corruption."""

import io
import re
import zlib
from collections.abc import Iterator

_GZIP_MAGIC = b"\x1f\x8b\x08"
_MEMBER_OR_RECORD = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/[01]\.")
_PADDING = re.compile(rb"\x00*")
_BUFFER_BYTES = 16 << 10


def iter_raw_records(content: bytes) -> Iterator[tuple[dict, bytes | None]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    A corrupt byte range yields one ``({}, None)``, and parsing resumes at the next gzip member or
    uncompressed record. Later records are lost only if the whole file is a single gzip member.
    """
    start, recovering = 0, False
    while True:
        raw = (
            _GzipMemberReader(content, start)
            if content.startswith(_GZIP_MAGIC, start)
            else None
        )
        stream = (
            io.BufferedReader(raw, _BUFFER_BYTES)
            if raw
            else _open_uncompressed(content, start)
        )
        get_offset = (raw or stream).tell
        resume_offset = start + 1
        try:
            for version_line in filter(bytes.strip, stream):
                # An overstated Content-Length consumes later records, which must then be reread.
                if version_line.startswith(b"WARC/"):
                    resume_offset = get_offset()
                record = _parse_record(version_line, stream)
                resume_offset, recovering = get_offset(), False
                yield record
            return
        except (EOFError, ValueError, zlib.error):
            if not recovering:
                yield {}, None
        if not (next_marker := _MEMBER_OR_RECORD.search(content, resume_offset)):
            return
        start, recovering = next_marker.start(), True


def _open_uncompressed(content: bytes, start: int) -> io.BytesIO:
    stream = io.BytesIO(content)
    stream.seek(start)
    return stream


def _parse_record(version_line: bytes, stream: io.BufferedIOBase) -> tuple[dict, bytes]:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    if not 0 <= (length := int(fields.get("content-length", ""))) < 2**31:
        raise ValueError("not a possible length")
    if len(block := stream.read(length)) < length:
        raise EOFError("the block is cut off")
    if stream.readline(2).strip(b"\r\n"):
        raise ValueError("the block does not end where it should")
    return fields, block


class _GzipMemberReader(io.RawIOBase):
    """Streams consecutive gzip members from an offset. ``tell`` returns the compressed offset.

    A read never crosses a member boundary, so a corrupt member cannot affect earlier ones.
    """

    def __init__(self, content: bytes, start: int) -> None:
        self._content = memoryview(content)
        self._at = start
        self._member = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._at

    def readinto(self, buffer: memoryview) -> int:
        while True:
            if self._member.eof:
                self._at = _PADDING.match(self._content, self._at).end()
                if self._at == len(self._content):
                    return 0
                self._member = zlib.decompressobj(wbits=31)
            member = self._member
            compressed = self._content[self._at : self._at + _BUFFER_BYTES]
            decompressed = member.decompress(compressed, len(buffer))
            unconsumed = member.unused_data if member.eof else member.unconsumed_tail
            self._at += len(compressed) - len(unconsumed)
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise EOFError("the gzip member is cut off")
