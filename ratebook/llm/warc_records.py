"""Encode and sequentially decode WARC records (ISO 28500), one gzip member per record."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

STATUS_OK = "ok"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass
class WarcRecord:
    """A record parsed from `length` bytes at `offset` in an archive. Header names are lowercased.

    `status` is `STATUS_OK` or the first error: `bad_gzip`, `truncated`, `bad_framing`,
    `bad_block_digest` or `bad_payload_digest`. The payload is the block without any HTTP headers.
    """

    offset: int
    length: int = 0
    status: str = STATUS_OK
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload_bytes: int | None = None
    payload_sha256: str | None = None
    payload: bytes | None = None


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding block digest and content length headers.

    Headers whose value is None are omitted.
    """
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    record = f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + _RECORD_END
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def read_records(
    archive: io.BufferedIOBase, keep_payloads: bool = True
) -> Iterator[WarcRecord]:
    """Yield every record in a seekable stream.

    If `keep_payloads` is false, payloads are streamed and never fully loaded into memory. A corrupt
    byte range yields a record with an error status, and reading resumes at the next gzip member.
    """
    offset = 0
    while archive.read(1):
        archive.seek(offset)
        record = WarcRecord(offset)
        member = io.BufferedReader(_GzipMemberReader(archive), _CHUNK_BYTES)
        try:
            record.status = _parse_record(member, record, keep_payloads)
            while member.read(_CHUNK_BYTES):
                record.status = "bad_framing"
        except (EOFError, zlib.error) as error:
            record.status = "truncated" if isinstance(error, EOFError) else "bad_gzip"
            _seek_next_member(archive, offset + 1)
        record.length = archive.tell() - offset
        offset += record.length
        yield record


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the current position, leaving the archive at its end."""

    def __init__(self, archive: io.BufferedIOBase) -> None:
        self._archive = archive
        self._zlib = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._zlib.eof:
            compressed = self._archive.read(_CHUNK_BYTES)
            data = self._zlib.decompress(compressed, len(buffer))
            unconsumed = (
                self._zlib.unused_data if self._zlib.eof else self._zlib.unconsumed_tail
            )
            self._archive.seek(-len(unconsumed), io.SEEK_CUR)
            if not (compressed or data or self._zlib.eof):
                raise EOFError("the archive ends inside a gzip member")
        buffer[: len(data)] = data
        return len(data)


class _DigestVerifier:
    """Verifies bytes against an optional digest header like `sha1:<base32>` or `sha256:<hex>`."""

    def __init__(self, header: str | None) -> None:
        label, _, self._stated = (header or "").lower().partition(":")
        algorithm = label.replace("-", "")
        self._hash = hashlib.new(algorithm) if algorithm in _DIGEST_ALGORITHMS else None

    def update(self, data: bytes) -> None:
        if self._hash:
            self._hash.update(data)

    def holds(self) -> bool:
        if not self._hash:
            return not self._stated
        base32 = base64.b32encode(self._hash.digest()).decode().lower()
        return self._stated.rstrip("=") in (self._hash.hexdigest(), base32.rstrip("="))


def _parse_record(
    member: io.BufferedReader, record: WarcRecord, keep_payload: bool
) -> str:
    header_block = _read_header_block(member, _MAX_HEADER_BYTES)
    record.headers = headers = _parse_headers(header_block)
    content_length = headers.get("content-length", "")
    if not (
        header_block.startswith(b"WARC/")
        and content_length.isdecimal()
        and len(content_length) < 20
    ):
        return "bad_framing"

    remaining = int(content_length)
    block_verifier = _DigestVerifier(headers.get("warc-block-digest"))
    if headers.get("content-type", "").startswith("application/http"):
        http_header_block = _read_header_block(
            member, min(remaining, _MAX_HEADER_BYTES)
        )
        record.http_headers = _parse_headers(http_header_block)
        block_verifier.update(http_header_block)
        remaining -= len(http_header_block)

    # A revisit's payload digest refers to another record's payload, so it cannot be verified here.
    has_payload = headers.get("warc-type") != "revisit"
    payload_verifier = _DigestVerifier(
        headers.get("warc-payload-digest") if has_payload else None
    )
    sha256 = hashlib.sha256()
    chunks = []
    payload_bytes = remaining
    while chunk := member.read(min(remaining, _CHUNK_BYTES)):
        remaining -= len(chunk)
        for hasher in (block_verifier, payload_verifier, sha256):
            hasher.update(chunk)
        if keep_payload:
            chunks.append(chunk)
    if member.read(len(_RECORD_END)) != _RECORD_END:
        return "bad_framing"

    record.payload_bytes, record.payload_sha256 = payload_bytes, sha256.hexdigest()
    record.payload = b"".join(chunks) if keep_payload else None
    if not block_verifier.holds():
        return "bad_block_digest"
    return STATUS_OK if payload_verifier.holds() else "bad_payload_digest"


def _read_header_block(member: io.BufferedReader, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, or at most `max_bytes` bytes."""
    header_block = bytearray()
    while line := member.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    parts = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in parts if colon}


def _seek_next_member(archive: io.BufferedIOBase, start: int) -> None:
    """Seek to the first gzip magic number at or after `start`, or to EOF if there is none."""
    archive.seek(start)
    while len(chunk := archive.read(_CHUNK_BYTES)) >= len(_GZIP_MAGIC):
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            archive.seek(magic_index - len(chunk), io.SEEK_CUR)
            return
        archive.seek(1 - len(_GZIP_MAGIC), io.SEEK_CUR)
