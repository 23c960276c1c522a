"""Serialization and validation of WARC records (ISO 28500). Runs on executors."""

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field

from punchloom.llm.byte_window import ByteWindow

GZIP_WBITS = 31
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
VERSION_LENGTH = len(b"WARC/1.1\r\n")
NO_RECORD_MESSAGE = "no record starts here"

_BLANK_LINE = b"\r\n\r\n"
_CONTROL_CHAR_PATTERN = re.compile(rb"[\x00-\x08\x0A-\x1F]")
_HEADER_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)", re.DOTALL)
_REQUIRED_HEADERS = frozenset(
    ("content-length", "warc-date", "warc-record-id", "warc-type")
)


@dataclass(frozen=True)
class Segment:
    """A range of ``length`` bytes at ``offset``: a valid record, or a gap if ``damage`` is set.

    A record that is alone in its gzip member uses that member's byte range in the file. If the
    member contains more, ``member`` is its file offset and the range is within its decompressed
    content. Keys of ``headers`` are lowercase.
    """

    offset: int
    length: int
    member: int | None = None
    damage: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None


class CorruptRecordError(Exception):
    """A record failed validation, as would any other starting before offset ``hopeless_until``."""

    def __init__(self, reason: str, skip_until: int = 0):
        super().__init__(reason)
        self.hopeless_until = skip_until


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given headers, adding the block's length and digest."""
    computed = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**headers, **computed}.items()),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, wbits=GZIP_WBITS)


class RecordValidator:
    """Validates a record against its headers. Content can be fed incrementally.

    A block larger than ``limit`` bytes is ``oversize``: it is measured and hashed but not buffered.
    """

    def __init__(self, window: ByteWindow, offset: int, limit: int):
        self._headers, self._start, self._hopeless_until = _read_headers(
            window, offset, limit
        )
        headers = self._headers
        length = int(self._headers["content-length"])
        self.offset = offset
        self.oversize = length > limit
        self.end = self._start + length + len(_BLANK_LINE)

        is_http = headers.get("content-type", "").startswith("application/http")
        self._open_head = b"" if is_http else None
        self._ending = b""
        self._pieces = []
        self._payload_bytes = 0
        self._payload_hash = hashlib.sha1()
        has_full_payload = (
            headers["warc-type"] != "revisit" and "warc-truncated" not in headers
        )
        block_digest = headers.get("warc-block-digest")
        payload_digest = (
            has_full_payload and not block_digest and headers.get("warc-payload-digest")
        )
        self._of_block = _DigestVerifier(block_digest or "")
        self._of_payload = _DigestVerifier(payload_digest or "")

    def read(self, window: ByteWindow) -> Segment:
        """Read and validate a record that fits in memory, checking its terminator before hashing."""
        self._check_ending(window.read(self.end - len(_BLANK_LINE), len(_BLANK_LINE)))
        self.feed(self._start, window.read(self._start, self.end - self._start))
        return self.checked()

    def feed(self, position: int, content: bytes) -> None:
        """Consume a chunk starting at ``position``, ignoring bytes outside this record."""
        block_start, block_end, record_end = (
            max(boundary - position, 0)
            for boundary in (self._start, self.end - len(_BLANK_LINE), self.end)
        )
        self._ending += content[block_end:record_end]
        self._of_block.update(payload := content[block_start:block_end])
        if self._open_head is not None:
            http_header, separator, payload = (self._open_head + payload).partition(
                _BLANK_LINE
            )
            self._open_head = None if separator else http_header[-len(_BLANK_LINE) :]
        self._of_payload.update(payload)
        self._payload_hash.update(payload)
        self._payload_bytes += len(payload)
        if not self.oversize:
            self._pieces.append(payload)

    def checked(self) -> Segment:
        self._check_ending(self._ending)
        if not (self._of_block.holds() and self._of_payload.holds()):
            raise CorruptRecordError("digest mismatch", self._hopeless_until)
        return Segment(
            self.offset,
            self.end - self.offset,
            headers=self._headers,
            payload=None if self.oversize else b"".join(self._pieces),
            payload_bytes=self._payload_bytes,
            payload_digest=base64.b32encode(self._payload_hash.digest()).decode(),
        )

    def _check_ending(self, terminator: bytes) -> None:
        if terminator != _BLANK_LINE:
            reason = (
                "truncated record"
                if len(terminator) < len(_BLANK_LINE)
                else "wrong content length"
            )
            raise CorruptRecordError(reason, self._hopeless_until)


class _DigestVerifier:
    """Verifies an ``algorithm:value`` digest in base 32 or hex. Unknown algorithms pass unchecked."""

    def __init__(self, expected_digest: str):
        algorithm, _, value = expected_digest.lower().partition(":")
        is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
        self._hash = hashlib.new(algorithm) if is_supported else None
        self._value = value.rstrip("=")

    def update(self, content: bytes) -> None:
        if self._hash:
            self._hash.update(content)

    def holds(self) -> bool:
        if not self._hash:
            return True
        digest = self._hash.digest()
        return self._value in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )


def _read_headers(
    window: ByteWindow, offset: int, limit: int
) -> tuple[dict[str, str], int, int]:
    """Return a record's headers, its block offset, and the offset to skip to if validation fails.

    If the header was truncated, a line may end with another record's version line. Each error
    reports the offset up to which such records would fail the same way, so no line is read more
    than a few times.
    """
    if not VERSION_LINE.match(window.read(offset, VERSION_LENGTH)):
        raise CorruptRecordError(NO_RECORD_MESSAGE)
    header_lines, required_offsets, name, position = (
        {},
        {},
        None,
        offset + VERSION_LENGTH,
    )
    while (
        end := window.find(_CONTROL_CHAR_PATTERN, position, offset + limit)
    ) != position:
        if end is None:
            exceeds_limit = window.end >= offset + limit
            raise CorruptRecordError(
                "header too large" if exceeds_limit else "truncated record", position
            )
        line = window.read(position, end + 2 - position).decode(errors="replace")
        field_match = _HEADER_FIELD_PATTERN.match(line)
        if not line.endswith("\r\n") or not (field_match or name and line[0] in " \t"):
            raise CorruptRecordError("malformed header", position)
        if field_match:
            name, line = field_match[1].lower(), field_match[2]
            if (
                name in _REQUIRED_HEADERS
                and required_offsets.setdefault(name, position) < position
            ):
                raise CorruptRecordError("malformed header", required_offsets[name])
            header_lines[name] = []
        header_lines[name].append(line.strip())
        position = end + 2
    headers = {
        name: " ".join(folded_lines).strip()
        for name, folded_lines in header_lines.items()
    }
    is_complete = (
        len(required_offsets) == len(_REQUIRED_HEADERS)
        and window.read(position, 2) == b"\r\n"
    )
    if not (is_complete and re.fullmatch("[0-9]{1,18}", headers["content-length"])):
        raise CorruptRecordError("malformed header", position)
    return headers, position + 2, position
