"""Recover valid records from a possibly corrupt WARC file. Runs on executors.

The file is read in a single pass. It may be uncompressed, compressed per record or as a whole, or
a mix of these. After a validation failure, reading resumes at the next gzip member or version line
that passes all checks, and the skipped bytes are reported as a gap.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import chain, islice

from punchloom.llm.byte_window import ByteWindow
from punchloom.llm.warc_format import (
    GZIP_WBITS,
    NO_RECORD_MESSAGE,
    VERSION_LENGTH,
    VERSION_LINE,
    RecordValidator,
    CorruptRecordError,
    Segment,
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
# The gzip magic is followed by five flag bits, a timestamp, and one of three compression levels.
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + rb"[\x00-\x1f]....[\x00\x02\x04]|" + VERSION_LINE.pattern,
    re.DOTALL,
)
_CORRUPT = "corrupt gzip member"
_TRUNCATED = "truncated gzip member"
# Deflate expands by at most about 1000x, which bounds the output per chunk.
_INFLATE_CHUNK_BYTES = 1 << 12
# A truncated member consumes the bytes after it until decompression fails, usually within a few
# kilobytes. Keep this many bytes buffered so they can be rescanned.
_LOOKBACK_BYTES = 4 << 20


def recover_records(
    chunks: Iterable[bytes], max_payload_bytes: int
) -> Iterator[Segment]:
    """Yield all valid records and the gaps between them, in file order.

    A damaged gzip member yields the records before the point of failure, followed by a gap, which
    has zero length if the file ends there. Only a corrupt single-record member is discarded
    entirely, since no digest covers the record's own header.

    Records of any size are validated, but those above ``max_payload_bytes`` are never buffered:
    only the length and digest of their payload are returned. If valid records start inside one, its
    declared length is treated as wrong. As a result, neither a wrong length nor a decompression
    bomb can exhaust memory.
    """
    return iter(_RecordScanner(ByteWindow(chunks), max_payload_bytes, inflates=True))


class _GzipMemberReader:
    """Decompresses the gzip member at ``offset``, advancing ``end`` as input is consumed.

    If the member is corrupt or truncated, iteration stops and ``damage`` holds the reason.
    """

    def __init__(self, window: ByteWindow, offset: int):
        self._window, self.end = window, offset
        self.damage: str | None = None

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunk_size = _INFLATE_CHUNK_BYTES
        while not decompressor.eof:
            if not (chunk := self._window.read(self.end, chunk_size)):
                self.damage = _TRUNCATED
                return
            snapshot = decompressor.copy() if chunk_size > 1 else None
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                if snapshot is None:
                    self.damage = _CORRUPT
                    return
                # zlib discards all output from a failed call, so retry the chunk byte by byte.
                decompressor, chunk_size = snapshot, 1
                continue
            self.end += len(chunk) - len(decompressor.unused_data)
            self._window.release(self.end - _LOOKBACK_BYTES)
            yield decompressed


class _RecordScanner:
    """Single-pass scanner over a file, or over a gzip member's content if ``inflates`` is false."""

    def __init__(self, window: ByteWindow, limit: int, inflates: bool):
        self._window = window
        self._limit = limit
        self._inflates = inflates
        self._position = self._hopeless_until = 0
        self._gap: Segment | None = None
        # A record too large to buffer is treated as a gap until it has been fully streamed.
        self._passing: RecordValidator | None = None

    def __iter__(self) -> Iterator[Segment]:
        while True:
            prefix = self._window.read(self._position, len(_GZIP_MAGIC))
            self._window.release(self._position)
            if self._passing and (not prefix or self._position >= self._passing.end):
                yield from self._passed()
            if not prefix:
                yield from self._close_gap(self._position)
                return
            is_member = self._inflates and prefix == _GZIP_MAGIC
            yield from self._member() if is_member else self._record()

    def _record(self) -> Iterator[Segment]:
        try:
            if self._position < self._hopeless_until:
                raise CorruptRecordError(NO_RECORD_MESSAGE)
            validator = RecordValidator(self._window, self._position, self._limit)
            if validator.oversize:
                self._passing, self._window.tap = validator, validator.feed
                raise CorruptRecordError("wrong content length")
            record = validator.read(self._window)
        except CorruptRecordError as error:
            self._hopeless_until = max(self._hopeless_until, error.hopeless_until)
            self._give_up(str(error), self._position, self._position + 1)
            return
        yield from self._close_gap(self._position)
        yield record
        self._position += record.length

    def _member(self) -> Iterator[Segment]:
        offset = self._position
        reader = _GzipMemberReader(self._window, self._position)
        segments = iter(_RecordScanner(ByteWindow(reader), self._limit, inflates=False))
        head = list(islice(segments, 3))
        is_single_record = (
            len(head) < 3
            and sum(segment.damage != NO_RECORD_MESSAGE for segment in head) < 2
        )
        is_unrecoverable = reader.damage == _CORRUPT or all(
            segment.damage for segment in head
        )
        if is_single_record and is_unrecoverable and (head or reader.damage):
            resume_offset = offset + 1 if reader.damage else reader.end
            self._give_up(reader.damage or head[0].damage, offset, resume_offset)
            return

        yield from self._close_gap(offset)
        if len(head) == 1:
            yield replace(head[0], offset=offset, length=reader.end - offset)
        else:
            yield from (
                replace(segment, member=offset) for segment in chain(head, segments)
            )
        self._position = reader.end
        if reader.damage:
            # Stored deflate blocks hold records uncompressed; avoid emitting them again on rescan.
            self._hopeless_until = reader.end
            self._give_up(reader.damage, reader.end, offset + 1)

    def _passed(self) -> Iterator[Segment]:
        validator, self._passing, self._window.tap = self._passing, None, None
        try:
            record = validator.checked()
        except CorruptRecordError as error:
            if self._gap.offset == validator.offset:
                self._gap = replace(self._gap, damage=str(error))
            return
        if self._gap.offset < validator.offset:
            yield from self._close_gap(validator.offset)
        yield record
        self._gap = (
            Segment(validator.end, 0, damage=NO_RECORD_MESSAGE)
            if validator.end < self._position
            else None
        )

    def _give_up(self, reason: str, gap_start: int, resume_offset: int) -> None:
        self._gap = self._gap or Segment(gap_start, 0, damage=reason)
        self._position = self._window.skip_to(
            _RECORD_START_PATTERN, VERSION_LENGTH, resume_offset
        )

    def _close_gap(self, end: int) -> Iterator[Segment]:
        gap, self._gap, self._passing, self._window.tap = self._gap, None, None, None
        if gap:
            yield replace(
                gap, offset=min(gap.offset, end), length=max(end - gap.offset, 0)
            )
