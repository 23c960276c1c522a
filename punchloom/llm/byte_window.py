"""Positional reads from a byte stream without loading it all into memory. Runs on executors."""

import re
from collections.abc import Callable, Iterable


class ByteWindow:
    """A sliding buffer over a stream of ``chunks``, holding the bytes from ``start`` to ``end``.

    The optional ``tap`` callback receives the position and content of each released byte range.
    """

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = iter(chunks)
        self._held = bytearray()
        self.start = self.end = 0
        self.tap: Callable[[int, bytes], None] | None = None

    def read(self, position: int, size: int) -> bytes:
        """Read ``size`` bytes at ``position``, or fewer if the stream ends first."""
        while self.end < position + size and self._grow():
            pass
        offset = position - self.start
        return bytes(memoryview(self._held)[offset : offset + size])

    def find(self, byte_pattern: re.Pattern, position: int, limit: int) -> int | None:
        """Return the next matching byte's position, or None if reads hit EOF or ``limit`` first."""
        while not (match := byte_pattern.search(self._held, position - self.start)):
            position = self.end
            if self.end >= limit or not self._grow():
                return None
        return self.start + match.start()

    def skip_to(self, pattern: re.Pattern, max_match_length: int, position: int) -> int:
        """Return the position of the next match or EOF, releasing bytes while scanning."""
        while not (match := pattern.search(self._held, max(position - self.start, 0))):
            self.release(self.end - max_match_length)
            if not self._grow():
                return self.end
        return self.start + match.start()

    def release(self, position: int) -> None:
        """Discard buffered bytes before ``position``. The stream must have been read that far."""
        if (size := position - self.start) > 0:
            if self.tap:
                self.tap(self.start, self.read(self.start, size))
            del self._held[:size]
            self.start = position

    def _grow(self) -> bool:
        chunk = next(self._pieces, None)
        if chunk is not None:
            self._held += chunk
            self.end += len(chunk)
        return chunk is not None
