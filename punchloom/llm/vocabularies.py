"""A common interface to public tokenizers that maps a text to the character span of each token."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

import numpy as np

# Returns an array with one ``(start, end)`` row per token, in code points, with an exclusive end.
SpanEncoder = Callable[[str], np.ndarray]

# Pre-tokenization pattern that GPT-2-style byte-level BPE tokenizers apply before merging.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# That pattern treats a whitespace run as one pre-token, minus its last character if text follows.
# Very long runs overflow the stack of tiktoken's regex engine, so they are split out beforehand.
# Unlike Unicode, Python also treats four separator control characters as whitespace.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
LONG_RUN = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file. Its ``content`` is shipped with tasks, so executors need no local copy."""

    suffix: str
    content: bytes = field(repr=False)
    pattern: str = BYTE_BPE_PATTERN

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, pattern: str = BYTE_BPE_PATTERN
    ) -> "Vocabulary":
        """Read a ``.tiktoken``, ``.json`` or ``.model`` file; only ``.tiktoken`` uses ``pattern``.

        ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _ENCODERS:
            raise ValueError(f"{name} is not one of {', '.join(_ENCODERS)}")
        if not path.is_file():
            raise FileNotFoundError(
                f"No tokenizer at {path}; give its folder or set TOKENIZER_DIR"
            )
        return cls(path.suffix, path.read_bytes(), pattern)

    def encoder(self) -> SpanEncoder:
        """Build an encoder that adds no special tokens and treats any in the input as plain text."""
        return _ENCODERS[self.suffix](self)


def _load_tiktoken_encoder(vocabulary: Vocabulary) -> SpanEncoder:
    import tiktoken

    lines = map(bytes.split, vocabulary.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    token_byte_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    token_byte_lengths[list(ranks.values())] = list(map(len, ranks))
    long_run_regex = re.compile(
        rf"(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}{{{LONG_RUN},}}(?={_WHITESPACE_PATTERN}|\Z)"
    )

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def iter_chunks(text: str) -> Iterator[tuple[str, str]]:
        """Yield chunks split at pre-token boundaries, each with its pre-tokenization pattern."""
        start = 0
        may_overflow = len(text) >= LONG_RUN and vocabulary.pattern == BYTE_BPE_PATTERN
        for run in long_run_regex.finditer(text) if may_overflow else ():
            yield from (
                (text[start : run.start()], vocabulary.pattern),
                (run[0], r"\s+"),
            )
            start = run.end()
        yield text[start:], vocabulary.pattern

    def encode(text: str) -> np.ndarray:
        tokens = [
            get_encoding(pattern).encode_to_numpy(chunk)
            for chunk, pattern in iter_chunks(text)
        ]
        lengths = token_byte_lengths[np.concatenate(tokens)]
        ends = np.cumsum(lengths)
        return _byte_to_char_spans(text, np.column_stack([ends - lengths, ends]))

    return encode


def _load_huggingface_encoder(vocabulary: Vocabulary) -> SpanEncoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: _to_span_array(
        tokenizer.encode(text, add_special_tokens=False).offsets
    )


def _load_sentencepiece_encoder(vocabulary: Vocabulary) -> SpanEncoder:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=vocabulary.content)
    return lambda text: _to_span_array(
        processor.encode(text, out_type="offset_mapping")["offsets"]
    )


def _to_span_array(pairs: list[tuple[int, int]]) -> np.ndarray:
    return np.array(pairs, np.int64).reshape(-1, 2)


def _byte_to_char_spans(text: str, byte_spans: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte spans to character spans, including partially covered characters."""
    if text.isascii():
        return byte_spans
    cumulative_chars = np.cumsum(
        np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10, dtype=np.int32
    )
    return np.column_stack(
        [cumulative_chars[byte_spans[:, 0]] - 1, cumulative_chars[byte_spans[:, 1] - 1]]
    )


_ENCODERS = {
    ".tiktoken": _load_tiktoken_encoder,
    ".json": _load_huggingface_encoder,
    ".model": _load_sentencepiece_encoder,
}
