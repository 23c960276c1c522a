"""Detect and mask credentials in a corpus.

Two kinds of span are reported. *Pattern* spans are unverified regex matches: password or token
assignments, cloud access key ids and long hex strings. *Confirmed* spans are base64 or hex
candidates that were decoded and parsed (see ``key_encodings``): private keys, signed or encrypted
tokens and HTTP Basic credentials, including the nested encodings found in configuration files.
Candidates that fail to parse are not reported, so images, checksums, certificates and documentation
placeholders produce no confirmed spans.

One RE2 search per batch prefilters the texts, and only those with a candidate are scanned in
Python. Documents are independent, so no shuffle is needed. Texts are never truncated.

A null or empty text has no secrets. Spans of different kinds may overlap or share a start offset,
and all are kept. Duplicate rows produce duplicate results, and empty input produces empty output.
Other columns are passed through, except that an existing output column is replaced.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from punchloom.llm.key_encodings import (
    from_base64,
    is_basic_auth_credentials,
    detect_key_kind,
    detect_token_kind,
)

# Maps each pattern kind to its regex and the minimum length of the secret (capture group 1).
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PATTERN_KINDS = tuple(_PATTERNS)

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
# A line break, either literal or escaped within a quoted string.
_LINE_BREAK_PATTERN = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*")
# The shortest encoded keys have 48 bytes. Matches one long line or several shorter wrapped lines.
_ENCODED_PATTERN = re.compile(
    rf"(?:(?<=\\n)|(?<!{_BASE64_CHAR})(?<!\\(?=n)))"
    rf"(?:{_BASE64_CHAR}{{101,}}+|(?P<wrapped>{_BASE64_CHAR}{{40,}}+"
    rf"(?:{_LINE_BREAK_PATTERN.pattern}{_BASE64_CHAR}{{40,100}}+(?!{_BASE64_CHAR}))*+))=*"
)
_LAST_LINE_PATTERN = re.compile(rf"{_LINE_BREAK_PATTERN.pattern}{_BASE64_CHAR}+=*")
_HEX_PATTERN = re.compile(r"(?:0x)?((?:[0-9A-Fa-f]{2})++)")
_ARMOUR_PATTERN = re.compile(
    r"-----BEGIN ([A-Z0-9 ]++)-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
# Base64 chunks between source code quotes and punctuation. A lone "+" is string concatenation.
_ARMOUR_BASE64_PATTERN = re.compile(r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{2,}+=*")
_ENCRYPTED_ARMOUR_PATTERN = re.compile(
    r"DEK-Info: [A-Z0-9-]+,((?:[0-9A-F]{16}){1,2})\b"
)
# A base64 JSON object starts with "ew" or "ey". Match at a word start or after an escape sequence.
_WEB_TOKEN_PATTERN = re.compile(
    r"(?:(?<![\w-])|(?<=\\n)|(?<=%[0-9A-F]{2}))e[wy][\w-]{14,}+(?:\.[\w-]*+){2,4}",
    re.ASCII,
)
_BASIC_AUTH_PATTERN = re.compile(r"\b(?i:basic) +([A-Za-z0-9+/]{6,}+=*)", re.ASCII)
_FLAT_JSON_PATTERN = re.compile(r"\{[^{}]*+\}")

# RE2 prefilter that matches any text in which the patterns above could find a secret.
_PREFILTER_PATTERN = "|".join(
    (
        *(pattern for pattern, _ in _PATTERNS.values()),
        rf"{_BASE64_CHAR}{{40}}|-----BEGIN |e[wy][\w-]{{14,}}\.[\w-]*\.",
        r'\b(?i:basic) +[A-Za-z0-9+/]{6}|"kty"',
    )
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "confirmed": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A secret's location as a half-open range [``start``, ``end``) of zero-based code points."""

    kind: str
    start: int
    end: int
    confirmed: bool = True


def find_secrets(
    docs: DataFrame, *, text_col: str = "text", output_col: str = "secrets"
) -> DataFrame:
    """Add a column with each text's :func:`secret_spans`. Spans never include secret values."""

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row: secret_spans(text) for row, text in _candidate_texts(texts)
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    return docs.withColumn(output_col, scan_batch(F.make_valid_utf8(text_col)))


def mask_secrets(
    docs: DataFrame,
    *,
    confirmed_only: bool = False,
    mask: str = "<secret>",
    text_col: str = "text",
) -> DataFrame:
    """Replace secrets with ``mask``, merging overlapping spans. Null texts stay null.

    For assignments, only the value is masked and the name is preserved.
    """
    find_spans = (
        _find_confirmed_spans
        if confirmed_only
        else partial(secret_spans, values_only=True)
    )

    @F.arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        masked_by_row = {
            row: _mask_spans(text, find_spans(text), mask)
            for row, text in _candidate_texts(texts)
        }
        should_replace = pa.array(
            [row in masked_by_row for row in range(len(texts))], pa.bool_()
        )
        return pc.replace_with_mask(
            texts, should_replace, pa.array(masked_by_row.values(), texts.type)
        )

    return docs.withColumn(text_col, mask_batch(F.make_valid_utf8(text_col)))


def secret_spans(text: str, values_only: bool = False) -> list[Span]:
    """Return all spans sorted by start. Ties follow ``PATTERN_KINDS``, with confirmed spans last.

    An assignment's span covers its name and value, or only the value if ``values_only`` is set.
    """
    pattern_spans = [
        Span(kind, *match.span(1 if values_only else 0), confirmed=False)
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(
        [*pattern_spans, *_find_confirmed_spans(text)], key=lambda span: span.start
    )


def _candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist()
    return ((row, texts[row].as_py()) for row in rows)


def _mask_spans(text: str, spans: Iterable[Span], mask: str) -> str:
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += text[max_end : span.start], mask
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])


def _find_confirmed_spans(text: str) -> Iterator[Span]:
    """Yield confirmed spans, skipping nested ones such as a key body inside its armoured block."""
    detectors = (
        _find_armoured_keys,
        _find_unarmoured_keys,
        _find_web_tokens,
        _find_basic_auth_credentials,
        _find_json_web_keys,
    )
    spans = (span for detector in detectors for span in detector(text))
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > max_end:
            yield span
            max_end = span.end


def _find_armoured_keys(text: str) -> Iterator[Span]:
    """Find keys in ASCII-armoured BEGIN/END blocks, classified by content rather than label."""
    for block in _ARMOUR_PATTERN.finditer(text):
        # Skip header lines, which contain a colon, and the checksum, which follows an equals sign.
        lines = (line for line in re.split(r"\n|\\[rn]", block[2]) if ":" not in line)
        decoded = from_base64("".join(_ARMOUR_BASE64_PATTERN.findall(" ".join(lines))))
        kind = detect_key_kind(decoded)
        if (
            not kind
            and decoded
            and (dek_info := _ENCRYPTED_ARMOUR_PATTERN.search(block[2]))
        ):
            # Legacy PEM encryption produces whole cipher blocks, each the size of the declared IV.
            kind = None if len(decoded) % (len(dek_info[1]) // 2) else "encrypted_key"
        if kind:
            yield Span(kind, *block.span())


def _find_unarmoured_keys(text: str) -> Iterator[Span]:
    """Find base64 or hex keys, trying each match as one wrapped key, then as one key per line."""
    for match in _ENCODED_PATTERN.finditer(text):
        last_line = match["wrapped"] and _LAST_LINE_PATTERN.match(text, match.end())
        end_offsets = (last_line.end(), match.end()) if last_line else (match.end(),)
        if full_span := _find_encoded_secret(text, match.start(), end_offsets):
            yield full_span
        elif line_breaks := list(_LINE_BREAK_PATTERN.finditer(text, *match.span())):
            line_starts = [
                match.start(),
                *(line_break.end() for line_break in line_breaks),
            ]
            line_ranges = zip(
                line_starts,
                [*(line_break.start() for line_break in line_breaks), match.end()],
            )
            yield from filter(
                None,
                (
                    _find_encoded_secret(text, start, [end])
                    for start, end in line_ranges
                ),
            )


def _find_encoded_secret(
    text: str, start: int, end_offsets: Iterable[int]
) -> Span | None:
    """Return the span of a secret encoded between ``start`` and one of ``end_offsets``, if any.

    Only the first candidate that decodes to printable text is scanned recursively. The input
    shrinks with each encoding layer, so the total time is linear at any nesting depth.
    """
    for end in end_offsets:
        encoded = _LINE_BREAK_PATTERN.sub("", text[start:end])
        hex_match = _HEX_PATTERN.fullmatch(encoded)
        decoded = bytes.fromhex(hex_match[1]) if hex_match else from_base64(encoded)
        if kind := detect_key_kind(decoded):
            return Span(kind, start, end)
        decoded_text = decoded.decode(errors="surrogateescape")
        if decoded_text and "".join(decoded_text.split()).isprintable():
            return next(
                (
                    Span(span.kind, start, end)
                    for span in _find_confirmed_spans(decoded_text)
                ),
                None,
            )
    return None


def _find_web_tokens(text: str) -> Iterator[Span]:
    position = 0
    while match := _WEB_TOKEN_PATTERN.search(text, position):
        segments = match[0].split(".")
        # The match may include trailing dots, so the token header determines the segment count.
        for token_segments in (segments[:3], segments):
            if kind := detect_token_kind(token_segments):
                yield Span(
                    kind, match.start(), match.start() + len(".".join(token_segments))
                )
                break
        position = match.start() + len(segments[0])


def _find_basic_auth_credentials(text: str) -> Iterator[Span]:
    candidates = (
        match for match in _BASIC_AUTH_PATTERN.finditer(text) if len(match[1]) % 4 == 0
    )
    return (
        Span("login", *match.span(1))
        for match in candidates
        if is_basic_auth_credentials(from_base64(match[1]))
    )


def _find_json_web_keys(text: str) -> Iterator[Span]:
    for candidate in _FLAT_JSON_PATTERN.finditer(text) if '"kty"' in text else ():
        if kind := detect_key_kind(candidate[0].encode()):
            yield Span(kind, *candidate.span())
