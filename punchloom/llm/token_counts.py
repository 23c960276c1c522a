"""Count tokens per document and attribute them to sections or fields.

Encoding sections separately gives incorrect totals, since tokens merge across section boundaries.
Instead, each document is encoded once, as a model will see it. Token character spans are then
joined with section spans, and an :class:`AttributionRule` allocates tokens that cross a boundary.
Documents are independent, so no shuffle is needed.

Texts are never truncated, and a null text has no tokens. Null sections and sections with a null
length are skipped. Sections are clipped to the text, and overlapping characters go to the section
that starts first. Duplicate rows produce duplicate results, and empty input produces empty output.
Other columns are passed through, except that an existing column with the output name is replaced.
"""

from collections.abc import Iterator, Sequence
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from punchloom.llm.vocabularies import Vocabulary

_SECTION_FIELDS = {
    "name": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "tokens": pa.float64(),
}
_TOKEN_COUNTS_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_crossing": pa.int64(),
        "outside_tokens": pa.float64(),
        "sections": pa.list_(pa.struct(_SECTION_FIELDS)),
    }
)


class AttributionRule(Enum):
    """How to allocate a token that spans multiple sections. Tokens in no section count as outside."""

    FIRST = "the first of them"
    LARGEST_OVERLAP = (
        "the one with most of its characters; the first of these if they tie"
    )
    PROPORTIONAL = "each a fraction, by its share of the characters"


def line_sections(text: Column | str) -> Column:
    """Build one section per line, including its newline, named by its zero-based line number."""
    lines = F.split(text, "\n")
    return F.transform(
        lines, lambda line, index: _section_struct(index, F.length(line) + 1)
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Return ``fields`` joined by ``separator``, and one section per field. Nulls count as empty."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        sections.append(_section_struct(F.lit(name), F.length(value), start))
        start = start + F.length(value) + len(separator)
    return F.concat_ws(separator, *values), F.array(*sections)


def _section_struct(
    name: Column, length: Column, start: Column | None = None
) -> Column:
    start = F.lit(None) if start is None else start
    return F.struct(
        name.cast("string").alias("name"),
        start.cast("int").alias("start"),
        length.alias("length"),
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: Column | str = "text",
    sections: Column | None = None,
    *,
    rule: AttributionRule = AttributionRule.LARGEST_OVERLAP,
    output_col: str = "token_counts",
) -> DataFrame:
    """Add a struct column of ``n_tokens``, ``n_crossing``, ``outside_tokens`` and ``sections``.

    The ``sections`` argument is an array of ``name``, ``start`` and ``length`` in code points, and
    defaults to one section per line. A section with a null start follows the previous one. Each
    output section has ``name``, ``start``, ``end`` and ``tokens``; these token counts plus
    ``outside_tokens`` sum to ``n_tokens``. ``n_crossing`` is the number of tokens that span
    multiple sections and were allocated by ``rule``.
    """

    @F.arrow_udf(from_arrow_type(_TOKEN_COUNTS_TYPE))
    def count_tokens_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encode = vocabulary.encoder()

        def count_document_tokens(text: str, sections: list[dict | None]) -> tuple:
            names, section_spans = _normalize_sections(sections, len(text))
            token_spans = encode(text)
            token_counts, n_crossing, n_outside = attribute_tokens(
                token_spans, section_spans, rule
            )
            return (
                len(token_spans),
                n_crossing,
                n_outside,
                list(zip(names, *section_spans.T, token_counts)),
            )

        for texts, section_lists in batches:
            pairs = zip(texts, section_lists)
            yield pa.array(
                [
                    count_document_tokens(t.as_py() or "", s.as_py() or [])
                    for t, s in pairs
                ],
                _TOKEN_COUNTS_TYPE,
            )

    sections_col = line_sections(text) if sections is None else sections
    return docs.withColumn(output_col, count_tokens_udf(text, sections_col))


def _normalize_sections(
    sections: list[dict | None], text_length: int
) -> tuple[list[str], np.ndarray]:
    """Return section names and their sorted, clipped, non-overlapping ``(start, end)`` spans."""
    resolved, end = [], 0
    for section in sections:
        if section is not None and section["length"] is not None:
            start = end if section["start"] is None else section["start"]
            end = start + section["length"]
            resolved.append((start, end, section["name"]))
    resolved.sort(key=lambda section: section[0])
    spans = np.array([section[:2] for section in resolved], np.int64).clip(
        0, text_length
    )
    return [name for *_, name in resolved], np.maximum.accumulate(
        spans.ravel()
    ).reshape(-1, 2)


def attribute_tokens(
    spans: np.ndarray, sections: np.ndarray, rule: AttributionRule
) -> tuple[np.ndarray, int, float]:
    """Count the tokens in each section, those spanning multiple sections, and those in none.

    Both arrays have ``(start, end)`` rows; ``sections`` must be sorted and non-overlapping. A
    zero-width token is treated as covering the character at its start.
    """
    non_empty = np.flatnonzero(sections[:, 1] > sections[:, 0])
    section_starts, section_ends = sections[non_empty].T
    starts = spans[:, 0]
    ends = np.maximum(spans[:, 1], spans[:, 0] + 1)
    # Interval join: each token overlaps the sections in the half-open range [first, stop).
    first = np.searchsorted(section_ends, starts, "right")
    stop = np.searchsorted(section_starts, ends, "left")
    sections_per_token = stop - first
    token_counts = np.bincount(
        non_empty[first[sections_per_token == 1]], minlength=len(sections)
    ).astype(float)
    crossing_tokens = np.flatnonzero(sections_per_token > 1)
    for token in crossing_tokens:
        spanned = slice(first[token], stop[token])
        overlaps = section_ends[spanned].clip(max=ends[token]) - section_starts[
            spanned
        ].clip(min=starts[token])
        if rule is AttributionRule.PROPORTIONAL:
            token_counts[non_empty[spanned]] += overlaps / overlaps.sum()
        else:
            token_counts[
                non_empty[spanned][
                    0 if rule is AttributionRule.FIRST else overlaps.argmax()
                ]
            ] += 1
    return (
        token_counts,
        crossing_tokens.size,
        float(np.count_nonzero(sections_per_token < 1)),
    )
