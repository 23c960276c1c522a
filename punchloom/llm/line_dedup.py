"""Corpus-wide line deduplication, by exact match or within a small edit distance.

Segment hashes are counted first, so text is shuffled only for lines with a repeated segment. Exact
duplicates among those are found by comparing text. Distinct lines that share a segment are passed
to ``segment_join``. Only built-in Spark functions are used.

Lines are split on line feeds, may be of any length and are trimmed of spaces, tabs and carriage
returns before comparison. Blank lines are always kept. A null text stays null and has no lines.
Documents are ordered by id, nulls last. Rows with the same id and text count as one document and
get identical results. Other columns are ignored, regardless of name. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import expr_columns, named
from punchloom.llm.documents import with_document_key
from punchloom.llm.segment_join import (
    LineMatch,
    find_later_near_duplicates,
    matching_pairs,
    partitioned,
)
from punchloom.operators.sieve import BloomFilter, sparse_join
from punchloom.operators.skew import join_summary
from punchloom.sources.workspace import materialize


def dedup_lines(
    docs: DataFrame,
    match: LineMatch = LineMatch(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, deduplicated ``text``, ``n_lines`` and ``removed_lines``.

    A line is removed if it matches any earlier line in the same or an earlier document, even if
    that line is itself removed. ``removed_lines`` holds their sorted, zero-based line numbers.
    """
    documents = with_document_key(docs, id_col, text_col).select("origin", "text")
    exact_duplicates, segments = _find_duplicates_and_candidates(
        _explode_lines(documents), match
    )
    duplicate_positions = exact_duplicates.union(
        find_later_near_duplicates(segments, match)
    )
    removed = duplicate_positions.groupBy("place.origin").agg(
        *named(removed_lines="sort_array(collect_set(place.number))")
    )
    kept_indices = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    return (
        sparse_join(documents, materialize(removed), "origin", "left")
        .withColumns(expr_columns(lines=r"split(text, '\n')"))
        .select(
            F.col("origin.id").alias(id_col),
            *named(
                text=rf"coalesce(array_join(transform({kept_indices}, at -> lines[at]), '\n'), text)",
                n_lines="coalesce(array_size(lines), 0)",
                removed_lines="coalesce(removed_lines, array())",
            ),
        )
    )


def similar_lines(
    docs: DataFrame,
    match: LineMatch = LineMatch(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each matching pair of distinct lines once, as ``shorter``, ``longer`` and ``edits``."""
    _, segments = _find_duplicates_and_candidates(
        _explode_lines(with_document_key(docs, id_col, text_col)), match
    )
    return matching_pairs(segments, match)


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its position, ``place``, which sorts in corpus order."""
    return (
        documents.selectExpr(
            "origin", r"posexplode_outer(split(text, '\n')) AS (number, raw)"
        )
        .select(*named(place="struct(origin, number)", line=r"btrim(raw, ' \t\r')"))
        .filter("line != ''")
    )


def _find_duplicates_and_candidates(
    lines: DataFrame, match: LineMatch
) -> tuple[DataFrame, DataFrame]:
    """Return the positions of later exact duplicates and the shared segments of first occurrences."""

    def explode_segments(df: DataFrame) -> DataFrame:
        unsegmented = df.withColumns(expr_columns(segment="0L", indexed="true"))
        return partitioned(unsegmented, "line", match.max_edits, match.min_length)

    lines = lines.withColumns(expr_columns(line_hash="xxhash64(line)"))
    hashes = materialize(
        explode_segments(lines).select("line_hash", "segment", "indexed")
    )
    segment_aggs = named(
        recurs="bool_or(indexed) AND count(*) > 1",
        varies="min(line_hash) < max(line_hash)",
    )
    shared_segments = materialize(
        hashes.groupBy("segment").agg(*segment_aggs).filter("recurs")
    )

    # Short lines bypass the filter: they have no segments and are barely larger than a hash.
    bloom_filter = BloomFilter(
        BloomFilter(shared_segments, "segment").passing(hashes), "line_hash"
    )
    is_short = f"length(left(line, {match.min_length})) < {match.min_length}"
    candidates = bloom_filter.flagged(lines, "recurs").filter(f"recurs OR {is_short}")
    candidates = materialize(candidates.select("place", "line"))
    first_occurrences = materialize(
        candidates.groupBy("line").agg(*named(first="min(place)"))
    )

    duplicates = (
        join_summary(candidates, first_occurrences, ["line"])
        .filter("place > first")
        .select("place")
    )
    segments = explode_segments(first_occurrences.withColumnRenamed("first", "place"))
    return duplicates, BloomFilter(shared_segments.filter("varies"), "segment").passing(
        segments
    )
