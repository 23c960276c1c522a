"""Edit-distance self-join that finds near-duplicate lines without comparing all similar pairs.

This is a segment-partition join (Li et al., "Pass-Join", 2011). Each line is split into
``max_edits + 1`` segments, so at least one appears unchanged in any matching line. Segments are
indexed by length bucket and segment number. Each line probes the buckets of equal-length or shorter
lines, using the substrings at the few offsets to which the edits could have shifted each segment.

Millions of templated lines can share a segment, so the join is recursive. If two lines match and a
segment is unchanged, their *remainders* after removing that segment also match. For an oversized
group, the shared segment and the common prefix and suffix are therefore removed, and the remainders
are segmented again until the groups are small. A bit-count filter then prunes most pairs, and the
remaining candidates are verified in the join condition (see ``edit_distance``). Only built-in Spark
functions are used.

Each join row holds a ``line``, its position (``place``), its remainder (``rest``) and a segment
hash used as the join key (``segment``). ``indexed`` is true if the segment is the line's own rather
than only a probe. ``seeking`` is true while the row is active, i.e. still searching for matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import expr_columns, named
from punchloom.llm.edit_distance import (
    banded_edit_distance,
    common_prefix_length,
    may_be_within_distance,
    sketch,
)
from punchloom.operators.skew import join_summary
from punchloom.sources.workspace import materialize

_SEGMENT_COLUMNS = ("segment", "place", "line", "rest", "indexed", "seeking")
# The cost of fully splitting a remainder is roughly quadratic in its length, in units of this value.
_SHORT_REMAINDER_LENGTH = 24


@dataclass(frozen=True)
class LineMatch:
    """Lines match if equal, or if within ``max_edits`` and both at least ``min_length`` long.

    In shorter lines, one or two edits can change the meaning, as in "Yes." and "Yet.".

    ``crowd_size`` and ``block_size`` only affect performance. A group is split again if it has more
    than ``crowd_size`` active rows; this threshold scales up for long remainders. ``block_size`` is
    the expected number of lines that one task holds for a group.
    """

    max_edits: int = 2
    min_length: int = 20
    crowd_size: int = 100
    block_size: int = 1000

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edits < self.min_length
            or min(self.crowd_size, self.block_size) < 1
        ):
            raise ValueError(
                "0 <= max_edits < min_length and positive sizes are required"
            )


def partitioned(
    rows: DataFrame, text: str, max_edits: int, min_length: int = 0
) -> DataFrame:
    """Explode each row into one row per probe segment of ``text``, scoped to its current ``segment``.

    The new segment spans ``width`` characters from ``start``. Texts with the same segment width,
    truncated to four significant bits, form a length bucket. The last segment covers the remaining
    text and is looked up by its suffix. Texts too short to split share one zero-width segment.
    """

    def width_expr(length: str) -> str:
        raw_width = f"int(greatest({length}, {min_length}) div {max_edits + 1})"
        dropped_bits = f"greatest(length(bin({raw_width})) - 4, 0)"
        return f"shiftleft(shiftright({raw_width}, {dropped_bits}), {dropped_bits})"

    # Some unchanged segment n has at most n edits before it and at most `max_edits - n` after it.
    probes = [
        f"({number}, {number} * width + {shift} + 1, {shift} = 0)"
        for number in range(max_edits)
        for shift in range(-min(number, max_edits - number), number + 1)
    ]
    probes.append(f"({max_edits}, length - width + 1, true)")
    widths = ", ".join(
        width_expr(f"length - {deletions}") for deletions in range(max_edits + 1)
    )
    return (
        rows.withColumns(expr_columns(length=f"length({text})"))
        .withColumns(expr_columns(own_width=width_expr("length")))
        .selectExpr("*", f"explode_outer(array_distinct(array({widths}))) AS width")
        .filter(f"length >= {min_length}")
        .selectExpr(
            "*",
            f"inline_outer(array({', '.join(probes)})) AS (number, start, in_place)",
        )
        .filter("width > 0 OR number = 0")
        .withColumns(
            expr_columns(
                segment=f"xxhash64(segment, width, number, substr({text}, start, width))",
                indexed="indexed AND in_place AND width = own_width",
            )
        )
        .select(*rows.columns, "start", "width")
    )


def find_later_near_duplicates(segments: DataFrame, match: LineMatch) -> DataFrame:
    """Return the ``place`` of each near-duplicate of an earlier line. Positions may repeat.

    ``segments`` is the output of :func:`partitioned` on distinct lines. The semi-join stops at a
    line's first match and never emits the pairs.
    """
    candidate_dfs, resolved_dfs = zip(
        *_iter_candidate_levels(segments, match, settle=True)
    )
    left, right, is_candidate = _meeting(reduce(DataFrame.union, candidate_dfs), match)
    duplicates = left.join(
        right, is_candidate & _is_later_near_duplicate("own", "other", match), "semi"
    ).select("place")
    return reduce(DataFrame.union, filter(None, resolved_dfs), duplicates)


def matching_pairs(segments: DataFrame, match: LineMatch) -> DataFrame:
    """Return the distinct pairs of matching lines as ``shorter``, ``longer`` and ``edits``."""
    candidate_dfs, _ = zip(*_iter_candidate_levels(segments, match, settle=False))
    left, right, is_candidate = _meeting(reduce(DataFrame.union, candidate_dfs), match)
    in_order = F.expr("(length(own.line), own.line) < (length(other.line), other.line)")
    edits = banded_edit_distance(
        F.col("own.line"), F.col("other.line"), match.max_edits
    )
    return (
        left.join(right, is_candidate & F.when(in_order, edits).isNotNull())
        .select(*named(shorter="own.line", longer="other.line"), edits.alias("edits"))
        .distinct()
    )


def _iter_candidate_levels(
    segments: DataFrame, match: LineMatch, settle: bool
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Yield each level's rows to compare within groups, and the positions of known near-duplicates.

    Every level shortens the remainders, so the depth is roughly logarithmic in the line length.
    """
    segments = segments.withColumns(expr_columns(rest="line", seeking="true"))
    while True:
        remainders = segments.withColumns(
            expr_columns(rest="overlay(rest, '', start, width)")
        )
        rows = materialize(remainders.select(*_SEGMENT_COLUMNS, "width"))
        groups = materialize(_candidate_group_sizes(rows))
        is_oversized = F.col("seekers") > match.crowd_size
        yield _members(rows, groups.filter(~is_oversized)).select(
            *_SEGMENT_COLUMNS, "members"
        ), None
        if groups.filter(is_oversized).isEmpty():
            return

        skewed_rows = _trim_common_affixes(_members(rows, groups.filter(is_oversized)))
        split_threshold = f"{match.crowd_size} * greatest(pow(longest_rest / {_SHORT_REMAINDER_LENGTH}, 2), 1)"
        skewed_rows = skewed_rows.withColumns(
            expr_columns(splits=f"width > 0 AND seekers > {split_threshold}")
        )
        skewed_rows = skewed_rows.select(*_SEGMENT_COLUMNS, "members", "splits")
        skewed_rows = materialize(
            _resolve_early_matches(skewed_rows, match) if settle else skewed_rows
        )
        duplicates = skewed_rows.filter("NOT seeking").select("place")
        yield skewed_rows.filter("NOT splits").select(
            *_SEGMENT_COLUMNS, "members"
        ), duplicates
        if (
            rows_to_split := skewed_rows.filter("splits").select(*_SEGMENT_COLUMNS)
        ).isEmpty():
            return
        segments = partitioned(rows_to_split, "rest", match.max_edits)


def _candidate_group_sizes(rows: DataFrame) -> DataFrame:
    """Count all rows (``members``) and active rows (``seekers``) per segment that can yield a match."""
    aggregations = named(
        members="count(*)", seekers="count_if(seeking)", indexed="bool_or(indexed)"
    )
    groups = rows.groupBy("segment").agg(*aggregations)
    return groups.filter("members > 1 AND seekers > 0 AND indexed").drop("indexed")


def _members(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return join_summary(rows, groups, ["segment"])


def _trim_common_affixes(skewed_rows: DataFrame) -> DataFrame:
    """Strip each group's common prefix and suffix from its remainders and add ``longest_rest``.

    A group's common prefix equals that of its lexicographic minimum and maximum.
    """
    min_length = F.min(F.length("rest"))
    reversed_remainder = F.reverse("rest")
    group_stats = skewed_rows.groupBy("segment").agg(
        min_length.alias("shortest"),
        F.max(F.length("rest")).alias("longest"),
        F.least(common_prefix_length(F.min("rest"), F.max("rest")), min_length).alias(
            "head"
        ),
        common_prefix_length(
            F.min(reversed_remainder), F.max(reversed_remainder)
        ).alias("tail"),
    )
    affix_lengths = materialize(
        group_stats.withColumns(expr_columns(tail="least(tail, shortest - head)"))
    )
    return _members(skewed_rows, affix_lengths).withColumns(
        expr_columns(
            rest="substr(rest, head + 1, length(rest) - head - tail)",
            longest_rest="longest - head - tail",
        )
    )


def _resolve_early_matches(skewed_rows: DataFrame, match: LineMatch) -> DataFrame:
    """Deactivate rows that match the earliest line whose remainder differs only in its suffix.

    This resolves nearly all lines that differ in a counter or timestamp, with one comparison each.
    """
    prefix_hash = f"xxhash64(segment, left(rest, length(rest) - {match.max_edits}))"
    keyed_rows = skewed_rows.withColumns(expr_columns(stem=prefix_hash))
    earliest_lines = keyed_rows.groupBy("stem").agg(
        *named(pioneer="min((place, line))", lines="count(*)")
    )
    joined = join_summary(
        keyed_rows, earliest_lines.filter("lines > 1"), ["stem"], "left"
    ).alias("own")
    is_active = F.when(
        F.col("seeking"), ~_is_later_near_duplicate("own", "pioneer", match)
    ).otherwise(False)
    return joined.withColumn("seeking", is_active).select(skewed_rows.columns)


def _is_later_near_duplicate(later: str, earlier: str, match: LineMatch) -> Column:
    """Return whether ``later`` comes after ``earlier`` and is within ``max_edits`` of it."""
    is_shorter = f"length({later}.line) < length({earlier}.line)"
    shorter = F.expr(f"if({is_shorter}, {later}.line, {earlier}.line)")
    longer = F.expr(f"if({is_shorter}, {earlier}.line, {later}.line)")
    in_order = F.expr(f"{earlier}.place < {later}.place")
    return F.when(
        in_order, banded_edit_distance(shorter, longer, match.max_edits)
    ).isNotNull()


def _meeting(rows: DataFrame, match: LineMatch) -> tuple[DataFrame, DataFrame, Column]:
    """Return active rows aliased ``own``, all rows aliased ``other``, and the candidate join condition.

    Each group is salted into blocks by line hash, and its active rows are replicated to every block.
    """
    rows = rows.select(
        *("segment", "place", "line", "indexed", "seeking"),
        sketch(F.col("rest")).alias("sketch"),
        *named(blocks=f"ceil(members / {match.block_size})"),
    )
    rows = materialize(rows)
    left = rows.filter("seeking").withColumns(
        expr_columns(block="explode_outer(sequence(0, blocks - 1))")
    )
    right = rows.withColumns(expr_columns(block="pmod(xxhash64(line), blocks)"))
    same_block = F.expr("own.segment = other.segment AND own.block = other.block")
    passes_sketch_filter = may_be_within_distance(
        F.col("own.sketch"), F.col("other.sketch"), match.max_edits
    )
    is_candidate = (
        same_block & F.expr("own.indexed OR other.indexed") & passes_sketch_filter
    )
    return left.alias("own"), right.alias("other").hint("merge"), is_candidate
