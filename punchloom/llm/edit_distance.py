"""Banded, bit-parallel edit distance up to a threshold, implemented as a Spark expression.

This is the diagonal form of Myers' algorithm from Hyyrö, "A Bit-Vector Algorithm for Computing
Levenshtein and Damerau Edit Distances" (2003). One 64-bit word encodes a column of the band as
deltas between adjacent cells, and a few bitwise operations advance it by one character.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band has 2 * max_edits + 1 diagonals, and adding two of its bit vectors must not overflow.
MAX_SUPPORTED_EDITS = 30


def banded_edit_distance(shorter: Column, longer: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds ``max_edits``.

    The result is also null if either text is null or if ``shorter`` is longer than ``longer``.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must be within 0 to {MAX_SUPPORTED_EDITS}")
    texts = F.array(shorter, longer)
    # Stripping the common prefix and suffix preserves the distance, as does reversing both texts.
    trimmed = _strip_common_prefix(F.transform(_strip_common_prefix(texts), F.reverse))
    distance = _let(
        trimmed, lambda pair: _bounded_distance(pair[0], pair[1], max_edits)
    )
    distance_or_null = _let(distance, lambda edits: F.when(edits <= max_edits, edits))
    return F.when(
        (F.length(longer) - F.length(shorter)).between(0, max_edits), distance_or_null
    )


def sketch(text: Column) -> Column:
    """Return a 64-bit sketch in which each character bigram of ``text`` toggles one bit."""

    def hash_bigrams(utf32: Column) -> Column:
        def toggle_bit(bits: Column, start: Column) -> Column:
            bigram_hash = F.hash(utf32.substr(start, F.lit(8)))
            return bits.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bigram_hash)
            )

        starts = F.sequence(F.lit(1), F.length(utf32) + 1, F.lit(4))
        return F.aggregate(starts, F.lit(0).cast("long"), toggle_bit)

    # UTF-32 uses four bytes per character, so a bigram can be indexed without scanning the text.
    return _let(F.encode(F.make_valid_utf8(text), "UTF-32"), hash_bigrams)


def may_be_within_distance(
    left_sketch: Column, right_sketch: Column, max_edits: int
) -> Column:
    """Check whether two sketched texts could be within ``max_edits`` of each other.

    There are no false negatives: an edit removes at most two bigrams and adds at most two.
    """
    return F.bit_count(left_sketch.bitwiseXOR(right_sketch)) <= 4 * max_edits


def common_prefix_length(left: Column, right: Column) -> Column:
    """Find the common prefix length by binary search. Overestimates it for identical texts."""

    def extend_prefix(length: Column, exponent: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), exponent)
        is_match = left.substr(length + 1, step) == right.substr(length + 1, step)
        return F.when(is_match, length + step).otherwise(length)

    exponents = F.sequence(F.log2(F.octet_length(left) + 1).cast("int"), F.lit(0))
    return F.aggregate(exponents, F.lit(0), extend_prefix)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; Spark skips subexpression elimination in lambdas."""
    return F.transform(F.array(value), body)[0]


def _strip_common_prefix(texts: Column) -> Column:
    """Remove the common prefix from an array of two texts."""

    def strip(pair: Column) -> Column:
        return _let(
            common_prefix_length(pair[0], pair[1]),
            lambda length: F.transform(pair, lambda text: F.substr(text, length + 1)),
        )

    return _let(texts, strip)


def _bounded_distance(shorter: Column, longer: Column, max_edits: int) -> Column:
    """Return the exact distance if it is at most ``max_edits``, or else some value above that.

    Bit vectors use the paper's notation: ``vp`` and ``vn`` mark positive and negative vertical
    deltas, ``hp`` positive horizontal deltas, and ``d0`` zero diagonal deltas.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1

    def scan_columns(texts: Column) -> Column:
        columns = texts["columns"]
        rows = texts["rows"]
        length_diff = texts["gap"]

        def build_match_mask(column: Column) -> Column:
            """Set bit ``k`` if the character matches the one on diagonal ``k - max_edits``."""
            offsets = range(-max_edits, max_edits + 1)
            matches = [
                F.get(rows, column + offset) == columns[column] for offset in offsets
            ]
            bits = [
                F.when(is_match, 1 << k).otherwise(0)
                for k, is_match in enumerate(matches)
            ]
            return _bitwise_or(*(bit.cast("long") for bit in bits))

        def advance(state: Column, column: Column) -> Column:
            vp = state["rises"]
            vn = state["falls"]
            edits = state["edits"]

            def compute_d0(match_mask: Column) -> Column:
                return _bitwise_or(
                    (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp), match_mask, vn
                )

            def compute_next_state(d0: Column) -> Column:
                hp = _bitwise_or(vn, F.bitwise_not(_bitwise_or(d0, vp)))
                shifted_d0 = F.shiftright(d0.bitwiseAND(band_mask), 1)
                next_vp = _bitwise_or(
                    d0.bitwiseAND(vp), F.bitwise_not(_bitwise_or(shifted_d0, hp))
                )
                return _column_state(
                    next_vp.bitwiseAND(band_mask),
                    shifted_d0.bitwiseAND(hp),
                    edits + 1 - F.bit_get(d0, length_diff + max_edits),
                )

            updated_state = _let(
                _let(build_match_mask(column), compute_d0), compute_next_state
            )
            return F.when(edits > max_edits, state).otherwise(updated_state)

        # `edits` tracks the diagonal that ends in the last cell; it never decreases.
        initial = _column_state(
            F.lit(band_mask >> max_edits << max_edits), F.lit(0), length_diff
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(columns) - 1), initial, advance)[
            "edits"
        ]

    characters = F.struct(
        F.split(shorter, "").alias("columns"),
        F.split(longer, "").alias("rows"),
        (F.length(longer) - F.length(shorter)).alias("gap"),
    )
    return F.when(shorter == "", F.length(longer)).otherwise(
        _let(characters, scan_columns)
    )


def _column_state(vp: Column, vn: Column, edits: Column) -> Column:
    """Build a column's state. ``vp`` and ``vn`` mark cells at +1 and -1 from the cell above."""
    return F.struct(
        vp.cast("long").alias("rises"),
        vn.cast("long").alias("falls"),
        edits.alias("edits"),
    )


def _bitwise_or(*masks: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
