"""The fill-in-the-middle (FIM) transformation, used to train autoregressive models to infill.

Each text is split at two points into prefix, middle and suffix, and the middle is moved to the end
(Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022). The split
points and format are derived from a hash of the document id, so reruns and task retries produce the
same examples, and a different seed produces new ones for the next epoch.

The transformation is vectorized with Arrow compute functions: texts are split into lists of units,
the lists are flattened, each unit is assigned to a segment by its position, and the units of each
segment are regrouped and concatenated. No shuffle is required.

A null text is treated as empty and stays ``plain``, and invalid UTF-8 is replaced with U+FFFD.
Texts are never truncated. A row with a null id is seeded from its text instead. Duplicate rows get
identical results, and empty input produces an empty result. Other columns are passed through,
except that an existing column with the output name is overwritten.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from punchloom.llm.batches import byte_slices, group_into_lists

# RE2 patterns that define units. Texts are split only at unit boundaries.
TOKEN_PATTERN = r"[A-Za-z]+|[^A-Za-z]"
CHARACTER_PATTERN = r"(?s)."
LINE_PATTERN = r"[^\n]*\n"

PLAIN, PSM, SPM = "plain", "psm", "spm"
# Output order of the prefix (0), middle (1) and suffix (2) for each format.
_SEGMENT_ORDERS = {PSM: (0, 2, 1), SPM: (2, 0, 1)}

# This byte never occurs in valid UTF-8, so it is a safe delimiter for any text.
_UNIT_DELIMITER = b"\xff"

_EXAMPLE_TYPE = pa.struct(
    {
        "units": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting texts and formatting FIM examples.

    ``percent`` of the texts are transformed. Of those, ``spm_percent`` begin with the suffix (SPM)
    and the rest with the prefix (PSM). A unit ends after each match of ``unit`` and at the end of
    the text. ``sentinels`` mark the start of the prefix, middle and suffix, in that order.
    """

    unit: str = TOKEN_PATTERN
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must be within 0 to 100")
        has_substring = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        has_partial_overlap = any(
            right.startswith(left[start:])
            for left, right in product(self.sentinels, repeat=2)
            for start in range(1, len(left))
        )
        if has_substring or has_partial_overlap:
            raise ValueError(
                "sentinels that can overlap would make an example ambiguous"
            )


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "example",
) -> DataFrame:
    """Add a struct column of ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``text``.

    ``form`` is the segment order, ``psm`` or ``spm``, or else ``plain``. A text stays plain if it
    is not sampled, is empty or contains a sentinel; both lengths, measured in code points, are then
    null. If the two split points coincide, the middle is empty.
    """

    @F.arrow_udf(from_arrow_type(_EXAMPLE_TYPE))
    def apply_fim(texts: pa.Array, draws: pa.Array) -> pa.Array:
        chunks = [
            _build_examples(texts[rows], draws[rows], config)
            for rows in byte_slices(texts)
        ]
        return pa.chunked_array(chunks, _EXAMPLE_TYPE).combine_chunks()

    text = F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    key = F.coalesce(F.col(id_col).cast("string"), text)
    return docs.withColumn(
        output_col, apply_fim(text, _seeded_random_values(key, config.seed))
    )


def restore_original_text(
    text: Column | str, form: Column | str, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text using only an example's ``text`` and ``form``."""
    restored = F.when(F.equal_null(form, F.lit(PLAIN)), F.concat(text))
    for form_name, order in _SEGMENT_ORDERS.items():
        segments, remaining = {}, text
        for index in reversed(order):
            segments[index] = F.substring_index(remaining, config.sentinels[index], -1)
            remaining = F.substring_index(remaining, config.sentinels[index], 1)
        original = F.concat(*(segments[index] for index in sorted(segments)))
        restored = restored.when(F.equal_null(form, F.lit(form_name)), original)
    return restored


def _seeded_random_values(key: Column, seed: int) -> Column:
    """Derive four 32-bit values from the first 32 hex digits of the SHA-256 of ``seed:key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    names = ("one_cut", "other_cut", "chosen", "form")
    values = (
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10) for i in range(len(names))
    )
    return F.struct(
        *(value.cast("long").alias(name) for value, name in zip(values, names))
    )


def _build_examples(
    texts: pa.Array, draws: pa.StructArray, config: InfillingConfig
) -> pa.StructArray:
    texts = texts.cast(pa.string())
    split_draw_a, split_draw_b, sample_draw, form_draw = draws.flatten()
    units = _split_into_units(texts, config.unit)
    unit_counts = pc.list_value_length(units).cast(pa.int64())
    splits = [
        _remainder(draw, pc.add(unit_counts, 1))
        for draw in (split_draw_a, split_draw_b)
    ]
    segments = _pieces(
        units, pc.min_element_wise(*splits), pc.max_element_wise(*splits)
    )

    skip_conditions = [
        pc.equal(unit_counts, 0),
        pc.greater_equal(_remainder(sample_draw, 100), config.percent),
        *(pc.match_substring(texts, sentinel) for sentinel in config.sentinels),
    ]
    is_plain = reduce(pc.or_, skip_conditions)
    cases = pc.make_struct(
        is_plain, pc.less(_remainder(form_draw, 100), config.spm_percent)
    )

    def join_segments(form_name: str) -> pa.Array:
        pairs = (
            (config.sentinels[index], segments[index])
            for index in _SEGMENT_ORDERS[form_name]
        )
        return pc.binary_join_element_wise(
            *(part for pair in pairs for part in pair), ""
        )

    lengths = (pc.utf8_length(segment).cast(pa.int64()) for segment in segments[:2])
    columns = [
        unit_counts,
        pc.case_when(cases, PLAIN, SPM, PSM),
        *(pc.if_else(is_plain, None, length) for length in lengths),
        pc.case_when(cases, texts, join_segments(SPM), join_segments(PSM)),
    ]
    return pa.StructArray.from_arrays(columns, type=_EXAMPLE_TYPE)


def _split_into_units(texts: pa.Array, unit_pattern: str) -> pa.ListArray:
    """Split each text into non-empty binary units that concatenate back to the original."""
    delimited = pc.replace_substring_regex(
        texts, unit_pattern, rb"\0" + _UNIT_DELIMITER
    )
    lists = pc.split_pattern(delimited.cast(pa.binary()), _UNIT_DELIMITER)
    units = pc.list_flatten(lists)
    is_non_empty = pc.greater(pc.binary_length(units), 0)
    parent_indices = pc.list_parent_indices(lists).filter(is_non_empty)
    return group_into_lists(
        units.filter(is_non_empty), parent_indices.to_numpy(), len(texts)
    )


def _pieces(
    lists: pa.ListArray, prefix_ends: pa.Array, middle_ends: pa.Array
) -> list[pa.Array]:
    """Split each list of units into prefix, middle and suffix strings."""
    units = pc.list_flatten(lists)
    parent_indices = pc.list_parent_indices(lists)
    positions = pc.subtract(
        pa.arange(0, len(units)), lists.offsets.take(parent_indices)
    )
    in_prefix = pc.less(positions, prefix_ends.take(parent_indices))
    in_suffix = pc.greater_equal(positions, middle_ends.take(parent_indices))
    masks = (in_prefix, pc.invert(pc.or_(in_prefix, in_suffix)), in_suffix)
    segments = (
        group_into_lists(
            units.filter(mask), parent_indices.filter(mask).to_numpy(), len(lists)
        )
        for mask in masks
    )
    return [pc.binary_join(segment, b"").cast(pa.string()) for segment in segments]


def _remainder(values: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, divisor), divisor))
