import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from punchloom.llm.batches import byte_slices
from punchloom.llm.fill_in_middle import (
    CHARACTER_PATTERN,
    LINE_PATTERN,
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_DOCS, documents, prose
from tests.support import assert_same_rows, collect_tuples

TEXT_FRAGMENTS = [
    "<",
    ">",
    "P",
    "S>",
    "<M",
    "word",
    " ",
    "\n",
    "\r\n",
    "é",
    "😀",
    "\0",
    "ÿ",
    "\\0",
    "|",
]
SETTINGS = {
    "tokens": InfillingConfig(),
    "characters": InfillingConfig(
        CHARACTER_PATTERN, percent=100, spm_percent=50, seed=7
    ),
    "lines": InfillingConfig(
        LINE_PATTERN, percent=50, sentinels=("<|pre|>", "<|mid|>", "<|suf|>")
    ),
}


def corpus() -> list[tuple]:
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)
    ]
    edge_case_texts = [prose(250_000, "long"), "x" * 1_500_000, "a <S> b", "<|mid|>"]
    return [
        *enumerate([*random_texts[:700], *edge_case_texts, *random_texts[700:]]),
        (-4, "a negative id"),
        *EDGE_CASE_DOCS,
    ]


def reference_infill(doc_id: int | None, text: str, config: InfillingConfig) -> tuple:
    units = re.findall(f"{config.unit}|[\\s\\S]+", text)
    key = f"{config.seed}:{text if doc_id is None else doc_id}"
    digest = hashlib.sha256(key.encode()).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    middle_start, middle_end = sorted(
        value % (len(units) + 1) for value in hash_values[:2]
    )
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    has_sentinel = any(sentinel in text for sentinel in config.sentinels)
    if not text or has_sentinel or hash_values[2] % 100 >= config.percent:
        return len(units), "plain", None, None, text
    fim_prefix, fim_middle, fim_suffix = config.sentinels
    if hash_values[3] % 100 < config.spm_percent:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            fim_suffix + suffix + fim_prefix + prefix + fim_middle + middle,
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        fim_prefix + prefix + fim_suffix + suffix + fim_middle + middle,
    )


@pytest.mark.together
@pytest.mark.parametrize("name", SETTINGS)
def test_examples_match_reference_and_round_trip(spark, name):
    rows, config = corpus(), SETTINGS[name]
    examples_df = fill_in_middle(documents(spark, rows), config).select(
        "doc_id", "example.*"
    )
    result_df = examples_df.withColumn(
        "restored", restore_original_text("text", "form", config)
    )
    expected = [
        (doc_id, *reference_infill(doc_id, text or "", config), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(collect_tuples(result_df), expected)


def test_form_distribution_matches_configured_rates(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'some words here' AS text"
    )
    form_counts = Counter(
        form
        for (form,) in collect_tuples(fill_in_middle(docs_df).select("example.form"))
    )
    assert form_counts == pytest.approx(
        {"plain": 2_000, "spm": 3_600, "psm": 14_400}, rel=0.06
    )


def test_preserves_other_columns_and_replaces_invalid_utf8(spark):
    docs_df = documents(spark, [(1, None)]).selectExpr(
        "* EXCEPT (text)", "string(X'61FF62') AS text"
    )
    result_df = fill_in_middle(docs_df, InfillingConfig(percent=0), output_col="label")
    assert result_df.columns == ["doc_id", "source", *CONFLICTING_COLUMNS, "text"]
    assert result_df.select("label.units", "label.text").first() == (3, "a�b")


@pytest.mark.parametrize(
    "sentinels", [("a", "ab", "c"), ("|p|", "|m|", "|s|"), ("", "m", "s")]
)
def test_rejects_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="ambiguous"):
        InfillingConfig(sentinels=sentinels)


@given(st.lists(st.none() | st.binary(max_size=30)))
def test_byte_slices_cover_batch_and_split_at_size_limit(texts):
    chunks = [
        texts[row_slice] for row_slice in byte_slices(pa.array(texts, pa.binary()), 20)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(sum(len(text or b"") for text in chunk[:-1]) < 20 for chunk in chunks)
