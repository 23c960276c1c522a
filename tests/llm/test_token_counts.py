import base64
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from punchloom.llm import jobs, vocabularies
from punchloom.llm.token_counts import (
    AttributionRule,
    attribute_tokens,
    count_tokens,
    concat_fields_with_sections,
)
from punchloom.llm.vocabularies import Vocabulary
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, read_stored_rows
from tests.support import assert_same_rows, make_local_df, collect_tuples

requires_tokenizer_files = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files"
)

TEXT = "It's <|endoftext|> naïve 😀 日本語\n\n  twice  spaced\t\n"


def reference_token_count(text: str, name: str = "byte_bpe_50k.json") -> int:
    content = Vocabulary.load(name).content
    if name.endswith(".model"):
        return len(SentencePieceProcessor(model_proto=content).encode(text))
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    return len(tokenizer.encode(text, add_special_tokens=False))


@requires_tokenizer_files
def test_tiktoken_and_huggingface_spans_match():
    tiktoken_vocab, hf_vocab = (
        Vocabulary.load(f"byte_bpe_50k.{ext}") for ext in ("tiktoken", "json")
    )
    assert tiktoken_vocab.encoder()(TEXT).tolist() == hf_vocab.encoder()(TEXT).tolist()


@requires_tokenizer_files
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_return_one_span_per_token(name):
    spans = Vocabulary.load(name).encoder()(TEXT)
    assert len(spans) == reference_token_count(TEXT, name)
    assert (np.diff(spans[:, 0]) >= 0).all() and spans.max() <= len(TEXT)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(0, 6))),
    st.lists(st.integers(0, 24), max_size=12).map(sorted),
    st.sampled_from(AttributionRule),
)
def test_attribution_matches_per_character_reference(tokens, boundaries, rule):
    sections = list(zip(boundaries[::2], boundaries[1::2]))
    section_by_pos = {
        pos: n for n, (start, end) in enumerate(sections) for pos in range(start, end)
    }
    expected = np.zeros(len(sections))
    n_crossing = 0
    n_outside = 0
    for start, width in tokens:
        overlaps = Counter(
            section_by_pos[pos]
            for pos in range(start, start + max(width, 1))
            if pos in section_by_pos
        )
        n_crossing = n_crossing + (len(overlaps) > 1)
        n_outside = n_outside + (not overlaps)
        if overlaps and rule is not AttributionRule.PROPORTIONAL:
            overlaps = Counter(
                [
                    (
                        min(overlaps)
                        if rule is AttributionRule.FIRST
                        else max(overlaps, key=overlaps.get)
                    )
                ]
            )
        for section, n_chars in overlaps.items():
            expected[section] += n_chars / overlaps.total()

    spans = np.array([(start, start + width) for start, width in tokens], int).reshape(
        -1, 2
    )
    result = attribute_tokens(spans, np.array(sections, int).reshape(-1, 2), rule)
    assert result == (pytest.approx(expected), n_crossing, n_outside)


@requires_tokenizer_files
def test_line_token_counts_sum_to_document_total(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (1, TEXT),
        (2, "\n".join(prose(50, n) for n in range(1000))),
    ]
    vocabulary = Vocabulary.load("byte_bpe_50k.tiktoken")
    result = count_tokens(documents(spark, rows), vocabulary).collect()
    assert len(result) == len(rows)
    for text, counts in ((row.text or "", row.token_counts) for row in result):
        assert (
            counts.n_tokens
            == sum(line.tokens for line in counts.sections)
            == reference_token_count(text)
        )
        assert "".join(text[line.start : line.end] for line in counts.sections) == text


@requires_tokenizer_files
def test_token_spanning_two_fields_is_attributed_to_largest_overlap(spark):
    fields_df = make_local_df(
        spark, [("in", "formation desk", None)], "a string, b string, c string"
    )
    vocabulary = Vocabulary.load("byte_bpe_50k.tiktoken")
    counts = (
        count_tokens(fields_df, vocabulary, *concat_fields_with_sections("abc", ""))
        .first()
        .token_counts
    )
    assert (counts.n_tokens, counts.n_crossing) == (2, 1)
    assert [(section.name, section.tokens) for section in counts.sections] == [
        ("a", 0),
        ("b", 2),
        ("c", 0),
    ]


@requires_tokenizer_files
@pytest.mark.parametrize(
    "text",
    [" " + "\n" * 2_000_000, "a" + " " * 2_000_000 + "b"],
    ids=["line feeds", "spaces"],
)
def test_tiktoken_and_huggingface_match_on_long_whitespace_runs(text):
    tiktoken_vocab, hf_vocab = (
        Vocabulary.load(f"byte_bpe_50k.{ext}") for ext in ("tiktoken", "json")
    )
    assert np.array_equal(tiktoken_vocab.encoder()(text), hf_vocab.encoder()(text))


@requires_tokenizer_files
def test_job_matches_huggingface_on_sample_data(spark, sample_dir):
    result = jobs.token_counts(spark, sample_dir).selectExpr(
        "doc_id", "n_tokens", "size(sections)"
    )
    encode = Vocabulary.load("byte_bpe_50k.json").encoder()
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        collect_tuples(result),
        [(n, len(encode(t)), t.count("\n") + 1) for n, t in rows],
    )


def make_tiny_vocabulary() -> Vocabulary:
    """Build a synthetic vocabulary with all 256 bytes and a few merged tokens."""
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"  ",
        b"\n\n",
        b" \n",
        b" a",
        b" ab",
    ]
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    return Vocabulary(".tiktoken", b"\n".join(lines))


@settings(deadline=None, max_examples=300)
@given(st.text(" \n\xa0\x1c\u3000ab.", max_size=30))
def test_encoding_whitespace_runs_separately_preserves_tokens(text):
    expected = make_tiny_vocabulary().encoder()(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vocabularies, "LONG_RUN", 1)
        assert make_tiny_vocabulary().encoder()(text).tolist() == expected.tolist()


def test_overwrites_existing_token_counts_column(spark):
    docs = make_local_df(
        spark, [("x ab", 7), (None, 8)], "text string, token_counts int"
    )
    result = count_tokens(docs, make_tiny_vocabulary())
    assert result.columns == docs.columns
    assert collect_tuples(result.select("token_counts.n_tokens")) == [(2,), (0,)]


def test_missing_tokenizer_error_mentions_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        Vocabulary.load("byte_bpe_50k.tiktoken")
