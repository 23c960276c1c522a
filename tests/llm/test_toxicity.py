import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from punchloom.llm import jobs
from punchloom.llm.label_model import LabelModel
from punchloom.llm.toxicity import (
    drop_toxic,
    fit_label_model,
    fit_logistic,
    train_toxicity_model,
)
from punchloom.llm.voters import SampleHits, rank_predictive_terms
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    prose,
    read_stored_rows,
    words,
)
from tests.support import assert_same_rows, make_local_df, collect_tuples


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(20_000) < 0.3
    accuracies = np.array([0.9, 0.8, 0.85, 0.75, 0.8])
    votes = (rng.random((len(y_true), 5)) < accuracies) == y_true[:, None]
    votes = np.column_stack([votes, votes[:, 3], votes[:, 3]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.full(len(patterns), np.nan))

    assert model.accuracies() == pytest.approx([*accuracies, 0.75, 0.75], abs=0.04)
    assert model.correlations()[3, 5] > 0.99 and abs(model.correlations()[0, 1]) < 0.1
    p_independent, p_correlated = model.posterior(
        np.array([[1, 1, 1, 0, 0, 0, 0], [0, 0, 0, 1, 1, 1, 1]])
    )
    assert p_independent > 0.5 > p_correlated


@pytest.mark.parametrize("labelled_share", [0, 0.3])
def test_label_model_trusts_low_coverage_voters_with_perfect_precision(labelled_share):
    rng = np.random.default_rng(1)
    y_true = rng.random(3_000) < 0.1
    votes = (rng.random((len(y_true), 5)) < [0.6, 0.5, 0.4, 0.9, 0]) & y_true[:, None]
    labels = np.where(rng.random(len(y_true)) < labelled_share, y_true, np.nan)

    model = LabelModel.fit(votes.astype(int), np.ones(len(y_true)), labels)

    assert ((model.posterior(votes.astype(int)) > 0.5) == votes.any(axis=1)).all()


def test_distributed_fit_matches_local_fit_without_collecting_patterns(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    y_true = rng.random(3_000) < 0.3
    votes = ((rng.random((len(y_true), 30)) < 0.85) == y_true[:, None]).astype(int)
    labels = np.where(rng.random(len(y_true)) < 0.1, y_true, np.nan)
    vote_indices = [np.flatnonzero(row).tolist() for row in votes]
    nullable_labels = [
        None if math.isnan(label) else label for label in labels.tolist()
    ]
    votes_df = make_local_df(
        spark,
        list(zip(vote_indices, nullable_labels)),
        "votes array<int>, label double",
    )
    monkeypatch.setattr(
        type(votes_df), "collect", lambda _: pytest.fail("patterns were fetched")
    )

    distributed_model = fit_label_model(votes_df, ballots=30, block_patterns=100)

    local_model = LabelModel.fit(votes, np.ones(len(votes)), labels)
    assert distributed_model.parents.tolist() == local_model.parents.tolist()
    np.testing.assert_allclose(
        distributed_model.pair_counts, local_model.pair_counts, atol=1e-6
    )


def test_learns_stem_from_few_labels_and_detects_it_at_any_position(spark):
    # The abusive text is synthetic: an insult from the built-in lexicon and words with a made-up stem.
    rng = random.Random(4)
    rows = [(n, prose(40, n)) for n in range(300)]
    rows += [(n, f"{prose(30, n)} idiot") for n in range(300, 330)]
    rows += [
        (n, f"{prose(30, n)} grobn{rng.choice(words(50, 0))}") for n in range(330, 370)
    ]
    labels = [(n, int(n >= 300)) for n in range(0, 370, 3)]
    labels += [(1, None), (None, 1), (3, 0), (-1, 1)]
    labels = make_local_df(spark, labels, "doc_id long, toxic int")
    model = train_toxicity_model(documents(spark, rows + EDGE_CASE_DOCS), labels)

    clean = [*EDGE_CASE_DOCS, (1, prose(100_000, "clean")), (2, "an idiom")]
    toxic = [(3, f"{prose(100_000, 'clean')} IDIOT!"), (4, "«Grobnish»")]
    filtered_df = drop_toxic(documents(spark, clean + toxic), model, jobs.THRESHOLD)
    assert_same_rows(
        collect_tuples(filtered_df),
        [(*row, None, *CONFLICTING_COLUMNS) for row in clean],
    )


def test_predicts_held_out_labels(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "toxic"))
    scored = jobs.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    scored = [row for row in scored if row.held_out]
    eval_pairs = [
        (row.predicted, labels[row.doc_id]) for row in scored if row.doc_id in labels
    ]
    y_pred, y_true = np.array(eval_pairs).T
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) > 0.8


def test_predictive_term_list_is_not_truncated(spark):
    positive_text = " ".join(f"w{n:05d}" for n in range(6_000))
    rows = [
        (f"{positive_text} both", 1.0),
        (f"{positive_text} both once", 1.0),
        ("both", 0.0),
        ("Both!", 0.0),
    ]
    terms = rank_predictive_terms(
        make_local_df(spark, rows, "text string, label double")
    )
    expected = {
        f" {word} "[:length]
        for word in positive_text.split()
        for length in (5, 6, 7, 8)
    }
    assert sorted(terms) == sorted(expected)


def test_logistic_fit_can_select_last_of_many_features():
    labels = np.repeat([1.0, 0.0], 200)
    num_features = 50_000
    hits = [
        [*range(n % 100, num_features - 1, 100), *[num_features - 1] * (n < 200)]
        for n in range(400)
    ]
    weights, _ = fit_logistic(
        SampleHits.of(labels, pa.array(hits)), np.full(num_features, 2.0)
    )
    assert np.flatnonzero(weights.any(axis=1)).tolist() == [num_features - 1]


def test_scores_match_reference_term_lookup(spark, sample_dir):
    model = jobs.toxicity_model(spark, sample_dir)

    def find_matching_words(terms: frozenset[str], normalized: str) -> set[str]:
        patterns = (f"(?=({term[:-1]}(?={term[-1]})[^ ]*))" for term in terms)
        return {
            word for pattern in patterns for word in re.findall(pattern, normalized)
        }

    def reference_score(text: str) -> float:
        normalized = " " + re.sub(r"[^\w ]", " ", text.lower()) + " "
        lexicon_hits = [
            len(find_matching_words(lexicon, normalized))
            for lexicon in model.features.lexicons.values()
        ]
        pattern_hits = [
            bool(re.search(pattern, text))
            for pattern in model.features.patterns.values()
        ]
        weighted_sum = sum(
            weight * (hits >= min_hits)
            for hits, weights in zip(
                lexicon_hits + pattern_hits, model.weights, strict=True
            )
            for min_hits, weight in zip((1, 2, 3, 5), weights)
        )
        return 1 / (1 + math.exp(-model.bias - weighted_sum))

    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text") + EDGE_CASE_DOCS
    for text, score in collect_tuples(
        documents(spark, rows).select("text", model.score("text"))
    ):
        assert score == pytest.approx(reference_score(text or ""))
