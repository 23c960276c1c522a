"""Weakly supervised toxicity scoring with noisy voters, a label model and a linear classifier.

1. Voters (labelling functions) are built-in lexicons and patterns, plus lexicons mined from any
   available labels.
2. The voters are applied to all documents. From the vote pattern counts, ``label_model`` estimates
   voter accuracies and correlations, which give each document's posterior label.
3. A logistic regression on word, stem and voter hits is trained on these soft labels. It learns
   terms that no voter covers, and is the only component needed to score new text.

Hit counts are not normalized by length, so an insult has the same weight in long and short texts.
Null and empty texts both score the base rate of texts with no hits. Null labels and labels with
unknown or null ids are ignored, and conflicting labels are averaged. Without labels, only the
built-in voters are used. Duplicate rows get equal scores; each is voted on, but they count once in
a sample. Other columns are never read, regardless of name. A model trained on empty input gives
every text a low score.
"""

from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import named
from punchloom.llm.documents import with_document_key
from punchloom.llm.label_model import LabelModel, Statistic
from punchloom.llm.training import (
    hash_sample,
    aggregate_labels,
    sample_labelled_texts,
    sigmoid,
)
from punchloom.llm.voters import (
    ABUSE_VOTERS,
    SampleHits,
    Voters,
    mine_lexicons,
    rank_predictive_terms,
)
from punchloom.operators.sieve import sparse_join
from punchloom.sources.workspace import materialize

# A voter casts one vote for each threshold that its hit count reaches in a text.
_HIT_COUNT_THRESHOLDS = (1, 2, 3, 5)
_NUM_ITERATIONS = 25
_L2_PENALTY = 0.02
# L1 penalties: roughly the number of texts that a feature must explain to get a non-zero weight.
_VOTER_PENALTY, _TERM_PENALTY = 0.1, 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. ``weights`` has a row per feature and a column per hit count threshold.

    ``label_model`` describes ``voters``, each of which has two votes: one for at least one hit and
    one for multiple hits.
    """

    features: Voters
    weights: np.ndarray
    bias: float
    voters: Voters
    label_model: LabelModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that ``text``, scored as a whole, is toxic."""
        features = self.features
        weights = self.weights
        bias = self.bias

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            raw_scores = [_score_hits(hits, weights) for hits in features.hits(texts)]
            return pa.array(sigmoid(bias + np.array(raw_scores)))

        return toxicity(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    voters: Voters = ABUSE_VOTERS,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train a model on ``docs``, given binary ``labels`` for a subset of them.

    The lexicons and classifier are each fitted on a sample of at most ``max_examples`` documents,
    which bounds the data collected to the driver. All predictive terms in that sample are candidate
    features. The label model is fitted on every document.
    """
    documents = with_document_key(docs, id_col, text_col).select(
        "origin", "origin.id", "text"
    )
    known_labels = aggregate_labels(labels, id_col, label_col)
    examples = materialize(
        sample_labelled_texts(documents, known_labels, "id", max_examples)
    )
    voters = voters.with_lexicons(mine_lexicons(examples))

    hits = documents.select("origin", "id", voters.hits_in("text").alias("hits"))
    # Voter n emits vote index 2n for its first hit, and 2n + 1 for any subsequent hit.
    vote_index_expr = "(voter, i) -> 2 * voter + int(get(hits, i - 1) <=> voter)"
    vote_cols = named(votes=f"array_distinct(transform(hits, {vote_index_expr}))")
    votes = materialize(
        hits.join(known_labels, "id", "left").select("origin", "label", *vote_cols)
    )
    ballots = 2 * len(voters.names)
    label_model = fit_label_model(votes, ballots)

    @F.arrow_udf("double")
    def posterior(vote_indices: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(_build_vote_matrix(vote_indices.to_pylist(), ballots))
        )

    soft_labels = hash_sample(votes, "origin", max_examples).select(
        "origin", F.coalesce("label", posterior("votes")).alias("label")
    )
    examples = materialize(
        sample_labelled_texts(documents, soft_labels, "origin", max_examples)
    )
    features = voters.with_terms(rank_predictive_terms(examples))
    is_voter = [
        name in voters.lexicons or name in voters.patterns for name in features.names
    ]
    penalties = np.where(is_voter, _VOTER_PENALTY, _TERM_PENALTY)
    weights, bias = fit_logistic(SampleHits.collect(examples, features), penalties)
    # L1 regularization zeroes most term weights, so those terms can be skipped during scoring.
    has_weight = weights.any(axis=1)
    features = features.only(set(compress(features.names, has_weight)))
    return ToxicityModel(features, weights[has_weight], bias, voters, label_model)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged. Scoring is eager."""
    documents = with_document_key(docs, id_col, text_col)
    toxic_keys = materialize(
        documents.filter(model.score("text") >= threshold).select("origin")
    )
    return sparse_join(documents, toxic_keys.distinct(), "origin", "anti").select(
        "row.*"
    )


def _score_hits(hits: list[int], weights: np.ndarray) -> float:
    return sum(
        weights[feature, : bisect(_HIT_COUNT_THRESHOLDS, n)].sum()
        for feature, n in Counter(hits).items()
    )


def _build_vote_matrix(vote_indices: list[list[int]], ballots: int) -> np.ndarray:
    votes = np.zeros((len(vote_indices), ballots), int)
    for row, columns in enumerate(vote_indices):
        votes[row, columns] = 1
    return votes


def fit_label_model(
    votes: DataFrame, ballots: int, block_patterns: int = 10_000
) -> LabelModel:
    """Fit a label model on every row's ``votes`` (sorted vote indices) and ``label``.

    Identical vote patterns are aggregated first, which leaves few rows when there are few voters.
    Up to ``block_patterns`` patterns are collected to the driver. Above that limit, each fitting
    iteration runs a distributed aggregation instead, with the same result.
    """
    grouped = votes.groupBy("votes", *named(unknown="label IS NULL"))
    patterns = materialize(grouped.agg(*named(rows="count(*)", label="avg(label)")))

    def to_arrays(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts, labels = (
            np.array([row[key] for row in rows], float) for key in ("rows", "label")
        )
        return (
            _build_vote_matrix([row["votes"] for row in rows], ballots),
            counts,
            labels,
        )

    def aggregate_statistic(statistic: Statistic) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = statistic(*to_arrays(batch.to_pylist()))
                yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

        partial_sums = patterns.mapInArrow(
            compute_partial_sums, "cell long, value double"
        ).groupBy("cell")
        return (
            partial_sums.agg(*named(total="sum(value)"))
            .toArrow()
            .sort_by("cell")["total"]
            .to_numpy()
        )

    if patterns.count() > block_patterns:
        return LabelModel.fit_blocks(aggregate_statistic)
    return LabelModel.fit(
        *to_arrays(sorted(patterns.collect(), key=lambda pattern: pattern[:2]))
    )


def fit_logistic(sample: SampleHits, penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to soft labels by coordinate descent with an elastic-net penalty.

    Weights are non-negative, so padding a text with harmless words cannot lower its score.
    """
    labels = sample.labels
    weights = np.zeros((len(penalties), len(_HIT_COUNT_THRESHOLDS)))
    offsets = np.searchsorted(sample.voters, np.arange(len(penalties) + 1))
    threshold_masks = [sample.hits >= threshold for threshold in _HIT_COUNT_THRESHOLDS]
    l1_penalties = np.outer(penalties, np.arange(1, len(_HIT_COUNT_THRESHOLDS) + 1))
    # One pseudo-observation with a near-zero label keeps the bias finite when all labels agree.
    bias, prior_label = -3.0, 0.05
    logits = np.full(len(labels), bias)
    for _ in range(_NUM_ITERATIONS):
        # Compute all gradients in one pass, then update only the weights in the active set.
        errors = (sigmoid(logits) - labels)[sample.rows]
        gradients = [
            np.bincount(sample.voters, errors * mask, len(l1_penalties))
            for mask in threshold_masks
        ]
        for feature, level in np.argwhere(
            (weights > 0) | (np.transpose(gradients) + l1_penalties < 0)
        ):
            entries = slice(offsets[feature], offsets[feature + 1])
            rows = sample.rows[entries][threshold_masks[level][entries]]
            predicted = sigmoid(logits[rows])
            weight = weights[feature, level]
            gradient = (
                (predicted - labels[rows]).sum()
                + _L2_PENALTY * weight
                + l1_penalties[feature, level]
            )
            if weight or gradient < 0:
                curvature = (predicted * (1 - predicted)).sum() + _L2_PENALTY
                weights[feature, level] = max(
                    weight - np.clip(gradient / curvature, -1, 1), 0
                )
                logits[rows] += weights[feature, level] - weight
        predicted = sigmoid(np.append(logits, bias))
        gradient = predicted.sum() - labels.sum() - prior_label
        step = np.clip(gradient / ((predicted * (1 - predicted)).sum() + 1e-9), -1, 1)
        bias, logits = bias - step, logits - step
    return weights, float(bias)
