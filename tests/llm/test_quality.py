import math
import zlib

import numpy as np
import pytest

from punchloom.llm import jobs
from punchloom.llm.attention import GatedAttention
from punchloom.llm.passages import NUM_FEATURES, passage_features
from punchloom.llm.quality import QualityModel, train_quality_model
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, read_stored_rows
from tests.support import make_local_df, collect_tuples

# Synthetic spam for testing.
SPAM_TEXT = "BUY!! NOW$$ " * 32


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = GatedAttention.untrained(features=4)
    model.weights["head"] += rng.normal(size=model.weights["head"].shape)
    bags = [rng.normal(size=(n, 4)) for n in (1, 3, 6)]
    labels = np.array([1, 0, 0.5])

    def compute_loss() -> float:
        scores = model.scores(bags)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in model.gradients(bags, labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_attention_identifies_single_spam_passage(spark):
    def make_text(n: int) -> str:
        return f"{prose(128, n)} {SPAM_TEXT if n % 2 else prose(64, -n)} {prose(192, n + 0.5)}"

    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (9001, 0),
        (9004, None),
        (None, 1),
        (0, 1),
    ]
    model = train_quality_model(
        documents(spark, [*((n, make_text(n)) for n in range(200)), *EDGE_CASE_DOCS]),
        make_local_df(spark, labels, "doc_id long, quality int"),
        max_passages=900,
    )

    eval_rows = [
        *((n, make_text(n)) for n in range(200, 240)),
        (1, prose(100_000, 1)),
        *EDGE_CASE_DOCS,
    ]
    scores = dict(
        collect_tuples(
            documents(spark, eval_rows).select("doc_id", model.score("text"))
        )
    )
    assert [scores[n] > 0.5 for n in range(200, 240)] == [True, False] * 20
    assert scores[9001] == pytest.approx(scores[9002]) and all(
        0 <= s <= 1 for s in scores.values()
    )
    assert (
        model.network.attention(passage_features(make_text(201).encode(), 64)).argmax()
        == 2
    )


def test_predicts_held_out_labels(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    scored = jobs.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    eval_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.95


def test_scores_match_reference_attention(spark):
    network = GatedAttention.untrained(NUM_FEATURES)
    network.weights["head"] += np.linspace(-1, 2, len(network.weights["head"]))

    def apply_layer(inputs, name: str) -> list[float]:
        return [math.sumprod(inputs, column) for column in network.weights[name].T]

    def sigmoid(logit: float) -> float:
        return 1 / (1 + math.exp(-logit))

    def reference_score(text: str) -> float:
        attention, logits = [], []
        for passage in passage_features(text.encode(), 16):
            encoded = list(map(math.tanh, apply_layer(passage, "encoder")))
            pairs = zip(apply_layer(encoded, "content"), apply_layer(encoded, "gate"))
            gated = [math.tanh(content) * sigmoid(gate) for content, gate in pairs]
            attention.append(
                math.exp(math.sumprod(gated, network.weights["attention"]))
            )
            logits.append(math.sumprod(encoded, network.weights["head"]))
        return sigmoid(math.sumprod(attention, logits) / sum(attention))

    docs = documents(
        spark,
        [
            *((n, prose(n, n) + SPAM_TEXT * (n % 2)) for n in range(150)),
            *EDGE_CASE_DOCS,
        ],
    )
    for text, score in collect_tuples(
        docs.select("text", QualityModel(network, 16).score("text"))
    ):
        assert score == pytest.approx(reference_score(text or ""), abs=1e-5)


def test_training_skips_documents_exceeding_passage_budget(spark):
    long_docs = [(n, prose(64 * 19, n)) for n in range(100, 130)] + [
        (130, prose(64 * 50, 0))
    ]
    short_docs = [(n, SPAM_TEXT + str(n) if n % 2 else prose(60, n)) for n in range(6)]
    labels = [(n, int(n >= 100 or n % 2 == 0)) for n, _ in long_docs + short_docs]
    labels_df = make_local_df(spark, labels, "doc_id long, quality int")

    model = train_quality_model(
        documents(spark, long_docs + short_docs), labels_df, max_passages=30
    )

    predictions_df = (
        documents(spark, short_docs).orderBy("doc_id").select(model.score("text") > 0.5)
    )
    assert collect_tuples(predictions_df) == [(True,), (False,)] * 3
    with pytest.raises(ValueError, match="max_passages"):
        train_quality_model(documents(spark, long_docs), labels_df, max_passages=10)
