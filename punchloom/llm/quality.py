"""Score document quality with attention-based multiple-instance learning.

Each document is a bag of passages (see ``passages``), labelled only at the document level. The
model (see ``attention``) encodes every passage, learns attention weights and scores the weighted
sum, so one low-quality section can determine the score of a long text. Scoring reads each text in
full and requires no shuffle.

Null and empty texts are scored as a single blank passage. Null labels and labels with unknown or
null ids are ignored; conflicting labels and the labels of duplicates are averaged. With no labels
or no training documents, every text scores 0.5. Duplicate rows get identical scores. Other columns
are never read, regardless of their names.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import named
from punchloom.llm.attention import GatedAttention
from punchloom.llm.documents import with_document_key
from punchloom.llm.passages import NUM_FEATURES, passage_features
from punchloom.llm.training import aggregate_labels, sample_labelled_texts
from punchloom.sources.workspace import materialize

_BAGS_PER_PASS = 64


@dataclass(frozen=True)
class QualityModel:
    network: GatedAttention
    passage_words: int

    def score(self, text: Column | str) -> Column:
        """Return the probability that ``text`` as a whole is of good quality."""

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            scores = []
            for start in range(0, len(texts), _BAGS_PER_PASS):
                batch = (
                    texts.slice(start, _BAGS_PER_PASS)
                    .cast(pa.large_binary())
                    .to_pylist()
                )
                bags = [passage_features(text, self.passage_words) for text in batch]
                scores.extend(self.network.scores(bags))
            return pa.array(scores, pa.float64())

        return predict_quality(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    passage_words: int = 64,
    max_examples: int = 10_000,
    max_passages: int = 120_000,
) -> QualityModel:
    """Train a quality model on a sample of the ``docs`` that have binary (0/1) ``labels``.

    The sample is limited to ``max_examples`` whole documents and ``max_passages`` total passages.
    Only their features are collected to the driver, about 350 bytes per passage. Documents that
    exceed the remaining budget are skipped, and a ``ValueError`` is raised if all are too large.
    """

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        bags = [
            passage_features(text.as_py(), passage_words).tobytes() for text in texts
        ]
        return pa.array(bags, pa.binary())

    documents = with_document_key(docs, id_col, text_col).select("origin.id", "text")
    labelled_texts = sample_labelled_texts(
        documents, aggregate_labels(labels, id_col, label_col), "id", max_examples
    )
    labelled_texts = labelled_texts.select(
        "label", *named(draw="xxhash64(text)", bag="binary(text)")
    )
    examples = materialize(labelled_texts.withColumn("bag", extract_features("bag")))
    sample = _select_within_budget(
        examples, max_passages * NUM_FEATURES * np.float32().itemsize
    )
    bags = [
        np.frombuffer(row.bag, np.float32).reshape(-1, NUM_FEATURES) for row in sample
    ]
    network = GatedAttention.fit(
        bags, np.array([row.label for row in sample]), NUM_FEATURES
    )
    return QualityModel(network, passage_words)


def _select_within_budget(examples: DataFrame, budget_bytes: int) -> list:
    """Greedily collect examples in ``draw`` order, keeping their bags within ``budget_bytes``."""
    bag_sizes = sorted(examples.select("draw", F.length("bag")).collect())
    selected_keys = []
    for sample_key, size in bag_sizes:
        if size <= budget_bytes:
            selected_keys.append(sample_key)
            budget_bytes -= size
    if bag_sizes and not selected_keys:
        raise ValueError("Every labelled document has more than max_passages passages")
    keys_df = examples.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    sample = examples.join(F.broadcast(keys_df), "draw", "semi")
    return sorted(sample.collect(), key=lambda row: row.draw)
