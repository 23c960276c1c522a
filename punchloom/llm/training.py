"""Shared classifier utilities: held-out folds, bounded sampling and the logistic function."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, fold: int, num_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for a null id."""
    return (F.crc32(F.col(id_col).cast("string")) % num_folds).eqNullSafe(fold)


def aggregate_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one ``label`` per ``id``, dropping nulls and averaging conflicting labels."""
    normalized = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    return normalized.dropna().groupBy("id").agg(F.avg("label").alias("label"))


def hash_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest ``key`` hashes, regardless of partitioning.

    Rows with hashes far above the expected cutoff are filtered out first. Otherwise, an unbounded
    number of tasks would each send their local top rows to the single task that merges them.
    """
    fraction = min(2 * (limit + 100) / max(df.count(), 1), 1)
    candidates = df.filter(F.xxhash64(key) <= (2 * fraction - 1) * 2.0**63)
    return candidates.orderBy(F.xxhash64(key), key).limit(limit)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, key: str, limit: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a sample of ``limit`` labels, bounding the broadcast size.

    Texts are deduplicated so that a frequently repeated document does not outweigh the others.
    """
    sampled = documents.join(F.broadcast(hash_sample(labels, key, limit)), key)
    by_text = sampled.groupBy(F.coalesce("text", F.lit("")).alias("text"))
    return by_text.agg(F.avg("label").alias("label"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
