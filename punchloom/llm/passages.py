"""Split text into passages and extract numeric features from each. Runs on the executors."""

import string

import numpy as np
import xxhash

from punchloom.llm.shingles import rolling_hashes

# Bytes are counted by class. Each punctuation mark has its own class; unlisted bytes share one.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_WORD_LENGTHS = 12
_WORD_BUCKETS = 32
_REPEAT_WIDTHS = (1, 2, 5)

NUM_FEATURES = (
    len(_BYTE_CLASSES) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + len(_REPEAT_WIDTHS) + 3
)


def passage_features(text: bytes | None, passage_words: int) -> np.ndarray:
    """Return a matrix with one row of ``NUM_FEATURES`` features per passage of UTF-8 text.

    The text is split evenly into passages of at most ``passage_words`` words. The features are
    normalized histograms of byte classes, word lengths and word hash buckets, repetition ratios,
    and the passage's length relative to ``passage_words`` and to the document. All features are
    square-root transformed. A text with no words yields a single row of zeros.
    """
    words = (text or b"").split()
    if not words:
        return np.zeros((1, NUM_FEATURES), np.float32)
    num_passages = -(-len(words) // passage_words)
    passage_ids = np.arange(len(words)) * num_passages // len(words)
    passage_sizes = np.bincount(passage_ids)
    word_lengths = np.fromiter(map(len, words), np.int64)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    byte_classes = np.frombuffer(b"".join(words).translate(_CLASS_OF_BYTE), np.uint8)

    def compute_histograms(
        row_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_bins + bin_ids, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return counts / counts.sum(axis=1, keepdims=True)

    def compute_word_fractions(positions: np.ndarray) -> np.ndarray:
        return (
            np.bincount(passage_ids[positions], minlength=num_passages) / passage_sizes
        )

    # Short n-grams recur naturally in long texts, so count their repeats only within a passage.
    salted_hashes = word_hashes + passage_ids.astype(np.uint64)
    ngram_hashes = [
        rolling_hashes(salted_hashes if width < 5 else word_hashes, width)
        for width in _REPEAT_WIDTHS
    ]
    features = (
        compute_histograms(
            np.repeat(passage_ids, word_lengths), byte_classes, len(_BYTE_CLASSES) + 1
        ),
        compute_histograms(
            passage_ids, np.minimum(word_lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
        compute_histograms(
            passage_ids, word_hashes.view(np.int64) & _WORD_BUCKETS - 1, _WORD_BUCKETS
        ),
        *(
            compute_word_fractions(_repeated_positions(hashes))
            for hashes in ngram_hashes
        ),
        compute_word_fractions(np.flatnonzero(word_hashes[1:] == word_hashes[:-1])),
        passage_sizes / passage_words,
        passage_sizes / len(words),
    )
    return np.sqrt(np.column_stack(features), dtype=np.float32)


def _repeated_positions(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of duplicate hashes, excluding the first occurrence of each."""
    order = np.argsort(hashes, kind="stable")
    return order[1:][hashes[order[1:]] == hashes[order[:-1]]]
