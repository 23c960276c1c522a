import hashlib
import random
import re
from itertools import groupby

import pytest

from punchloom.llm import jobs
from punchloom.llm.decontamination import (
    OverlapConfig,
    find_contamination,
    drop_contaminated,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    prose,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, make_local_df, collect_tuples

ITEM = words(25, "item")
ITEMS = [
    (2, " ".join(ITEM)),
    (10, ", ".join(ITEM[5:15])),
    (10, ", ".join(ITEM[5:15])),
    (3, "Delivered twice"),
    (4, "É"),
    (5, None),
    (6, "?!"),
    (None, "without any id at"),
    (7, "x " * 12),
]
ROWS = [
    *EDGE_CASE_DOCS,
    (1, " ".join(ITEM[:9])),
    (2, "-".join(word.capitalize() for word in ITEM[:10])),
    (3, f"{prose(60_000, 3)} {' '.join(ITEM[3:])}"),
    (4, " ".join([*ITEM[:12], "other", *ITEM[13:]])),
    (5, "é is not its capital"),
    (6, "x " * 30),
    (7, " ".join(reversed(ITEM))),
]


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(
    text: str | None, items: list[tuple], config: OverlapConfig
) -> tuple:
    """Compute the expected overlap by testing each benchmark window at every candidate position."""
    doc_words = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items if split(item_text)
    ):
        window_size = min(len(item_words), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        candidate_starts = {
            pos - offset
            for pos, word in enumerate(doc_words)
            if word in item_words
            for offset in offsets
        }
        for item_start in range(len(item_words) - window_size + 1):
            item_window = item_words[item_start : item_start + window_size]
            for start in (
                start
                for start in candidate_starts
                if 0 <= start <= len(doc_words) - window_size
            ):
                doc_window = doc_words[start : start + window_size]
                matching_shingles = sum(
                    doc_window[n : n + shingle_size]
                    == item_window[n : n + shingle_size]
                    for n in offsets
                )
                if 100 * matching_shingles >= config.min_percent * len(offsets):
                    matched_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    runs = [
        list(run)
        for is_match, run in groupby(
            range(len(doc_words)), matched_positions.__contains__
        )
        if is_match
    ]
    return (
        len(doc_words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        [(run[0], run[-1] + 1) for run in runs],
    )


def benchmark(spark, items):
    return make_local_df(spark, items, "item_id long, text string")


@pytest.mark.together
@pytest.mark.parametrize(
    "overlap", [OverlapConfig(5, 3), OverlapConfig(6, 2, min_percent=60)], ids=str
)
def test_contamination_matches_brute_force_on_high_overlap_texts(spark, overlap):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aAbcde", k=rng.randrange(30))) for _ in range(120)]
    items = [(n, " ".join(rng.choices("abcdef", k=2 + n))) for n in range(14)]
    rows = [*enumerate(texts), *EDGE_CASE_DOCS]
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items), overlap
    ).collect()
    assert_same_rows(
        actual,
        [(doc_id, *brute_force_overlap(text, items, overlap)) for doc_id, text in rows],
    )


def test_job_hashes_matched_item_ids_in_lexicographic_order(spark, tmp_path):
    def build_expected_row(doc_id, text):
        n_words, n_matched, matched_ids, _ = brute_force_overlap(
            text, ITEMS, OverlapConfig()
        )
        serialized_ids = ",".join(sorted(map(str, matched_ids))).encode()
        return (
            doc_id,
            n_words,
            n_matched,
            len(matched_ids),
            hashlib.sha256(serialized_ids).hexdigest(),
            n_matched > 0,
        )

    result_df = jobs.decontamination(
        spark, write_corpus(tmp_path, documents=ROWS, benchmark=ITEMS)
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        *["bigint"] * 4,
        "string",
        "boolean",
    ]
    assert_same_rows(
        collect_tuples(result_df), [build_expected_row(*row) for row in ROWS]
    )


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    clean_df = drop_contaminated(documents(spark, ROWS), benchmark(spark, ITEMS))
    expected = [row for row in ROWS if row[0] in (1, 5, 7, 9001, 9002, 9003)] + [
        EDGE_CASE_DOCS[5]
    ]
    assert_same_rows(
        collect_tuples(clean_df),
        [(*row, None, *CONFLICTING_COLUMNS) for row in expected],
    )
