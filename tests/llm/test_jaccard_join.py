import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from punchloom.llm.jaccard_join import (
    JaccardJoin,
    _members_with_candidates,
    _spanning_edges,
)
from punchloom.llm.shingles import Similarity, ShingleSetBlock, bitmap
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    prose,
    words,
)
from tests.support import assert_same_rows, collect_tuples


def make_text_variants() -> list[str]:
    """Generate edited and truncated texts with many pairs on each side of the thresholds."""
    rng, texts = random.Random(2), []
    for length in (6, 12, 25, 60, 150):
        variants = [words(length, length)]
        for _ in range(49):
            variant = list(rng.choice(variants))[rng.randrange(length // 12 + 2) :]
            for _ in range(rng.randrange(length // 50 + 2)):
                variant.insert(rng.randrange(len(variant) + 1), f"new{rng.random()}")
            variants.append(variant)
        texts += map(" ".join, variants)
    return texts


LONG = prose(30_000, "long")
FOOTER = prose(60, "footer")
ROWS = [
    *enumerate(make_text_variants()),
    *((260 + n, f"{prose(8 + n, n)} {FOOTER}") for n in range(20)),
    # Overlaps exactly at the thresholds: 17 of 20 four-word and 16 of 20 five-word shingles.
    *((300 + n, " ".join(words(24, "edge")[:n])) for n in (20, 23, 24)),
    # Near-duplicate pairs that share one template, each pair adding more unique words.
    *(
        (320 + n, f"{prose(80, 'form')} {prose(n // 2, -(n // 2))} end{n % 2}")
        for n in range(50)
    ),
    (400, LONG),
    (401, f"{LONG.upper().replace('É', 'é')} and\ta\nfew more"),
    (402, "É"),
    (403, "é"),
    *EDGE_CASE_DOCS,
]
CASES = {
    "whole cells": (Similarity(4, 85), 1000),
    "split cells": (Similarity(5, 80), 4),
    "low threshold": (Similarity(2, 55), 40),
}


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
    return frozenset(tuple(tokens[start : start + shingle_size]) for start in starts)


def min_doc_id(ids) -> int | None:
    return min(ids, key=lambda doc_id: (doc_id is None, doc_id))


def brute_force_join(similarity: Similarity) -> tuple[list, list, list]:
    """Return shingle sets, similarity edges with overlap counts, and each row's component label."""
    shingle_sets = [shingle_set(text, similarity.shingle_words) for _, text in ROWS]
    labels, edges = list(range(len(ROWS))), []
    for a, b in combinations(range(len(ROWS)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= similarity.min_percent * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            edges.append((a, b, overlap))
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return shingle_sets, edges, labels


@pytest.fixture(scope="module", params=CASES)
def joined(request, spark) -> tuple:
    similarity, block_size = CASES[request.param]
    join = JaccardJoin(documents(spark, ROWS), similarity, block_size=block_size)
    return join, *brute_force_join(similarity)


def test_groups_match_connected_components(joined):
    join, shingle_sets, _, labels = joined
    min_id_by_label = {
        label: min_doc_id(
            row[0] for row, row_label in zip(ROWS, labels) if row_label == label
        )
        for label in labels
    }
    component_sizes = Counter(labels)
    expected = [
        (row[0], len(shingles), min_id_by_label[label], component_sizes[label])
        for row, shingles, label in zip(ROWS, shingle_sets, labels)
    ]
    assert_same_rows(collect_tuples(join.groups()), expected)


def test_pairs_and_classes_match_brute_force(joined):
    join, shingle_sets, edges, _ = joined
    class_ids = [
        (
            min_doc_id(
                other[0]
                for other, other_shingles in zip(ROWS, shingle_sets)
                if other_shingles == shingles
            )
            if shingles
            else row[0]
        )
        for row, shingles in zip(ROWS, shingle_sets)
    ]
    expected = {
        (
            *sorted((class_ids[a], class_ids[b])),
            overlap,
            overlap / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b, overlap in edges
        if shingle_sets[a] != shingle_sets[b]
    }
    assert len(expected) > 100
    assert_same_rows(
        [(*sorted(row[:2]), *row[2:]) for row in collect_tuples(join.pairs())], expected
    )
    assert_same_rows(
        collect_tuples(join.classes()), zip((row[0] for row in ROWS), class_ids)
    )


def test_link_counts_include_exact_duplicates(joined):
    join, _, edges, _ = joined
    degrees = Counter(node for a, b, _ in edges for node in (a, b))
    expected = [(row[0], degrees[index]) for index, row in enumerate(ROWS)]
    assert_same_rows(collect_tuples(join.link_counts().drop("class_id")), expected)


def test_deduplicates_large_group_to_one_unchanged_row(spark):
    page = prose(120, "page")
    rows = [(n, f"{page} visit {n}") for n in range(3000)] + EDGE_CASE_DOCS
    deduplicated_df = JaccardJoin(documents(spark, rows), block_size=100).deduplicated()
    expected = [rows[0], *EDGE_CASE_DOCS[:4], *EDGE_CASE_DOCS[5:8]]
    assert_same_rows(
        collect_tuples(deduplicated_df),
        [(*row, None, *CONFLICTING_COLUMNS) for row in expected],
    )


def make_single_tile(texts: list[str]) -> pa.Table:
    def make_member_row(node: int, shingles: np.ndarray) -> dict:
        assignment = {
            "tile": 0,
            "node": node,
            "label": node,
            "host": True,
            "guest": True,
        }
        arrays = {"bitmap": bitmap(shingles).tobytes(), "shingles": shingles.tobytes()}
        return assignment | arrays | {"size": shingles.size, "room": shingles.size}

    shingle_sets = (Similarity().shingles(text.encode()) for text in texts)
    return pa.Table.from_pylist(
        [make_member_row(*indexed_set) for indexed_set in enumerate(shingle_sets)]
    )


def test_shingle_arrays_are_fetched_only_for_members_with_candidates():
    texts = [f"{prose(80, 'form')} {prose(20, n)}" for n in range(300)]
    signatures = make_single_tile([*texts, f"{texts[7]} again"]).drop_columns(
        "shingles"
    )
    assert _members_with_candidates(signatures, Similarity())["node"].to_pylist() == [
        7,
        300,
    ]


@pytest.mark.parametrize(
    "bare", [False, True], ids=["unlinked", "linked through the template"]
)
def test_tile_row_count_is_bounded_for_pages_sharing_a_template(
    spark, monkeypatch, bare
):
    tile_row_counts = []
    original_compare = JaccardJoin._compare
    template = prose(80, "form")
    n_pages = 4000

    def spy_compare(join: JaccardJoin, tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_compare(join, tiles_df, *args)

    monkeypatch.setattr(JaccardJoin, "_compare", spy_compare)
    rows = [
        (n, " ".join([template, *(f"{n}.{word_index}" for word_index in range(9))]))
        for n in range(n_pages)
    ]
    rows += [(-1, f"{rows[0][1]} again"), (-2, template if bare else None)]
    groups_df = JaccardJoin(
        documents(spark, rows), Similarity(4, 85), block_size=200
    ).groups()

    assert groups_df.filter("component_id < 0").count() == (n_pages + 2 if bare else 3)
    assert sum(tile_row_counts) < (3 * n_pages if bare else 10)


def test_near_duplicates_require_one_intersection_each(monkeypatch):
    page = prose(120, "page")
    n_pages = 200
    intersected = []
    original_overlaps = ShingleSetBlock.overlaps

    def spy_overlaps(
        block: ShingleSetBlock, index: int, candidates: np.ndarray
    ) -> np.ndarray:
        intersected.extend(candidates)
        return original_overlaps(block, index, candidates)

    monkeypatch.setattr(ShingleSetBlock, "overlaps", spy_overlaps)
    edges = _spanning_edges(
        make_single_tile([f"{page} visit {n}" for n in range(n_pages)]), Similarity()
    )

    assert edges.to_pydict() == {
        "node": list(range(1, n_pages)),
        "root": [0] * (n_pages - 1),
    }
    assert len(intersected) == n_pages - 1


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 80), min_size=1), min_size=2, max_size=5),
    st.booleans(),
)
def test_bitmap_bounds_never_underestimate_overlap(token_sets, near_width_boundary):
    token_sets = [
        tokens | set(range(100, 100 + 250 * near_width_boundary))
        for tokens in token_sets
    ]
    similarity = Similarity(shingle_words=1)
    shingle_hashes = [
        similarity.shingles(" ".join(map(str, tokens)).encode())
        for tokens in token_sets
    ]
    sizes = np.array(list(map(len, token_sets)))
    candidates = np.arange(1, len(token_sets))
    block = ShingleSetBlock(
        similarity, sizes, sizes, list(map(bitmap, shingle_hashes)), shingle_hashes
    )
    assert block.overlaps(0, candidates).tolist() == [
        len(token_sets[0] & other) for other in token_sets[1:]
    ]
    assert (block.overlap_bounds(0, candidates) >= block.overlaps(0, candidates)).all()


@pytest.mark.parametrize("percent", [1, 50, 80, 85, 99, 100])
def test_similar_sets_fall_in_same_or_adjacent_size_bands(percent):
    limits = Similarity(min_percent=percent).band_limits()
    sizes = np.arange(1, 50_000)
    band_distances = np.searchsorted(limits, sizes * 100 // percent) - np.searchsorted(
        limits, sizes
    )
    assert band_distances.max() <= 1
