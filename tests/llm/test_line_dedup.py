import random
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from punchloom.llm import jobs, segment_join
from punchloom.llm.edit_distance import (
    banded_edit_distance,
    may_be_within_distance,
    sketch,
)
from punchloom.llm.line_dedup import dedup_lines, similar_lines
from punchloom.llm.segment_join import LineMatch
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    prose,
    read_stored_rows,
    write_corpus,
)
from tests.support import assert_same_rows, make_local_df, collect_tuples


def edited(text: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@cache
def within(a: str, b: str, edits: int) -> bool:
    """Check that the edit distance is at most `edits` by trying each edit at the first mismatch."""
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and edits):
        return len(a) + len(b) <= edits
    return any(within(a[x:], b[y:], edits - 1) for x, y in ((1, 1), (0, 1), (1, 0)))


def lines_match(a: str, b: str, match: LineMatch) -> bool:
    if abs(len(a) - len(b)) > match.max_edits:
        return False
    return (
        a == b
        or min(len(a), len(b)) >= match.min_length
        and within(a, b, match.max_edits)
    )


def corpus() -> list[tuple]:
    """Build documents of edited lines around the minimum length and length bucket boundaries."""
    rng = random.Random(3)
    base_lines = [
        prose(60, length)[:length] for length in (4, 20, 21, 48, 54, 64, 96, 108)
    ]
    lines = [edited(rng.choice(base_lines), rng.randrange(5), rng) for _ in range(240)]
    texts = ["\n".join([*lines[n::30], "", " "]) for n in range(30)]
    return [*enumerate(texts), (40, f" {lines[0]}\r\n"), *EDGE_CASE_DOCS]


@pytest.mark.parametrize("max_edits", [0, 2, 5])
def test_banded_edit_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("abé", k=rng.choice([0, 1, 3, 8, 150])))
        for _ in range(1500)
    ]
    pairs = [
        sorted((text, edited(text, rng.randrange(8), rng)), key=len) for text in texts
    ]
    distances_df = make_local_df(
        spark, [*pairs, (None, "a")], "a string, b string"
    ).select(
        banded_edit_distance(F.col("a"), F.col("b"), max_edits), F.levenshtein("a", "b")
    )
    for banded, full in collect_tuples(distances_df):
        assert banded == (full if full is not None and full <= max_edits else None)


def test_sketch_filter_has_no_false_negatives(spark):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices("ab é😀\ufeff", k=rng.randrange(40))) for _ in range(3000)
    ]
    pairs_df = make_local_df(
        spark, [(t, edited(t, 2, rng)) for t in texts], "a string, b string"
    )
    assert (
        pairs_df.filter(
            may_be_within_distance(sketch(F.col("a")), sketch(F.col("b")), 2)
        ).count()
        == 3000
    )


def brute_force_dedup(rows: list[tuple], match: LineMatch = LineMatch()) -> list[tuple]:
    seen, expected = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = [] if text is None else text.split("\n"), []
        for index, line in enumerate(line.strip(" \t\r") for line in lines):
            if line and any(lines_match(line, earlier, match) for earlier in seen):
                removed.append(index)
            seen.add(line)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        expected[doc_id, text] = (doc_id, text and deduped_text, len(lines), removed)
    return [expected[row] for row in rows]


def make_templated_lines() -> list[tuple]:
    """Build documents whose lines share a prefix, a suffix or both, some with random edits."""
    rng = random.Random(4)
    templates = (
        "This entry was posted in {}",
        "{} and all rights are reserved",
        "Seen {} times since May",
    )
    values = [*(prose(rng.randint(1, 3), n) for n in range(150)), *range(0, 3000, 17)]
    lines = [rng.choice(templates).format(rng.choice(values)) for _ in range(900)]
    lines = [edited(line, rng.choice([0, 0, 0, 1, 2]), rng) for line in lines]
    return [(n, "\n".join(lines[n::50])) for n in range(50)]


def make_numbered_lines() -> list[tuple]:
    """Build unordered lines that differ in a number, with about as many matches as non-matches."""
    rng = random.Random(5)
    templates = (
        "This entry has the number {}",
        "Seen {} times since last May",
        "1" * 19 + "{}",
    )
    numbers = [rng.randrange(10 ** rng.choice([2, 4, 6, 6, 7])) for _ in range(600)]
    return [
        (n, rng.choice(templates).format(number)) for n, number in enumerate(numbers)
    ]


@pytest.mark.together
@pytest.mark.parametrize(
    ("rows", "match"),
    [
        (corpus(), LineMatch()),
        (corpus(), LineMatch(3, 4, block_size=3)),
        (corpus(), LineMatch(crowd_size=2)),
        (make_templated_lines(), LineMatch(crowd_size=8, block_size=5)),
        (make_templated_lines(), LineMatch(1, 4, crowd_size=1)),
        (make_templated_lines(), LineMatch(0, 1)),
        (make_numbered_lines(), LineMatch(crowd_size=20, block_size=30)),
    ],
    ids=lambda value: str(value) if isinstance(value, LineMatch) else len(value),
)
def test_removes_lines_matching_any_earlier_line(spark, rows, match):
    assert_same_rows(
        collect_tuples(dedup_lines(documents(spark, rows), match)),
        brute_force_dedup(rows, match),
    )


def test_job_matches_brute_force_on_sample_texts_and_very_long_lines(
    spark, sample_dir, tmp_path
):
    long_line = prose(40_000, "long")
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")[:150]
    rows += [
        (8001, f"{long_line}\nx{long_line}x\n{long_line}"),
        (8002, f"three {long_line}"),
    ]
    expected = [(*row, len(row[-1])) for row in brute_force_dedup(rows)]
    assert sum(row[-1] for row in expected) > 10
    result = jobs.line_dedup(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(collect_tuples(result), expected)


@pytest.mark.parametrize(
    "form", ["This entry was posted in {}", "{} is the subject of this entry"]
)
def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch, form):
    pair_counts = []
    original_meeting = segment_join._meeting

    def record_pair_count(df, match):
        pair_counts.append(
            df.filter("seeking").selectExpr("sum(members)").first()[0] or 0
        )
        return original_meeting(df, match)

    monkeypatch.setattr(segment_join, "_meeting", record_pair_count)
    rows = [(n, form.format(prose(5, n))) for n in range(20_000)]
    deduped_df = dedup_lines(documents(spark, [*rows, (20_000, f"{rows[7][1]}!")]))

    assert collect_tuples(deduped_df.filter("text = ''").select("doc_id")) == [
        (20_000,)
    ]
    assert pair_counts[0] < 10 * len(rows)


def test_similarity_join_returns_each_pair_once(spark):
    rows = corpus()
    match = LineMatch(crowd_size=4, block_size=5)
    long_line = prose(20_000, "long")
    lines = {
        line.strip(" \t\r") for _, text in rows for line in (text or "").split("\n")
    }
    expected = [
        (a, b, 1 if within(a, b, 1) else 2)
        for a, b in combinations(sorted(lines, key=lambda line: (len(line), line)), 2)
        if lines_match(a, b, match)
    ]
    result = similar_lines(
        documents(spark, [*rows, (50, long_line), (51, f"<{long_line}>")]), match
    )
    assert_same_rows(
        collect_tuples(result), [*expected, (long_line, f"<{long_line}>", 2)]
    )
