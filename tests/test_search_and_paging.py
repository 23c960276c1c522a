import pytest

from punchloom.functions.text import contains_term
from punchloom.operators import paging
from tests.support import collect_tuples

NAMES = [
    "Ärne",
    "100% sure",
    "a_b",
    "axb",
    "back\\slash",
    "two\nlines",
    "ends%",
    "$1.(",
    "",
    None,
]


@pytest.mark.together
@pytest.mark.parametrize(
    ("term", "found"),
    [
        ("äR", ["Ärne"]),
        ("a_b", ["a_b", "axb"]),
        (r"a\_b", ["a_b"]),
        ("1%e", ["100% sure"]),
        (r"0\%", ["100% sure"]),
        (r"k\\s", ["back\\slash"]),
        (r"\a\x", ["axb"]),
        ("o_l", ["two\nlines"]),
        ("$1.(", ["$1.("]),
        ("s\\", ["ends%"]),
        ("'; --", []),
        ("", NAMES[:-1]),
    ],
)
def test_search_terms(spark, term, found):
    names_df = spark.createDataFrame([(name,) for name in NAMES], "name string")
    assert collect_tuples(names_df.filter(contains_term("name", term))) == [
        (name,) for name in found
    ]


@pytest.mark.parametrize(
    ("limit", "offset"),
    [
        (10, 0),
        (10, 95),
        (700, 123),
        (None, 0),
        (None, 500),
        (10**9, 1),
        (10, 1000),
        (0, 200),
    ],
)
def test_shallow_and_deep_pages_match_slices_of_sorted_rows(
    spark, configure, monkeypatch, limit, offset
):
    monkeypatch.setattr(paging, "TOP_K_ROWS", 100)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr("nullif(id * 37 % 250, 7) AS value")
    sorted_rows = sorted(collect_tuples(df), key=lambda row: (row[0] is None, row[0]))
    page_df = paging.take_page(df, ["value"], limit, offset)
    assert collect_tuples(page_df) == sorted_rows[offset:][:limit]


def test_badges_sort_lexicographically_with_null_names_last(spark):
    expected = [("10", "Ada"), ("10", None), ("2", "Ben"), ("B", "Cy"), ("a", "Di")]
    reversed_df = spark.createDataFrame(
        expected[::-1], "employee_id string, name string"
    )
    assert collect_tuples(paging.sort_by_employee(reversed_df)) == expected
