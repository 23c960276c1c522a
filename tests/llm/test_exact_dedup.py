import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from punchloom.definitions import build_definition_sql
from punchloom.llm import jobs
from punchloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, sha256
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_DOCS, documents, prose
from tests.support import assert_same_rows, assert_same_table, collect_tuples

LONG_TEXT = prose(100_000, "long")
ROWS = [
    *EDGE_CASE_DOCS,
    (5, "a b"),
    (3, "a\t\n\x0b\x0c\r b"),
    (4, " a b"),
    (6, "a b"),
    (7, "A b"),
    (8, LONG_TEXT),
    (9, LONG_TEXT.replace(" ", "\n")),
    (10, LONG_TEXT + "."),
    # A published MD5 collision: two different texts with the same hash.
    (11, "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"),
    (12, "TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"),
]
DIGESTS = {
    "sha256": sha256,
    "md5": lambda content: F.unhex(F.md5(content)),
    "one bit": lambda content: (F.length(content) % 2).cast("string").cast("binary"),
}


def groups() -> list[list[tuple]]:
    rows_by_content = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: (row[0] is None, row[0])):
        rows_by_content[re.sub(r"[ \t-\r]+", " ", row[1] or "")].append(row)
    return list(rows_by_content.values())


@pytest.mark.together
@pytest.mark.parametrize("digest", DIGESTS)
def test_groups_only_identical_content_despite_hash_collisions(spark, digest):
    result_df = exact_duplicates(documents(spark, ROWS), digest=DIGESTS[digest]).drop(
        "digest"
    )
    expected = [
        (row[0], rows[0][0], len(rows), row == rows[0])
        for rows in groups()
        for row in rows
    ]
    assert_same_rows(collect_tuples(result_df), expected)


def test_deduplicates_each_group_to_one_unchanged_row(spark):
    actual = collect_tuples(drop_exact_duplicates(documents(spark, ROWS)))
    assert_same_rows(
        actual, [(*rows[0], None, *CONFLICTING_COLUMNS) for rows in groups()]
    )


def test_job_matches_sql_definition(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(build_definition_sql("exact_dedup")).to_arrow_table()
    assert_same_table(jobs.exact_dedup(spark, sample_dir).toArrow(), expected)
