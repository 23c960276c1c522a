"""Test that Bloom filtering reduces shuffled rows without changing join results."""

import pytest

from punchloom.operators import sieve
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize("words", [1, sieve.SIEVE_WORDS], ids=["saturated", "sparse"])
@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_sparse_join_matches_regular_join(spark, monkeypatch, how, words):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    left_df = spark.range(500, numPartitions=2).selectExpr(
        "nullif(id % 200, 7) AS key", "id"
    )
    right_df = spark.range(40, numPartitions=1).selectExpr(
        "nullif(id div 2 * 7, 0) AS key", "id AS n"
    )
    joined_df = sieve.sparse_join(left_df, right_df, "key", how)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(left_df.join(right_df, "key", how))
    )


def test_bloom_filter_has_few_false_positives(spark):
    filtered_df = sieve.BloomFilter(spark.range(1_000), "id").passing(
        spark.range(200_000)
    )
    assert 1_000 <= filtered_df.count() < 1_010
