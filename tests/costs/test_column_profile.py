from punchloom.operators import sizing
from punchloom.sources.dumps import profile_columns
from tests.costs.meters import get_query_plan
from tests.support import assert_same_rows, collect_tuples


def test_high_cardinality_columns_get_exact_counts_with_bounded_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20_000)
    df = spark.range(300_000).selectExpr(
        "nullif(id div 2, 7) AS pair",
        "string(id) AS label",
        "nullif(id % 3, 0) AS kind",
    )
    profile_df = profile_columns({"log": df, "empty": df.select("label").limit(0)})
    assert get_query_plan(profile_df).count(", 15), REPARTITION_BY_NUM") == 2
    assert "Expand" not in get_query_plan(profile_df)
    expected = [
        ("log", "pair", 300_000, 2, 149_999),
        ("log", "label", 300_000, 0, 300_000),
        ("log", "kind", 300_000, 100_000, 2),
        ("empty", "label", 0, 0, 0),
    ]
    assert_same_rows(collect_tuples(profile_df), expected)
