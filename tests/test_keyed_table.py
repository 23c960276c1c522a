import random

import pytest

from punchloom.sources import stored
from punchloom.sources.stored import KeyedTable
from tests.support import assert_same_rows, day, make_local_df, collect_tuples

MAY, JUNE = day("05-01"), day("06-01")


@pytest.fixture(autouse=True)
def early_folding(monkeypatch) -> None:
    monkeypatch.setattr(stored, "FOLD_FOLDERS", 3)


@pytest.fixture
def rows(spark):
    return lambda *values: make_local_df(
        spark, list(values), "name string, month date, value bigint"
    )


@pytest.mark.together
@pytest.mark.parametrize(
    ("key", "partition_by"), [(["name"], "month"), (["name", "month"], None)]
)
def test_random_changes_match_reference_dict(
    spark, tmp_path_factory, rows, key, partition_by
):
    def to_tuples(values: dict) -> list[tuple]:
        return [(*row_key, value) for row_key, value in values.items()]

    table = KeyedTable(
        spark, str(tmp_path_factory.mktemp(f"by_{partition_by}")), key, partition_by
    )
    keys = [
        (name, month) for name in ("a", "b", "", None) for month in (MAY, JUNE, None)
    ]
    rng, expected = random.Random(1), {}
    for batch_id in range(5):
        changed_keys = rng.sample(keys, 8)
        before = {
            row_key: expected.pop(row_key)
            for row_key in changed_keys
            if row_key in expected
        }
        after = {row_key: rng.choice([1, 2, None]) for row_key in changed_keys[:5]}
        table.change(rows(*to_tuples(before)), rows(*to_tuples(after)), batch_id)
        expected |= after
        assert_same_rows(collect_tuples(table.read()), to_tuples(expected))
    assert table.version() > 5


def test_upsert_replaces_all_matching_rows_and_skips_replayed_batch(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), ["name"], "month")
    duplicates = [(None, MAY, 3)] * 2
    table.upsert(rows(("a", MAY, 1), ("a", MAY, 2), ("a", JUNE, 2), *duplicates))
    table.upsert(rows(("a", MAY, 7)), batch_id=0)
    table.upsert(rows(("a", MAY, 8)), batch_id=0)
    assert_same_rows(
        collect_tuples(table.read()), [("a", MAY, 7), ("a", JUNE, 2), *duplicates]
    )
    matched_df = table.lookup(
        rows(("a", MAY, 0), (None, MAY, 0), ("b", MAY, 0)), ["name"]
    )
    assert_same_rows(collect_tuples(matched_df), [("a", MAY, 7), *duplicates])


def test_rewrite_compacts_partition_and_later_upserts_still_apply(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), ["name"], "month")
    table.upsert(rows(("a", MAY, 1), (None, MAY, 1), ("b", MAY, 1), ("a", JUNE, 1)))
    table.change(rows(("a", MAY, 1), ("b", MAY, 1)), rows(("b", MAY, 2)))
    table.rewrite(rows((None, MAY, 3)))
    assert len(table.folders()) == 2
    table.upsert(rows(("b", MAY, 4)))
    assert_same_rows(
        collect_tuples(table.read()), [(None, MAY, 3), ("b", MAY, 4), ("a", JUNE, 1)]
    )


@pytest.mark.together
@pytest.mark.parametrize(("others", "marks"), [(0, 0), (5_000, 1)])
def test_tombstone_is_purged_only_with_deleted_row(
    spark, tmp_path_factory, rows, others, marks
):
    table = KeyedTable(
        spark, str(tmp_path_factory.mktemp(f"of_{others}_")), ["name"], "month"
    )
    filler_df = spark.range(others).selectExpr(
        "sha2(string(id), 256)", f"DATE '{MAY}'", "id"
    )
    table.upsert(rows(("a", MAY, 1)).union(filler_df))
    table.change(rows(("a", MAY, 1)), rows())
    for value in (1, 2):
        table.upsert(rows(("b", MAY, value)))

    assert len(table.folders()) == 2
    assert table.read_parts().filter("removed").count() == marks
    assert collect_tuples(table.read().filter("name IN ('a', 'b')")) == [("b", MAY, 2)]
