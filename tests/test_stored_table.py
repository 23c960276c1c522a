from pathlib import Path

import pytest

from punchloom.sources.stored import FOLD_FOLDERS, CumulativeTable, StoredTable
from tests.support import (
    assert_same_rows,
    inject_commit_failure,
    day,
    make_local_df,
    collect_tuples,
)

MAY, JUNE = day("05-01"), day("06-01")
INITIAL_ROWS = [(1, MAY), (2, JUNE), (3, None)]


@pytest.fixture
def rows(spark):
    return lambda values: make_local_df(spark, values, "value bigint, month date")


@pytest.fixture
def table(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path / "a table"), "month")
    table.overwrite(rows(INITIAL_ROWS))
    return table


def test_replace_partitions_preserves_other_partitions_and_earlier_snapshots(
    table, rows
):
    snapshot_df = table.read()
    may_folders = [f for f in table.folders() if f.endswith("2025-05-01")]
    table.replace_partitions(rows([(9, JUNE)]), {JUNE, None})
    assert_same_rows(collect_tuples(table.read()), [(1, MAY), (9, JUNE)])
    assert may_folders[0] in table.folders()
    assert_same_rows(collect_tuples(snapshot_df), INITIAL_ROWS)


def test_replace_partitions_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(rows([(9, MAY)]), {JUNE})
    assert table.version() == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(4).selectExpr(
        "1 div (3 - id) AS value", "DATE '2025-06-01' AS month"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(failing_df)
    assert_same_rows(collect_tuples(table.read()), INITIAL_ROWS)


def test_replayed_batch_is_skipped(spark, table, rows):
    table.append(rows([(4, JUNE)]), batch_id=0)
    StoredTable(spark, table.path, "month").append(rows([(4, JUNE)]), batch_id=0)
    assert_same_rows(collect_tuples(table.read({JUNE})), [(2, JUNE), (4, JUNE)])


def test_merge_reads_only_affected_partitions(table, rows):
    def sum_values(combined_df):
        return combined_df.selectExpr("sum(value) AS value", "max(month) AS month")

    assert table.merge(rows([(10, JUNE)]), sum_values) == {JUNE}
    assert_same_rows(collect_tuples(table.read()), [(1, MAY), (12, JUNE), (3, None)])


def test_empty_overwrite_preserves_schema_and_existing_files(table, rows):
    existing_files = set(Path(table.path).rglob("*"))
    table.overwrite(rows([]))
    assert (table.read().dtypes, table.read().count()) == (rows([]).dtypes, 0)
    assert existing_files <= set(Path(table.path).rglob("*"))


def test_reading_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_open_table_sees_commits_from_another_writer(spark, table, rows):
    writer = StoredTable(spark, table.path, "month")
    for value in (4, 5):
        writer.overwrite(rows([(value, JUNE)]))
    assert collect_tuples(table.read()) == [(5, JUNE)]


def test_compaction_merges_only_small_appends_and_recovers_from_crash(spark, tmp_path):
    def make_counts_df(num_keys: int):
        columns = "sha2(string(id), 256) AS key", "1L AS n", f"DATE '{MAY}' AS month"
        return spark.range(num_keys, numPartitions=1).selectExpr(*columns)

    def sum_counts(df):
        return df.groupBy("key", "month").sum("n").toDF("key", "month", "n")

    table = CumulativeTable(spark, str(tmp_path), "month", sum_counts)
    table.add(make_counts_df(5_000))
    (large_folder,) = table.folders()
    # The last append commits, but the compaction that follows it fails.
    inject_commit_failure([table], number=FOLD_FOLDERS + 1, takes_effect=False)
    with pytest.raises(OSError, match="made up"):
        for batch_id in range(FOLD_FOLDERS):
            table.add(make_counts_df(1), batch_id)
    table.add(make_counts_df(1), FOLD_FOLDERS - 1)

    assert len(table.folders()) == 2 and large_folder in table.folders()
    assert dict(collect_tuples(table.read().groupBy("n").count())) == {
        1: 4_999,
        FOLD_FOLDERS + 1: 1,
    }
