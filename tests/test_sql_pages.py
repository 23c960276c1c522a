"""Tests that SQL reports apply pagination before matching punches."""

import pytest

import punchloom
from punchloom.sources.tables import Tables
from punchloom.warehouse.punches import with_punch_date
from tests.support import day, count_shuffled_rows, collect_tuples
from tests.worked_example import TODAY


@pytest.mark.parametrize("partitioned", [False, True], ids=["plain", "by punch_date"])
def test_page_shuffles_only_punches_for_its_employees_and_dates(
    spark, sample_dir, tmp_path, partitioned
):
    tables = Tables.from_parquet(spark, sample_dir)
    if partitioned:
        dated_punches_df = with_punch_date(tables.punches).filter(
            "month(punch_date) > 4"
        )
        dated_punches_df.write.partitionBy("punch_date").parquet(
            str(tmp_path / "punches.parquet")
        )
        tables = tables.replace(
            punches=Tables.from_parquet(spark, str(tmp_path)).punches
        )
    punchloom.register_reports(spark, tables, TODAY)

    def count_page_punches(page_df, start_date: str, end_date: str) -> int:
        employee_filter = tables.punches.employee_id.isin(
            [row.employee_id for row in page_df.collect()]
        )
        date_filter = tables.punches.punched_at.cast("date").between(
            day(start_date), day(end_date)
        )
        return tables.punches.filter(employee_filter & date_filter).count()

    grid_df = spark.sql(
        "FROM monthly_grid_paged(end_date => DATE '2025-06-10', limit => 10)"
    )
    assert (
        0
        < count_shuffled_rows(grid_df, "punched_at")
        <= count_page_punches(grid_df, "05-31", "06-11")
    )
    daily_df = spark.sql(
        "FROM daily_report(NULL, DATE '2025-06-03', limit => 10, offset => 20)"
    )
    assert (
        0
        < count_shuffled_rows(daily_df, "punched_at")
        <= count_page_punches(daily_df, "06-02", "06-04")
    )


def test_register_reports_leaves_spark_conf_unchanged(spark, example):
    original_conf = spark.conf.getAll
    punchloom.register_reports(spark, example, TODAY)
    assert spark.conf.getAll == original_conf


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir) -> Tables:
    tables = Tables.from_parquet(spark, odd_dir)
    punchloom.register_reports(spark, tables, TODAY)
    return tables


@pytest.mark.together
@pytest.mark.parametrize(
    ("report", "arguments"),
    [
        ("daily_report", {"limit": 7, "offset": 33}),
        ("daily_report", {"limit": 200_000, "offset": 150}),
        ("daily_report", {"employee_id": "1007", "limit": 9, "offset": 4}),
        (
            "daily_report",
            {"filter_by": "name", "search_term": "a", "limit": 20, "offset": 11},
        ),
        ("monthly_grid_paged", {"limit": 3, "offset": 2}),
        ("attendance_calendar", {"search_term": "a", "limit": 2, "offset": 1}),
    ],
    ids=str,
)
def test_sql_pagination_matches_python_on_edge_case_rows(
    spark, odd_tables, report, arguments
):
    sql_arguments = ", ".join(
        f"{name} => {value!r}" for name, value in arguments.items()
    )
    expected = collect_tuples(
        getattr(punchloom, report)(odd_tables, as_of=TODAY, **arguments)
    )
    assert (
        expected
        and collect_tuples(spark.sql(f"SELECT * FROM {report}({sql_arguments})"))
        == expected
    )
