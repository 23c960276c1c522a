"""Tests that reports return the same rows, row order and schema in SQL and Python."""

import pytest

import punchloom
from tests.support import day, collect_tuples
from tests.worked_example import TODAY


@pytest.fixture(scope="module", autouse=True)
def registered(spark, example):
    punchloom.register_reports(spark, example, TODAY)


@pytest.mark.together
@pytest.mark.parametrize(
    ("report", "sql_arguments", "arguments"),
    [
        ("daily_report", "", {}),
        ("daily_report", "'2'", {"employee_id": "2"}),
        (
            "daily_report",
            "NULL, DATE '2025-06-02', DATE '2025-06-20', 5, offset => 3",
            {
                "start_date": day("06-02"),
                "end_date": day("06-20"),
                "limit": 5,
                "offset": 3,
            },
        ),
        (
            "daily_report",
            r"filter_by => 'name', search_term => r'\O_o'",
            {"filter_by": "name", "search_term": r"\O_o"},
        ),
        (
            "daily_report",
            "filter_by => 'status', search_term => 'absent'",
            {"filter_by": "status", "search_term": "absent"},
        ),
        ("monthly_grid", "", {}),
        ("monthly_grid_paged", "search_term => 'stone'", {"search_term": "stone"}),
        (
            "monthly_grid_paged",
            "limit => NULL, offset => 1",
            {"limit": None, "offset": 1},
        ),
        (
            "attendance_calendar",
            "DATE '2025-06-03', DATE '2025-07-31', '2'",
            {"start_date": day("06-03"), "end_date": day("07-31"), "employee_id": "2"},
        ),
    ],
)
def test_sql_call_equals_python_call(spark, example, report, sql_arguments, arguments):
    sql_df = spark.sql(f"SELECT * FROM {report}({sql_arguments})")
    python_df = getattr(punchloom, report)(example, as_of=TODAY, **arguments)
    assert sql_df.dtypes == python_df.dtypes
    assert collect_tuples(sql_df) == collect_tuples(python_df)
