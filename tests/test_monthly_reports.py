import json
from datetime import date

import pytest

from punchloom import (
    attendance_calendar,
    calendar_as_json,
    monthly_grid,
    monthly_grid_paged,
)
from tests.support import at, day, make_tables, collect_tuples
from tests.worked_example import CASES, NAMES, TODAY

JUNE_CASES = [case for case in CASES if case.day.startswith("06")]


def _make_grid_row(badge: str, *totals: object) -> tuple:
    cells = {int(case.day[3:]): case.grid for case in JUNE_CASES if case.badge == badge}
    return (
        badge,
        NAMES[badge],
        *(cells.get(day_of_month) for day_of_month in range(1, 32)),
        *totals,
    )


def _make_calendar_row(badge: str, *totals: object) -> tuple:
    cells = {
        f"2025-{case.day}": case.calendar for case in JUNE_CASES if case.badge == badge
    }
    return badge, NAMES[badge], json.dumps(cells, separators=(",", ":")), *totals


def test_grid_counts_all_hours(example):
    assert collect_tuples(monthly_grid(example, as_of=TODAY)) == [
        _make_grid_row("10", "109:38", 2, 3),
        _make_grid_row("2", "8:00", 0, 3),
    ]


def test_paged_grid_counts_only_working_days(example):
    assert collect_tuples(monthly_grid_paged(example, as_of=TODAY)) == [
        _make_grid_row("10", "95:08", 2, 3, 2),
        _make_grid_row("2", "8:00", 0, 3, 2),
    ]


def test_calendar_counts_rest_days_but_not_shifts_without_code(example):
    assert collect_tuples(
        calendar_as_json(attendance_calendar(example, as_of=TODAY))
    ) == [
        _make_calendar_row("10", "90:38", 3, 3, 2),
        _make_calendar_row("2", "8:00", 0, 3, 2),
    ]


@pytest.mark.together
@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({"limit": 1}, [("10", "95:08", 2)]),
        ({"limit": None, "offset": 1}, [("2", "8:00", 2)]),
        ({"offset": 2}, []),
        ({"employee_id": "2"}, [("2", "8:00", 1)]),
        ({"search_term": "a s"}, [("10", "95:08", 1)]),
        ({"end_date": day("05-31")}, []),
        ({"end_date": day("06-01")}, [("10", "9:20", 2), ("2", "0:00", 2)]),
    ],
    ids=str,
)
def test_paged_grid_applies_filters_and_pagination(example, arguments, expected):
    page_df = monthly_grid_paged(example, as_of=TODAY, **arguments)
    assert (
        collect_tuples(page_df.select("employee_id", "total_hours", "total_count"))
        == expected
    )


def test_label_overrides_duration_when_two_months_share_day_column(example):
    grid_df = monthly_grid(example, day("06-01"), day("07-31"), "2")
    assert collect_tuples(grid_df.select("04", "total_hours", "total_absent")) == [
        ("Absent", "8:00", 1)
    ]


def test_employees_sharing_badge_each_get_all_badge_days(spark):
    start = at("06-02 09:00")
    end = at("06-02 10:00:30")
    tables = make_tables(
        spark,
        employees=[(1, "7", "Ada"), (2, "7", None)],
        roster=[("7", day("06-02"), "DAY", start, end)],
        punches=[("7", start), ("7", end)],
    )
    rows = collect_tuples(
        monthly_grid(tables, as_of=TODAY).select("name", "02", "total_hours")
    )
    assert rows == [("Ada", "01:00", "2:01"), (None, "01:00", "2:01")]


def test_default_month_includes_leap_day(spark):
    roster = [("7", date(2024, 2, 29), "HOLIDAY"), ("7", date(2024, 3, 1), "HOLIDAY")]
    tables = make_tables(spark, employees=[(1, "7", "Ada")], roster=roster)
    grid_df = monthly_grid(tables, as_of=date(2024, 2, 3))
    assert collect_tuples(grid_df.select("01", "29")) == [(None, "Holiday")]
