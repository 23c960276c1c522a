"""Aggregation of daily rows into one row per badge for the monthly reports.

Each daily row has a ``cell``, ``counted_micros`` and ``weight``. With overlapping leave, a day
counts once per covering period; ``weight`` stores that count so the row is not duplicated.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from punchloom.functions.columns import named
from punchloom.functions.time import MICROS_PER_MINUTE, hours_text
from punchloom.operators.skew import join_summary

DAY_COLUMNS = tuple(f"{day:02d}" for day in range(1, 32))

# Multiple months or shifts can map to the same column. The lexicographic maximum is kept, so a
# label takes precedence over a duration.
DAY_CELLS = {
    day: f"max(if(day(shift_date) = {int(day)}, cell, NULL))" for day in DAY_COLUMNS
}

# A daily row's contribution to each total.
DAILY_CONTRIBUTIONS = {
    "micros": "counted_micros * weight",
    "absences": "if(status_code = 'A' AND NOT on_leave, weight, 0)",
    "leave_days": "if(on_leave, weight, 0)",
}

# The calendar pre-aggregates to one row per date, which bounds the list collected for each badge.
DATE_AGGREGATES = {"cell": "max(cell)"} | {
    name: f"sum({sql})" for name, sql in DAILY_CONTRIBUTIONS.items()
}

ATTENDANCE_MAP_AGGREGATES = {"daily_attendance": """
        map_from_entries(sort_array(collect_list(struct(string(shift_date), cell))))"""}


def build_total_aggregates(
    micros: str, absences: str, leave_days: str
) -> dict[str, str]:
    """Return SQL for hours, absence and leave totals. Time is summed, then floored to minutes."""
    return {
        "total_hours": hours_text(f"sum({micros}) div {MICROS_PER_MINUTE}"),
        "total_absent": f"int(sum({absences}))",
        "total_leave": f"int(sum({leave_days}))",
    }


TOTAL_AGGREGATES = build_total_aggregates(**DAILY_CONTRIBUTIONS)
GRID_AGGREGATES = DAY_CELLS | TOTAL_AGGREGATES
CALENDAR_AGGREGATES = ATTENDANCE_MAP_AGGREGATES | build_total_aggregates(
    *DAILY_CONTRIBUTIONS
)


def _aggregate_by_badge(rows: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    return rows.groupBy("employee_id").agg(*named(**aggregates))


def grid_summary(days: DataFrame) -> DataFrame:
    """Compute each badge's 31 day columns and totals in a single aggregation."""
    return _aggregate_by_badge(days, GRID_AGGREGATES)


def calendar_summary(days: DataFrame) -> DataFrame:
    """Compute each badge's totals and a map from ISO date to cell, sorted by date."""
    grouped = days.filter("shift_date IS NOT NULL").groupBy("employee_id", "shift_date")
    return _aggregate_by_badge(
        grouped.agg(*named(**DATE_AGGREGATES)), CALENDAR_AGGREGATES
    )


def pivot_days(days: DataFrame) -> DataFrame:
    """Pivot to one column per day of the month, with nulls where the badge is not rostered."""
    return _aggregate_by_badge(days, DAY_CELLS)


def collect_calendar(days: DataFrame) -> DataFrame:
    """Return each badge's ``daily_attendance`` map, omitting unrostered dates."""
    return calendar_summary(days).select("employee_id", "daily_attendance")


def total_hours(days: DataFrame) -> DataFrame:
    """Return each badge's total counted time, formatted as ``H:MM``."""
    return _aggregate_by_badge(days, TOTAL_AGGREGATES).select(
        "employee_id", "total_hours"
    )


def count_absence_and_leave(days: DataFrame) -> DataFrame:
    """Count absent days and leave days for each badge."""
    return _aggregate_by_badge(days, TOTAL_AGGREGATES).select(
        "employee_id", "total_absent", "total_leave"
    )


def distinct_employees(rows: DataFrame) -> DataFrame:
    """Return the distinct badge and name pairs, one per report row."""
    return rows.select("employee_id", "name").distinct()


def join_employee_days(
    employees: DataFrame, summary: DataFrame, how: str = "left"
) -> DataFrame:
    """Join employees to their badge's summary. Employees sharing a badge each get all its days."""
    return join_summary(employees, summary, ["employee_id"], how)
