"""Filters and searches for report parameters. Passing ``None`` disables a filter."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchloom.functions.text import contains_term
from punchloom.functions.time import reporting_date

SEARCH_FIELDS = ("employee_id", "name", "shift")


def filter_date_range(
    roster: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Keep rows whose ``shift_date`` is within the given inclusive bounds."""
    if start_date is not None:
        roster = roster.filter(F.col("shift_date") >= start_date)
    if end_date is not None:
        roster = roster.filter(F.col("shift_date") <= end_date)
    return roster


def _resolve_month_range(
    start_date: date | None, end_date: date | None, as_of: date | None
) -> tuple[Column, Column]:
    return (
        (
            F.trunc(reporting_date(as_of), "month")
            if start_date is None
            else F.lit(start_date)
        ),
        F.last_day(reporting_date(as_of)) if end_date is None else F.lit(end_date),
    )


def filter_month_range(
    roster: DataFrame,
    start_date: date | None,
    end_date: date | None,
    as_of: date | None = None,
) -> DataFrame:
    """Filter by date range. A missing bound defaults to the start or end of the ``as_of`` month."""
    return roster.filter(
        F.col("shift_date").between(*_resolve_month_range(start_date, end_date, as_of))
    )


def filter_overlapping_leave(
    leave_periods: DataFrame,
    start_date: date | None,
    end_date: date | None,
    as_of: date | None = None,
) -> DataFrame:
    """Keep leave periods that overlap the range used by :func:`filter_month_range`."""
    range_start, range_end = _resolve_month_range(start_date, end_date, as_of)
    return leave_periods.filter(
        (F.col("leave_start") <= range_end) & (F.col("leave_end") >= range_start)
    )


def filter_closed_days(roster: DataFrame, as_of: date | None) -> DataFrame:
    """Keep rows dated before the reporting date."""
    return roster.filter(F.col("shift_date") < reporting_date(as_of))


def close_days_before(windows: DataFrame, as_of: date | None) -> DataFrame:
    """Set ``window_start`` to null from the reporting date on, so those rows match no punches."""
    is_closed = F.col("shift_date") < reporting_date(as_of)
    return windows.withColumn("window_start", F.when(is_closed, F.col("window_start")))


def filter_rostered_employee(df: DataFrame, employee_id: str | None) -> DataFrame:
    """Keep rows that exactly match ``employee_id``."""
    return df if employee_id is None else df.filter(F.col("employee_id") == employee_id)


def filter_punched_employee(facts: DataFrame, employee_id: str | None) -> DataFrame:
    """Keep the given badge's shifts that have at least one punch."""
    if employee_id is None:
        return facts
    return filter_rostered_employee(facts, employee_id).filter("punch_count > 0")


def search_by_field(
    df: DataFrame, term: str | None, filter_by: str | None
) -> DataFrame:
    """Search one of ``SEARCH_FIELDS``. ``all`` ignores the term; unknown fields return no rows."""
    if term is None or filter_by in (None, "all"):
        return df
    return df.filter(
        contains_term(filter_by, term) if filter_by in SEARCH_FIELDS else "false"
    )


def search_employees(df: DataFrame, term: str | None) -> DataFrame:
    """Keep rows whose ``name`` or ``employee_id`` contains the term."""
    if term is None:
        return df
    return df.filter(contains_term("name", term) | contains_term("employee_id", term))


def search_by_status(df: DataFrame, term: str | None) -> DataFrame:
    """Keep rows whose computed status contains the term."""
    return df if term is None else df.filter(contains_term("status", term))
