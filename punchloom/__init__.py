"""Time and attendance on Apache Spark: match clock punches to a shift roster and report on them."""

from punchloom.plans.daily import ALL_ROWS, daily_report
from punchloom.plans.days import attendance_days
from punchloom.plans.facts import shift_facts
from punchloom.plans.monthly import (
    attendance_calendar,
    calendar_as_json,
    monthly_grid,
    monthly_grid_paged,
)
from punchloom.plans.sql_functions import register_reports
from punchloom.session import get_session
from punchloom.sources.tables import Tables

__all__ = [
    "ALL_ROWS",
    "Tables",
    "attendance_calendar",
    "attendance_days",
    "calendar_as_json",
    "daily_report",
    "get_session",
    "monthly_grid",
    "monthly_grid_paged",
    "register_reports",
    "shift_facts",
]
