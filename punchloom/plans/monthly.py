"""The three monthly reports: one row per employee, with a cell per day and totals.

They cover the same days but apply different counting rules:

==============================  =====================  =====================  ==================
Situation                       grid                   paged grid             calendar
==============================  =====================  =====================  ==================
Work during leave               hours counted          not counted            not counted
Work on a rest day              label, hours counted   label, not counted     time, counted
Null shift code                 matches punches        matches punches        always absent
==============================  =====================  =====================  ==================
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import Rows, expr_columns, add_columns
from punchloom.operators import filters, paging, rules, summaries
from punchloom.operators.leave import count_leave_overlaps, match_leave
from punchloom.operators.lookups import filter_by_badges
from punchloom.operators.matching import (
    punch_window,
    prune_punches_by_range,
    compute_punch_stats,
)
from punchloom.plans.facts import BREAK_SETTINGS, FACT_TABLES, facts_from_tallies
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import materialize

_MONTHLY_REPORT_TABLES = (*FACT_TABLES, "leave_periods")

Rule = Callable[[Rows], Rows]


@dataclass(frozen=True)
class MonthlyReportSpec:
    """The rules that define a monthly report."""

    match_null_shift: bool
    status_code: Rule
    cell: Rule
    hours: Rule
    summary: Callable[[DataFrame], DataFrame]

    def days(self, tables: Tables) -> DataFrame:
        """Return one daily row per shift fact, with its cell, counted time and weight."""
        window_fn = partial(punch_window, match_null_shift=self.match_null_shift)
        return self.days_from_tallies(
            compute_punch_stats(tables.roster, tables.punches, window_fn), tables
        )

    def days_from_tallies(self, punch_stats: DataFrame, tables: Tables) -> DataFrame:
        facts = facts_from_tallies(punch_stats, tables, BREAK_SETTINGS)
        return self.judged(
            match_leave(facts, count_leave_overlaps(tables.leave_periods))
        )

    def judged(self, facts: Rows) -> Rows:
        """Add cell, counted time and weight to facts with net time and a leave overlap count."""
        days = add_columns(facts, weight="coalesce(covering_periods, 1)")
        return self.hours(self.cell(self.status_code(days)))

    def fill(self, employees: DataFrame, tables: Tables) -> DataFrame:
        """Join each employee (badge and name) to their daily cells and totals."""
        tables = tables.replace(
            punches=prune_punches_by_range(tables.punches, tables.roster)
        )
        return summaries.join_employee_days(employees, self.summary(self.days(tables)))


GRID = MonthlyReportSpec(
    match_null_shift=True,
    status_code=rules.grid_status_code,
    cell=rules.grid_cell,
    hours=rules.all_hours,
    summary=summaries.grid_summary,
)
PAGED_GRID = replace(GRID, hours=rules.workday_hours)
CALENDAR = MonthlyReportSpec(
    match_null_shift=False,
    status_code=rules.calendar_status_code,
    cell=rules.calendar_cell,
    hours=rules.non_leave_hours,
    summary=summaries.calendar_summary,
)


def monthly_grid(
    tables: Tables,
    start_date: date | None = None,
    end_date: date | None = None,
    employee_id: str | None = None,
    search_term: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Build the monthly grid, with a column for each day of the month, sorted by badge.

    Args:
        start_date, end_date: Inclusive date range. The bounds default independently to the first
            and last day of the current month.
        employee_id: Return only this badge, including its absences.
        search_term: Return only employees whose name or badge contains this term.
        as_of: The date to treat as today. Defaults to the current date.
    """
    tables.open_together(*_MONTHLY_REPORT_TABLES)
    tables = select_period(tables, start_date, end_date, as_of)
    tables = _select_employees(tables, employee_id, search_term)
    return paging.sort_by_employee(GRID.fill(get_rostered_employees(tables), tables))


def monthly_grid_paged(
    tables: Tables,
    start_date: date | None = None,
    end_date: date | None = None,
    employee_id: str | None = None,
    search_term: str | None = None,
    limit: int | None = paging.MONTHLY_PAGE_ROWS,
    offset: int | None = 0,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Build a page of the monthly grid, counting hours only on regular workdays.

    Takes the arguments of :func:`monthly_grid`. A ``limit`` of ``None`` returns all rows, and
    ``total_count`` is the row count before pagination.
    """
    tables.open_together(*_MONTHLY_REPORT_TABLES)
    tables = select_period(tables, start_date, end_date, as_of)
    return _build_report_page(
        PAGED_GRID, _select_employees(tables, employee_id, search_term), limit, offset
    )


def attendance_calendar(
    tables: Tables,
    start_date: date | None = None,
    end_date: date | None = None,
    employee_id: str | None = None,
    search_term: str | None = None,
    limit: int | None = paging.MONTHLY_PAGE_ROWS,
    offset: int | None = 0,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Build a page of employees, each with a date-to-cell map over a range of any length.

    Takes the arguments of :func:`monthly_grid_paged`.
    """
    tables.open_together(*_MONTHLY_REPORT_TABLES)
    tables = select_period(tables, start_date, end_date, as_of)
    return _build_report_page(
        CALENDAR, _select_employees(tables, employee_id, search_term), limit, offset
    )


def calendar_as_json(calendar: DataFrame) -> DataFrame:
    """Serialize ``daily_attendance`` to JSON, for clients and formats without a map type."""
    return calendar.withColumns(
        expr_columns(daily_attendance="to_json(daily_attendance)")
    )


def select_period(
    tables: Tables,
    start_date: date | None,
    end_date: date | None,
    as_of: date | None = None,
) -> Tables:
    """Filter the roster and leave periods to a date range, by default the month of ``as_of``."""
    period = (start_date, end_date, as_of)
    return tables.replace(
        roster=filters.filter_month_range(tables.roster, *period),
        leave_periods=filters.filter_overlapping_leave(tables.leave_periods, *period),
    )


def get_rostered_employees(tables: Tables) -> DataFrame:
    """Return the distinct (badge, name) pairs of the employees on the roster."""
    return filter_by_badges(
        summaries.distinct_employees(tables.employees), tables.roster
    )


def _select_employees(
    tables: Tables, employee_id: str | None, search_term: str | None
) -> Tables:
    employees = filters.search_employees(tables.employees, search_term)
    roster = filters.filter_rostered_employee(tables.roster, employee_id)
    return tables.replace(
        employees=filters.filter_rostered_employee(employees, employee_id),
        roster=roster if search_term is None else filter_by_badges(roster, employees),
        punches=filters.filter_rostered_employee(tables.punches, employee_id),
    )


def _build_report_page(
    spec: MonthlyReportSpec, tables: Tables, limit: int | None, offset: int | None
) -> DataFrame:
    """Paginate the employees first, then build the report for only the badges on the page.

    A page is a contiguous range of sorted badges, so its min and max badge form a range filter
    that is pushed down to the roster and punch scans.
    """
    all_employees = get_rostered_employees(tables)
    if limit is None and not offset:
        page_employees = paging.with_total_count(
            all_employees, "total_count", data_type="int"
        )
    else:
        page = paging.page_employees(all_employees, limit, offset)
        page_employees = materialize(
            paging.with_total_count(page, "total_count", all_employees, "int")
        )
        min_badge, max_badge = page_employees.selectExpr(
            "min(employee_id)", "max(employee_id)"
        ).first()
        in_badge_range = F.col("employee_id").between(
            F.lit(min_badge), F.lit(max_badge)
        )
        tables = tables.replace(
            **{
                table: tables[table].filter(in_badge_range)
                for table in ("employees", "roster", "punches")
            }
        )
    report = spec.fill(page_employees, tables).selectExpr(
        "* EXCEPT (total_count)", "total_count"
    )
    return paging.sort_by_employee(report)
