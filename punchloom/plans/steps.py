"""Each report step as a standalone job over a directory of Parquet tables.

Use these to debug a disputed figure by inspecting the output of a single filter, join or rule.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from punchloom.dates import DEFAULT_AS_OF
from punchloom.operators import (
    filters,
    leave,
    lookups,
    matching,
    paging,
    rules,
    summaries,
)
from punchloom.plans.daily import DailyPlan
from punchloom.plans.facts import PERSON_SHIFT_COLUMNS, build_facts
from punchloom.plans.jobs import PERIOD_END, PERIOD_START
from punchloom.plans.monthly import (
    CALENDAR,
    GRID,
    PAGED_GRID,
    calendar_as_json,
    get_rostered_employees,
)
from punchloom.sources.tables import Tables

_load_tables = Tables.from_parquet


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_facts(_load_tables(spark, data_dir))


def _select_shift_columns(facts: DataFrame, *columns: str) -> DataFrame:
    return facts.select(*PERSON_SHIFT_COLUMNS, "punch_count", *columns)


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = PERIOD_START,
    end_date: date | None = PERIOD_END,
) -> DataFrame:
    """Filter the roster to a date range."""
    return filters.filter_date_range(
        _load_tables(spark, data_dir).roster, start_date, end_date
    )


def filter_month_range(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Filter the roster to the current month."""
    return filters.filter_month_range(
        _load_tables(spark, data_dir).roster, None, None, as_of
    )


def filter_overlapping_leave(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the leave periods that overlap the current month."""
    leave_periods = _load_tables(spark, data_dir).leave_periods
    return filters.filter_overlapping_leave(leave_periods, None, None, as_of)


def filter_rostered_employee(
    spark: SparkSession, data_dir: str, employee_id: str = "1007"
) -> DataFrame:
    """Filter the roster to one badge."""
    return filters.filter_rostered_employee(
        _load_tables(spark, data_dir).roster, employee_id
    )


def filter_punched_employee(
    spark: SparkSession, data_dir: str, employee_id: str = "1007"
) -> DataFrame:
    """Return one badge's shifts that have at least one punch."""
    return _select_shift_columns(
        filters.filter_punched_employee(_facts(spark, data_dir), employee_id)
    )


def search_by_field(
    spark: SparkSession,
    data_dir: str,
    search_term: str = "n_ght",
    filter_by: str = "shift",
) -> DataFrame:
    """Return the rostered shifts whose badge, name or shift contains the search term."""
    return filters.search_by_field(
        join_employees(spark, data_dir), search_term, filter_by
    )


def search_employees(
    spark: SparkSession, data_dir: str, search_term: str = "ar"
) -> DataFrame:
    """Return the employees whose name or badge contains the search term."""
    return filters.search_employees(
        _load_tables(spark, data_dir).employees, search_term
    )


def search_by_status(
    spark: SparkSession,
    data_dir: str,
    search_term: str = "leave",
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the shifts whose computed status contains the search term."""
    return filters.search_by_status(daily_status(spark, data_dir, as_of), search_term)


def punch_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the punch-matching window to each roster row."""
    return matching.punch_window(_load_tables(spark, data_dir).roster)


def close_days_before(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the daily report's windows, which match no punches until their date has passed."""
    return filters.close_days_before(punch_window(spark, data_dir), as_of)


def match_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each distinct roster row to the punches in its window."""
    tables = _load_tables(spark, data_dir)
    return matching.match_punches(tables.roster, tables.punches)


def join_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each roster row to the employees with its badge."""
    tables = _load_tables(spark, data_dir)
    return lookups.join_employees(tables.roster, tables.employees).select(
        *PERSON_SHIFT_COLUMNS
    )


def join_shift_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each roster row to the policies for its shift code."""
    tables = _load_tables(spark, data_dir)
    return lookups.join_shift_policy(
        tables.roster, lookups.with_policy_code(tables.shift_policies)
    )


def match_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each rostered shift to the leave periods that cover it."""
    leave_periods = _load_tables(spark, data_dir).leave_periods
    return leave.match_leave(join_employees(spark, data_dir), leave_periods)


def join_leave_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the leave type name to each leave period."""
    tables = _load_tables(spark, data_dir)
    return leave.join_leave_type(tables.leave_periods, tables.leave_types)


def resolve_in_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each shift's clock-in and clock-out times."""
    return _select_shift_columns(
        rules.resolve_in_out(_facts(spark, data_dir)), "actual_in", "actual_out"
    )


def net_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shift's worked time after deducting its break."""
    return _select_shift_columns(_facts(spark, data_dir), "net_micros", "duration")


def duration_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shift's worked time in decimal hours."""
    return _select_shift_columns(
        rules.duration_hours(_facts(spark, data_dir)), "duration_hours"
    )


def overtime_after_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shift's overtime past its scheduled end and grace period."""
    return _select_shift_columns(
        rules.overtime_after_shift(_facts(spark, data_dir)), "regular_ot"
    )


def overtime_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shift's overtime for working on a public holiday."""
    return _select_shift_columns(
        rules.overtime_holiday(_facts(spark, data_dir)), "holiday_ot"
    )


def overtime_weekly_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shift's overtime for working on a weekly day off."""
    return _select_shift_columns(
        rules.overtime_weekly_off(_facts(spark, data_dir)), "weekly_off_ot"
    )


def overtime_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shift's total overtime."""
    facts = (
        _facts(spark, data_dir)
        .transform(rules.overtime_after_shift)
        .transform(rules.overtime_holiday)
        .transform(rules.overtime_weekly_off)
    )
    return _select_shift_columns(rules.overtime_total(facts), "total_ot")


def day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each shift as a rest day, absent or attended."""
    return _select_shift_columns(rules.day_type(_facts(spark, data_dir)), "day_type")


def daily_status(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each shift's status in the daily report."""
    report_rows = DailyPlan(as_of).rows(_load_tables(spark, data_dir))
    return report_rows.select(
        "employee_id", "name", "shift_date", "shift", "punch_count", "status"
    )


def grid_status_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's status code in the monthly grids."""
    return _select_shift_columns(
        GRID.days(_load_tables(spark, data_dir)), "status_code"
    )


def calendar_status_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's status code in the calendar."""
    return _select_shift_columns(
        CALENDAR.days(_load_tables(spark, data_dir)), "status_code"
    )


def grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's cell value in the monthly grids."""
    return _select_shift_columns(GRID.days(_load_tables(spark, data_dir)), "cell")


def calendar_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's cell value in the calendar."""
    return _select_shift_columns(CALENDAR.days(_load_tables(spark, data_dir)), "cell")


def workday_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each shift contributes to the paged grid's total."""
    return _select_shift_columns(
        PAGED_GRID.days(_load_tables(spark, data_dir)), "counted_micros"
    )


def non_leave_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each shift contributes to the calendar's total."""
    return _select_shift_columns(
        CALENDAR.days(_load_tables(spark, data_dir)), "counted_micros"
    )


def distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (badge, name) pairs of the employees on the roster."""
    return get_rostered_employees(_load_tables(spark, data_dir))


def pivot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the whole roster by day of month, taking the max cell value per badge and day."""
    return summaries.pivot_days(GRID.days(_load_tables(spark, data_dir)))


def collect_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each badge's calendar over the whole roster, as JSON."""
    return calendar_as_json(
        summaries.collect_calendar(CALENDAR.days(_load_tables(spark, data_dir)))
    )


def total_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each badge's hours over the whole roster."""
    return summaries.total_hours(GRID.days(_load_tables(spark, data_dir)))


def count_absence_and_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each badge's absent days and leave days over the whole roster."""
    return summaries.count_absence_and_leave(GRID.days(_load_tables(spark, data_dir)))


def join_employee_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rostered employee to their badge's total hours, even if the badge is shared."""
    return summaries.join_employee_days(
        distinct_employees(spark, data_dir), total_hours(spark, data_dir)
    )


def with_total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the total row count to each rostered shift."""
    return paging.with_total_count(join_employees(spark, data_dir), "total_records")


def sort_by_date_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the rostered shifts in daily report order."""
    return paging.sort_by_date_employee(join_employees(spark, data_dir))


def sort_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the rostered employees in monthly report order."""
    return paging.sort_by_employee(distinct_employees(spark, data_dir))


def page_shifts(
    spark: SparkSession, data_dir: str, limit: int | None = None, offset: int = 0
) -> DataFrame:
    """Return a page of the rostered shifts."""
    return paging.page_shifts(join_employees(spark, data_dir), limit, offset)


def page_employees(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = paging.MONTHLY_PAGE_ROWS,
    offset: int = 0,
) -> DataFrame:
    """Return a page of the rostered employees."""
    return paging.page_employees(distinct_employees(spark, data_dir), limit, offset)
