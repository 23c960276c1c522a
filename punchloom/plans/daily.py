"""The daily report: arrival, departure, worked time, status and overtime for every shift."""

from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import Rows, ascending, expr_columns
from punchloom.operators import filters, paging, rules
from punchloom.operators.leave import (
    join_leave_type,
    match_leave,
    resolve_leave_overlaps,
    deduplicate_leave_types,
)
from punchloom.operators.lookups import (
    deduplicate_employees_with_counts,
    filter_by_badges,
)
from punchloom.operators.matching import (
    punch_window,
    prune_punches_by_range,
    compute_punch_stats,
)
from punchloom.plans.facts import (
    DAILY_SETTINGS,
    EXCESS_SETTINGS,
    FACT_TABLES,
    facts_from_tallies,
    empty_punch_stats,
)
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import materialize

ALL_ROWS = "all"

PUNCH_COUNT_AS_INT = """coalesce(try_cast(punch_count AS INT), raise_error(
    'Badge ' || employee_id || ' has a punch_count of ' || punch_count
    || ', too large for 32 bits; ask for wide_counts'))"""

_PLANNED_COLUMNS = (
    "employee_id",
    "name",
    "shift_date",
    "shift",
    "expected_in",
    "expected_out",
)
_RECORDED_COLUMNS = (
    "punch_count",
    "first_punch",
    "last_punch",
    "on_leave",
    "leave_name",
)

DAILY_COLUMNS = (
    *_PLANNED_COLUMNS,
    "actual_in",
    "actual_out",
    "punch_count",
    "duration",
    "status",
    "regular_ot",
    "holiday_ot",
    "weekly_off_ot",
    "total_ot",
)

# Regular overtime rules by name, each with the policy settings its facts must include.
OVERTIME_RULES = {
    "after_shift": (rules.overtime_after_shift, DAILY_SETTINGS),
    "excess_hours": (rules.overtime_excess_hours, EXCESS_SETTINGS),
}


@dataclass(frozen=True)
class DailyPlan:
    """Options that determine how the daily report's rows are computed."""

    as_of: date | None = None
    dedupe_leave: bool = False
    overtime_rule: str = "after_shift"
    wide_counts: bool = False

    def __post_init__(self) -> None:
        if self.overtime_rule not in OVERTIME_RULES:
            raise ValueError(f"overtime_rule must be one of {sorted(OVERTIME_RULES)}")

    def rows(self, tables: Tables) -> DataFrame:
        """Return all report rows, unsorted and without ``total_records``."""
        return self._formatted(self._facts(tables))

    def whole(self, tables: Tables) -> DataFrame:
        """Return all report rows, sorted and with ``total_records``.

        The facts are materialized so that the count, range sampling and sort do not each recompute
        the joins. They are written and shuffled as numbers, and formatted only in the sort stage.
        """
        _, settings = OVERTIME_RULES[self.overtime_rule]
        facts = materialize(
            self._facts(tables).select(*_PLANNED_COLUMNS, *settings, *_RECORDED_COLUMNS)
        )
        partitioned = facts.repartitionByRange(
            *ascending(*paging.shift_sort_columns(_PLANNED_COLUMNS))
        )
        rows = paging.sort_by_date_employee(
            self._formatted(rules.net_duration(partitioned))
        )
        return paging.with_total_count(rows, "total_records", facts)

    def outline(self, tables: Tables) -> DataFrame:
        """Return the employee, date and shift of each report row without scanning punches."""
        rows = self._lay_out(empty_punch_stats(tables.roster), tables)
        return rows.select("employee_id", "name", "shift_date", "shift")

    def judged(self, facts: Rows) -> Rows:
        """Add arrival, departure, status and overtime to facts with net time and leave columns."""
        add_regular_overtime, _ = OVERTIME_RULES[self.overtime_rule]
        facts = rules.daily_status(rules.day_type(rules.resolve_in_out(facts)))
        facts = rules.overtime_weekly_off(
            rules.overtime_holiday(add_regular_overtime(facts))
        )
        return rules.overtime_total(facts)

    def _facts(self, tables: Tables) -> DataFrame:
        return self._lay_out(
            compute_punch_stats(tables.roster, tables.punches, self._window), tables
        )

    def _formatted(self, facts: DataFrame) -> DataFrame:
        count_columns = expr_columns(
            punch_count="punch_count" if self.wide_counts else PUNCH_COUNT_AS_INT
        )
        return self.judged(facts).withColumns(count_columns).select(*DAILY_COLUMNS)

    def _window(self, roster: DataFrame) -> DataFrame:
        return filters.close_days_before(punch_window(roster), self.as_of)

    def _lay_out(self, punch_stats: DataFrame, tables: Tables) -> DataFrame:
        _, settings = OVERTIME_RULES[self.overtime_rule]
        leave_periods = tables.leave_periods
        leave_types = tables.leave_types
        if self.dedupe_leave:
            leave_periods = resolve_leave_overlaps(leave_periods)
            leave_types = deduplicate_leave_types(leave_types)
        employees = deduplicate_employees_with_counts(tables.employees)
        build_employee_facts = partial(
            facts_from_tallies, punch_stats, tables, settings
        )
        return match_leave(
            employees,
            join_leave_type(leave_periods, leave_types),
            days_of=build_employee_facts,
        )


def daily_report(
    tables: Tables,
    employee_id: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
    limit: int | Literal["all"] | None = None,
    offset: int | None = None,
    search_term: str | None = None,
    filter_by: str | None = None,
    *,
    as_of: date | None = None,
    enable_status_search: bool = False,
    keep_unpunched_days: bool = False,
    dedupe_leave: bool = False,
    overtime_rule: str = "after_shift",
    wide_counts: bool = False,
) -> DataFrame:
    """Return a page of the daily report, sorted by date and badge, with the total match count.

    Args:
        employee_id: Return this badge's time card, which includes only shifts with punches.
        start_date, end_date: Optional inclusive bounds on the roster date.
        limit, offset: Pagination. The limit defaults to 1000 rows; ``ALL_ROWS`` disables it.
        search_term, filter_by: Search ``employee_id``, ``name`` or ``shift``. The term is ignored
            if the field is ``all`` or omitted; any other field matches no rows.
        as_of: Reporting date. Only earlier dates show punches. Defaults to the current date.
        enable_status_search: Also accept ``status`` as a search field.
        keep_unpunched_days: Keep absences, leave and unworked rest days on a time card.
        dedupe_leave: Return a shift only once even if multiple leave periods cover it.
        overtime_rule: ``after_shift`` or ``excess_hours``.
        wide_counts: Use a 64-bit ``punch_count``. Otherwise, 32-bit overflow raises an error.
    """
    page_size = (
        None
        if limit == ALL_ROWS
        else paging.DAILY_PAGE_ROWS if limit is None else limit
    )
    paging.validate_page_bounds(page_size, offset)
    plan = DailyPlan(as_of, dedupe_leave, overtime_rule, wide_counts)
    tables.open_together(*FACT_TABLES, "leave_periods", "leave_types")
    status_term = (
        search_term if enable_status_search and filter_by == "status" else None
    )
    time_card_badge = None if keep_unpunched_days else employee_id
    if status_term is None:
        tables = _push_down_search(tables, search_term, filter_by)
    tables = tables.replace(
        roster=filters.filter_rostered_employee(tables.roster, employee_id),
        punches=filters.filter_rostered_employee(tables.punches, employee_id),
    )
    if time_card_badge is None and status_term is None:
        if page_size is not None:
            roster = filters.filter_date_range(tables.roster, start_date, end_date)
            return _page_by_dates(
                plan, tables.replace(roster=roster), page_size, offset or 0
            )
        if not offset:
            return plan.whole(filter_tables_by_dates(tables, start_date, end_date))

    rows = plan.rows(filter_tables_by_dates(tables, start_date, end_date))
    rows = filters.search_by_status(
        filters.filter_punched_employee(rows, time_card_badge), status_term
    )
    sort_columns = paging.shift_sort_columns(DAILY_COLUMNS)
    if time_card_badge is not None and page_size is not None:
        rows = rows.withColumns(
            expr_columns(total_records="count(*) OVER (PARTITION BY employee_id)")
        )
        return paging.take_page(rows, sort_columns, page_size, offset)
    # Materialize so that the count, range sampling and sort do not each recompute the joins.
    rows = materialize(rows)
    page = paging.take_page(rows, sort_columns, page_size, offset)
    return paging.with_total_count(page, "total_records", rows)


def filter_tables_by_dates(
    tables: Tables, start_date: date | None, end_date: date | None
) -> Tables:
    """Filter the roster to a date range and prune punches that cannot match it."""
    if start_date is None and end_date is None:
        return tables
    roster = filters.filter_date_range(tables.roster, start_date, end_date)
    return tables.replace(
        roster=roster, punches=prune_punches_by_range(tables.punches, roster)
    )


def _push_down_search(tables: Tables, term: str | None, field: str | None) -> Tables:
    """Push the search filter down to the source tables containing the field, before any joins."""
    if term is None:
        return tables
    if field == "name":
        employees = filters.search_by_field(tables.employees, term, field)
        roster = filter_by_badges(tables.roster, employees)
        return tables.replace(employees=employees, roster=roster)
    if field == "employee_id":
        tables = tables.replace(
            punches=filters.search_by_field(tables.punches, term, field)
        )
    return tables.replace(roster=filters.search_by_field(tables.roster, term, field))


def _page_by_dates(
    plan: DailyPlan, tables: Tables, limit: int, offset: int
) -> DataFrame:
    """Return a page, matching punches only for the dates it covers.

    Row counts per date do not depend on punches. They determine the total count, the dates the
    page spans, and the page's offset within those dates.
    """
    date_counts = plan.outline(tables).groupBy("shift_date").count().collect()
    total_rows, skipped_rows, page_dates = 0, 0, []
    for day, row_count in sorted(date_counts, key=lambda row: (row[0] is None, row[0])):
        if total_rows + row_count <= offset:
            skipped_rows += row_count
        elif total_rows < offset + limit:
            page_dates.append(day)
        total_rows += row_count
    is_page_date = F.col("shift_date").isin(
        [day for day in page_dates if day is not None]
    )
    roster = tables.roster.filter(
        is_page_date | F.isnull("shift_date") if None in page_dates else is_page_date
    )
    rows = plan.rows(
        tables.replace(
            roster=roster, punches=prune_punches_by_range(tables.punches, roster)
        )
    )
    page = paging.page_shifts(rows, limit, offset - skipped_rows)
    return page.withColumn("total_records", F.lit(total_rows).cast("bigint"))
