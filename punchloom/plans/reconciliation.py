"""Reconciliation of the totals of the three monthly reports."""

from datetime import date

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import MICROS_PER_MINUTE
from punchloom.operators import rules
from punchloom.operators.matching import prune_punches_by_range
from punchloom.operators.summaries import TOTAL_AGGREGATES, join_employee_days
from punchloom.plans.monthly import GRID, select_period, get_rostered_employees
from punchloom.sources.tables import Tables


def reconcile_monthly_totals(
    tables: Tables,
    start_date: date | None = None,
    end_date: date | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Compare each employee's worked time and absences across the monthly reports.

    Punches are matched once. The calendar's matching differs only for null shift codes, which it
    treats as having no punches, so its totals can be derived from the grid's daily rows.
    """
    tables = select_period(tables, start_date, end_date, as_of)
    days = GRID.days(
        tables.replace(punches=prune_punches_by_range(tables.punches, tables.roster))
    )
    days = rules.non_leave_hours(
        rules.workday_hours(days, "paged_micros"), "calendar_micros"
    )

    def total_minutes_sql(micros_expr: str) -> str:
        return f"sum({micros_expr} * weight) div {MICROS_PER_MINUTE}"

    totals = days.groupBy("employee_id").agg(
        *named(
            grid_minutes=total_minutes_sql("counted_micros"),
            paged_minutes=total_minutes_sql("paged_micros"),
            calendar_minutes=total_minutes_sql("if(shift IS NULL, 0, calendar_micros)"),
            grid_absent=TOTAL_AGGREGATES["total_absent"],
            calendar_absent="int(count_if((status_code = 'A' OR shift IS NULL) AND NOT on_leave))",
        )
    )
    totals_match = """grid_minutes = paged_minutes AND grid_minutes = calendar_minutes
        AND grid_absent = calendar_absent"""
    return join_employee_days(get_rostered_employees(tables), totals).withColumns(
        expr_columns(agrees=totals_match)
    )
