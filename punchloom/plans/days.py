"""The day table: one row per badge and closed roster date, used by payroll and analytics.

Unlike the reports, it never duplicates a day, even with duplicate badges, policies or leave
periods. Each badge therefore has at most one row per calendar date, so per-badge window partitions
stay small regardless of data volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import IS_WORKING_SHIFT
from punchloom.operators import rules
from punchloom.operators.filters import filter_closed_days
from punchloom.operators.leave import (
    IN_BADGE_LEAVE,
    collect_badge_leave,
    flag_badge_leave,
)
from punchloom.operators.lookups import (
    build_badge_profiles,
    deduplicate_policies_with_counts,
    join_shift_policy,
)
from punchloom.operators.matching import compute_punch_stats
from punchloom.operators.skew import join_summary
from punchloom.plans.facts import DAILY_SETTINGS, FACT_TABLES, WEIGHTED_PUNCH_COUNT
from punchloom.sources.tables import Tables

DAY_KEY = ("employee_id", "shift_date")
MINUTE_COLUMNS = (
    "worked_minutes",
    "regular_ot_minutes",
    "holiday_ot_minutes",
    "weekly_off_ot_minutes",
)
DAY_COLUMNS = (
    *DAY_KEY,
    "department",
    "working",
    "on_leave",
    "planned_in",
    "planned_out",
    "first_punch",
    "last_punch",
    "state",
    *MINUTE_COLUMNS,
)

# Equivalent to state = 'worked', but avoids that column so Spark can prune an unused leave lookup.
HAS_WORKED = "((last_punch > first_punch) IS TRUE)"
IS_ABSENT = "(state = 'absent')"
# A day on which the employee was expected at work.
IS_EXPECTED_AT_WORK = "(working AND state != 'leave')"

BADGE_DATE_WINDOW = "PARTITION BY employee_id ORDER BY shift_date"

_STATE_SQL = f"""
    CASE WHEN {HAS_WORKED} THEN 'worked'
         WHEN NOT working THEN 'rest'
         WHEN first_punch IS NOT NULL THEN 'missing_punch'
         WHEN on_leave THEN 'leave'
         ELSE 'absent' END"""


def attendance_days(
    tables: Tables, as_of: date | None = None, by_badge: bool = True
) -> DataFrame:
    """Return the state, worked minutes and overtime for every rostered day before ``as_of``.

    Pass ``by_badge=False`` to avoid a shuffle if the result need not be partitioned by badge.
    """
    tables.open_together(*FACT_TABLES, "leave_periods")
    punch_stats = compute_punch_stats(
        filter_closed_days(tables.roster, as_of), tables.punches
    )
    return days_from_tallies(punch_stats, tables, by_badge=by_badge)


def days_from_tallies(
    punch_stats: DataFrame,
    tables: Tables,
    by: Sequence[str] = (),
    by_badge: bool = True,
) -> DataFrame:
    """Aggregate per-shift punch stats into days, with ``by`` as additional grouping columns.

    No step before the aggregation requires all of a badge's shifts in one task. Afterwards, each
    badge has one row per date, and the leave join partitions the days for per-badge windows. If
    ``by_badge`` is false, leave is joined through the badge profile instead.
    """
    profiles = build_badge_profiles(tables.employees)
    flags = {}
    if not by_badge:
        leave = collect_badge_leave(tables.leave_periods, tables.employees)
        profiles = profiles.join(leave, "employee_id", "left")
        flags = {"on_leave": f"{IN_BADGE_LEAVE} IS TRUE"}
    shifts = (
        join_summary(punch_stats, profiles, ["employee_id"])
        .select("*", *named(**flags))
        .transform(join_shift_policy, _merge_lenient_policies(tables.shift_policies))
        .withColumns(
            expr_columns(
                terms="if(punch_count * employee_rows > 1, terms, lone_punch_terms)"
            )
        )
        .withColumns(expr_columns(punch_count=WEIGHTED_PUNCH_COUNT))
        .select("*", "terms.*")
        .transform(rules.net_duration)
        .transform(rules.overtime_after_shift)
        .transform(rules.overtime_holiday)
        .transform(rules.overtime_weekly_off)
        .withColumns(expr_columns(worked_minutes=f"coalesce({rules.NET_MINUTES}, 0)"))
    )
    days = shifts.groupBy(*by, *DAY_KEY, "department", *flags).agg(
        *named(
            working=f"bool_or({IS_WORKING_SHIFT})",
            planned_in=f"min(if({IS_WORKING_SHIFT}, expected_in, NULL))",
            planned_out=f"max(if({IS_WORKING_SHIFT}, expected_out, NULL))",
            first_punch="min(first_punch)",
            last_punch="max(last_punch)",
            **{name: f"sum({name})" for name in MINUTE_COLUMNS},
        )
    )
    if by_badge:
        days = flag_badge_leave(days, tables.leave_periods, tables.employees)
    return days.withColumns(expr_columns(state=_STATE_SQL)).select(*by, *DAY_COLUMNS)


def _merge_lenient_policies(shift_policies: DataFrame) -> DataFrame:
    """Merge policies into one row per code, using the minimum break and grace period.

    A single punch accrues time only under a duplicated policy, which counts it more than once.
    The settings of those policies are aggregated separately.
    """

    def min_settings_sql(condition: str) -> str:
        return f"""struct(
            true AS deduct_break,
            min(if(deduct_break, nvl(break_minutes, 0), 0)) FILTER (WHERE {condition}) AS break_minutes,
            min(nvl(ot_grace_minutes, 0)) FILTER (WHERE {condition}) AS ot_grace_minutes)"""

    policies_by_code = deduplicate_policies_with_counts(
        shift_policies, DAILY_SETTINGS
    ).groupBy("policy_code")
    return policies_by_code.agg(
        *named(
            terms=min_settings_sql("true"),
            lone_punch_terms=min_settings_sql("policy_rows > 1"),
            policy_rows="max(policy_rows)",
        )
    )
