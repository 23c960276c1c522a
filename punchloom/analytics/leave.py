"""Leave booking and usage analytics."""

from datetime import date

from pyspark.sql import DataFrame

from punchloom.functions.columns import named
from punchloom.functions.shifts import IS_WORKING_SHIFT
from punchloom.functions.time import month_start
from punchloom.operators.intervals import merge_intervals
from punchloom.operators.leave import (
    IN_BADGE_LEAVE,
    collect_badge_leave,
    join_leave_type,
    match_leave,
    resolve_leave_overlaps,
    deduplicate_leave_types,
    filter_valid_periods,
)
from punchloom.operators.lookups import get_badge_holders
from punchloom.operators.matching import prune_punches_by_keys
from punchloom.operators.skew import join_summary
from punchloom.plans.days import HAS_WORKED, attendance_days
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import materialize

_LEAVE_DAYS = "(datediff(leave_end, leave_start) + 1)"


def merged_leave_spells(leave_periods: DataFrame) -> DataFrame:
    """Merge each person's overlapping and adjacent leave periods into continuous spells.

    ``repeated_days`` counts double-booked days.
    """
    periods_by_start = (
        filter_valid_periods(leave_periods)
        .groupBy("person_id", "leave_start")
        .agg(
            *named(
                leave_end="max(leave_end)",
                periods="count(*)",
                booked=f"sum({_LEAVE_DAYS})",
            )
        )
    )
    spells = merge_intervals(
        periods_by_start,
        ["person_id"],
        "leave_start",
        "leave_end",
        gap="1",
        totals={"periods": "sum(periods)", "booked": "sum(booked)"},
    )
    return spells.selectExpr(
        "person_id",
        "leave_start AS spell_start",
        "leave_end AS spell_end",
        f"{_LEAVE_DAYS} AS calendar_days",
        "periods",
        f"booked - {_LEAVE_DAYS} AS repeated_days",
    )


def worked_during_leave(tables: Tables, as_of: date | None = None) -> DataFrame:
    """Find leave periods during which the person worked, so the days can be credited back.

    Only roster days that fall within a leave period are matched to punches.
    """
    badge_leave = collect_badge_leave(tables.leave_periods, tables.employees)
    roster_with_leave = join_summary(tables.roster, badge_leave, ["employee_id"])
    roster = materialize(roster_with_leave.filter(IN_BADGE_LEAVE).drop("periods"))
    pruned_tables = tables.replace(
        roster=roster, punches=prune_punches_by_keys(tables.punches, roster)
    )
    worked_days = (
        attendance_days(pruned_tables, as_of)
        .filter(HAS_WORKED)
        .join(get_badge_holders(tables.employees), "employee_id")
        .groupBy("person_id", "shift_date")
        .agg(*named(minutes="sum(worked_minutes)"))
    )
    periods = tables.leave_periods.distinct()
    return (
        match_leave(worked_days, periods, how="inner")
        .groupBy(*periods.columns)
        .agg(
            *named(
                worked_days="count(*)",
                worked_minutes="sum(minutes)",
                first_worked="min(shift_date)",
                last_worked="max(shift_date)",
            )
        )
    )


def leave_usage(tables: Tables) -> DataFrame:
    """Count rostered leave days by month and type. A day in overlapping periods counts once."""
    rostered_days = (
        tables.roster.groupBy("employee_id", "shift_date")
        .agg(*named(working=f"bool_or({IS_WORKING_SHIFT})"))
        .join(get_badge_holders(tables.employees), "employee_id")
    )
    usage = (
        match_leave(
            rostered_days, resolve_leave_overlaps(tables.leave_periods), how="inner"
        )
        .groupBy("person_id", "shift_date", "leave_type_id")
        .agg(*named(working="bool_or(working)"))
        .groupBy(*named(month_start=month_start("shift_date")), "leave_type_id")
        .agg(
            *named(
                persons="count(DISTINCT person_id)",
                working_days="count_if(working)",
                rest_days="count_if(NOT working)",
            )
        )
    )
    return join_leave_type(usage, deduplicate_leave_types(tables.leave_types)).select(
        "month_start",
        "leave_type_id",
        "leave_name",
        "persons",
        "working_days",
        "rest_days",
    )
