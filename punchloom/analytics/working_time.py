"""Worked-hours reports for payroll and working-time compliance."""

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import SHIFT_KEY
from punchloom.functions.time import (
    MICROS_PER_SECOND,
    elapsed,
    month_start,
    time_slot,
    week_start,
)
from punchloom.operators.matching import punch_window, join_punches_to_windows
from punchloom.operators.sessions import DUPLICATE_PUNCH_SECONDS
from punchloom.plans.days import BADGE_DATE_WINDOW, MINUTE_COLUMNS, HAS_WORKED

STATES = ("worked", "missing_punch", "absent", "leave", "rest")


def payroll_timesheet(days: DataFrame) -> DataFrame:
    """Aggregate day counts per state, worked time and overtime by badge and month."""
    return days.groupBy(
        "employee_id", *named(month_start=month_start("shift_date")), "department"
    ).agg(
        *named(**{f"{state}_days": f"count_if(state = '{state}')" for state in STATES}),
        *named(**{name: f"sum({name})" for name in MINUTE_COLUMNS}),
    )


def weekly_hours(days: DataFrame, weeks: int = 4, limit_hours: int = 48) -> DataFrame:
    """Sum weekly worked time per badge and flag rolling averages over ``weeks`` above the limit."""
    rolling_window = f"PARTITION BY employee_id ORDER BY week_start RANGE {7 * (weeks - 1):d} PRECEDING"
    return (
        days.groupBy("employee_id", *named(week_start=week_start("shift_date")))
        .agg(
            *named(
                worked_days=f"count_if({HAS_WORKED})",
                worked_minutes="sum(worked_minutes)",
            )
        )
        .withColumns(
            expr_columns(
                average_minutes=f"sum(worked_minutes) OVER ({rolling_window}) / {weeks:d}"
            )
        )
        .withColumns(expr_columns(over_limit=f"average_minutes > {limit_hours * 60:d}"))
    )


def short_rest_periods(days: DataFrame, minimum_hours: int = 11) -> DataFrame:
    """Find worked days that began less than ``minimum_hours`` after the previous one ended."""
    rest_minutes = f"greatest({elapsed('left_at', 'returned_at', 'MINUTE')}, 0)"
    return (
        days.filter(HAS_WORKED)
        .select(
            "employee_id",
            "shift_date",
            *named(
                previous_date=f"lag(shift_date) OVER ({BADGE_DATE_WINDOW})",
                left_at=f"lag(last_punch) OVER ({BADGE_DATE_WINDOW})",
                returned_at="first_punch",
            ),
        )
        .filter(f"returned_at < left_at + INTERVAL {minimum_hours:d} HOURS")
        .withColumns(expr_columns(rest_minutes=rest_minutes))
    )


def consecutive_work_days(days: DataFrame, minimum_days: int = 7) -> DataFrame:
    """Find runs of at least ``minimum_days`` consecutive days of attendance per badge."""
    return (
        days.filter("state IN ('worked', 'missing_punch')")
        .withColumns(
            expr_columns(run=f"shift_date - row_number() OVER ({BADGE_DATE_WINDOW})")
        )
        .groupBy("employee_id", "run")
        .agg(
            *named(
                run_start="min(shift_date)",
                run_end="max(shift_date)",
                run_days="count(*)",
                rest_days_worked="count_if(NOT working)",
                worked_minutes="sum(worked_minutes)",
            )
        )
        .filter(f"run_days >= {minimum_days:d}")
        .drop("run")
    )


def punctuality(days: DataFrame) -> DataFrame:
    """Aggregate late arrivals and early departures by badge and month."""
    return (
        days.filter(
            f"{HAS_WORKED} AND planned_in IS NOT NULL AND planned_out IS NOT NULL"
        )
        .withColumns(
            expr_columns(
                late=f"greatest({elapsed('planned_in', 'first_punch', 'MINUTE')}, 0)",
                early=f"greatest({elapsed('last_punch', 'planned_out', 'MINUTE')}, 0)",
            )
        )
        .groupBy("employee_id", *named(month_start=month_start("shift_date")))
        .agg(
            *named(
                days_measured="count(*)",
                late_days="count_if(late > 0)",
                late_minutes="sum(late)",
                worst_late_minutes="max(late)",
                early_days="count_if(early > 0)",
                early_minutes="sum(early)",
            )
        )
    )


def unusual_work_days(
    days: DataFrame, minimum_days: int = 20, minimum_minutes: int = 60, spreads: int = 5
) -> DataFrame:
    """Find working days whose duration is an outlier for the badge.

    An outlier deviates from the badge's median by more than both ``minimum_minutes`` and
    ``spreads`` times the median absolute deviation (MAD). Badges with fewer than ``minimum_days``
    worked days are excluded.
    """
    badge_window = "OVER (PARTITION BY employee_id)"
    abs_deviation = "abs(worked_minutes - median_minutes)"
    return (
        days.filter(f"{HAS_WORKED} AND working")
        .withColumns(
            expr_columns(
                history=f"count(*) {badge_window}",
                median_minutes=f"median(worked_minutes) {badge_window}",
            )
        )
        .filter(f"history >= {minimum_days:d}")
        .withColumns(
            expr_columns(spread_minutes=f"median({abs_deviation}) {badge_window}")
        )
        .filter(
            f"{abs_deviation} > greatest({minimum_minutes:d}, {spreads:d} * spread_minutes)"
        )
        .select(
            "employee_id",
            "shift_date",
            "worked_minutes",
            "median_minutes",
            "spread_minutes",
            *named(direction="if(worked_minutes > median_minutes, 'long', 'short')"),
        )
    )


def paired_work_time(
    roster: DataFrame, punches: DataFrame, dedup_seconds: int = DUPLICATE_PUNCH_SECONDS
) -> DataFrame:
    """Compute each shift's time on site and time away by pairing consecutive punches.

    A punch within ``dedup_seconds`` of the previous one is a duplicate. Only the first punch in a
    time bucket of that length can count, so each bucket is reduced to its min and max timestamps
    before sorting. The punch window's length then bounds the number of rows per shift.
    """
    shift_window = f"OVER (PARTITION BY {', '.join(SHIFT_KEY)} ORDER BY first_tap)"
    interval_micros = elapsed(
        f"lag(first_tap) {shift_window}", "first_tap", "MICROSECOND"
    )

    def sum_seconds(parity: int) -> str:
        return f"sum(if(place % 2 = {parity} AND place > 1, stretch, 0)) div {MICROS_PER_SECOND}"

    return (
        join_punches_to_windows(punches, punch_window(roster.distinct()))
        .groupBy(*SHIFT_KEY, *named(slot=time_slot("punched_at", dedup_seconds)))
        .agg(*named(first_tap="min(punched_at)", last_tap="max(punched_at)"))
        .withColumns(expr_columns(pause=f"first_tap - lag(last_tap) {shift_window}"))
        .filter(f"pause IS NULL OR pause > INTERVAL {dedup_seconds:d} SECONDS")
        .withColumns(
            expr_columns(place=f"row_number() {shift_window}", stretch=interval_micros)
        )
        .groupBy(*SHIFT_KEY)
        .agg(
            *named(
                kept_punches="count(*)",
                inside_seconds=sum_seconds(parity=0),
                away_seconds=sum_seconds(parity=1),
                unpaired="count(*) % 2 = 1",
            )
        )
    )
