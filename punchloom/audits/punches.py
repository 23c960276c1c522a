"""Audits of punch-to-shift matching: which shifts each punch matches, or why it matches none."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import IS_WORKING_SHIFT, SHIFT_KEY
from punchloom.functions.time import date_of, month_start
from punchloom.operators.filters import filter_closed_days
from punchloom.operators.lookups import flag_badges, filter_by_badges
from punchloom.operators.matching import (
    punch_window,
    join_punches_to_windows,
    summarize_punches,
)
from punchloom.operators.ordering import with_running_total
from punchloom.operators.sessions import (
    DUPLICATE_PUNCH_SECONDS,
    filter_complete_punches,
    merge_sessions,
    build_partial_sessions,
)
from punchloom.operators.sizing import compute_num_partitions
from punchloom.operators.skew import join_summary
from punchloom.sources.schemas import PUNCH_DATE
from punchloom.sources.tables import Tables


def _match_punches_to_shifts(roster: DataFrame, punches: DataFrame) -> DataFrame:
    """Join deduplicated punches to deduplicated shifts. ``copies`` is each punch's row count."""
    distinct_punches = punches.groupBy("employee_id", "punched_at").agg(
        *named(copies="count(*)")
    )
    return join_punches_to_windows(distinct_punches, punch_window(roster.distinct()))


def punch_shift_matches(roster: DataFrame, punches: DataFrame) -> DataFrame:
    """Return every punch-to-shift match with the punch's position in the shift."""
    matches = _match_punches_to_shifts(roster, punches).selectExpr(
        f"struct({', '.join(SHIFT_KEY)}) AS served", "punched_at", "copies"
    )
    role_expr = """CASE WHEN group_total = 1 THEN 'only'
                   WHEN total_before = 0 THEN 'first'
                   WHEN total_before + 1 = group_total THEN 'last'
                   ELSE 'middle' END"""
    return with_running_total(matches, "served", "punched_at", "1").select(
        "served.*",
        "punched_at",
        "copies",
        *named(punch_no="int(total_before + 1)", punch_role=role_expr),
    )


def double_counted_punches(roster: DataFrame, punches: DataFrame) -> DataFrame:
    """Return punches that fall in multiple shift windows and so may be paid twice."""
    return (
        _match_punches_to_shifts(roster, punches)
        .groupBy("employee_id", "punched_at")
        .agg(
            *named(
                window_count="count(*)",
                first_date="min(shift_date)",
                last_date="max(shift_date)",
            )
        )
        .filter("window_count > 1")
    )


def unmatched_punches(tables: Tables) -> DataFrame:
    """Return punches excluded from all reports, each with the first ``reason`` that applies."""
    punches = tables.punches.drop(PUNCH_DATE)
    roster = filter_by_badges(tables.roster, tables.employees)
    windows = (
        punch_window(roster)
        .select("employee_id", "window_start", "window_end")
        .distinct()
    )
    rostered_dates = roster.selectExpr(
        "employee_id", "shift_date", "true AS rostered"
    ).distinct()
    reason_expr = """CASE WHEN NOT known THEN 'unknown_badge'
                     WHEN rostered IS NULL THEN 'not_rostered'
                     ELSE 'outside_window' END"""
    unmatched = (
        join_punches_to_windows(filter_complete_punches(punches), windows, "left_anti")
        .withColumns(expr_columns(shift_date=date_of("punched_at")))
        .transform(
            join_summary,
            rostered_dates.hint("merge"),
            ["employee_id", "shift_date"],
            "left",
        )
        .transform(flag_badges, tables.employees, "known", salt_by="punched_at")
        .select(*punches.columns, *named(reason=reason_expr))
    )
    # Incomplete punches bypass the joins, where their null keys would all shuffle to one partition.
    incomplete = punches.filter("employee_id IS NULL OR punched_at IS NULL")
    return unmatched.unionByName(
        incomplete.withColumns(expr_columns(reason="'incomplete'"))
    )


def collapse_double_taps(
    punches: DataFrame, max_gap_seconds: int = DUPLICATE_PUNCH_SECONDS
) -> DataFrame:
    """Deduplicate punches by merging consecutive taps at most ``max_gap_seconds`` apart."""
    num_partitions = compute_num_partitions(punches)
    sessions = merge_sessions(
        build_partial_sessions(punches, max_gap_seconds, num_partitions),
        max_gap_seconds,
        num_partitions,
    )
    return sessions.toDF("employee_id", "punched_at", "last_tap_at", "taps")


def punch_window_scenarios(
    roster: DataFrame,
    punches: DataFrame,
    as_of: date | None = None,
    margins: Sequence[int] = (1, 2, 3, 5, 8),
) -> DataFrame:
    """Compute monthly absences, missing punches and paid time for each matching margin in hours.

    Punches are joined once, using the widest margin. Each margin's first-to-last punch span is
    then computed by conditional aggregation.
    """
    margins = sorted(set(margins))
    shifts = filter_closed_days(roster, as_of).filter(IS_WORKING_SHIFT)
    time_outside_shift = "greatest(expected_in - punched_at, punched_at - expected_out)"

    def build_span_expr(hours: int) -> str:
        punch_in_margin = (
            f"if({time_outside_shift} <= INTERVAL {hours:d} HOURS, punched_at, NULL)"
        )
        return f"max({punch_in_margin}) - min({punch_in_margin})"

    span_exprs = {
        f"span_{index}": build_span_expr(hours) for index, hours in enumerate(margins)
    }
    stack_args = ", ".join(
        f"{hours:d}, {name}" for hours, name in zip(margins, span_exprs)
    )
    return (
        summarize_punches(
            shifts, punches, span_exprs, partial(punch_window, margin_hours=margins[-1])
        )
        .withColumns(expr_columns(month_start=month_start("shift_date")))
        .selectExpr(
            "month_start",
            f"stack({len(margins)}, {stack_args}) AS (margin_hours, span)",
        )
        .groupBy("margin_hours", "month_start")
        .agg(
            *named(
                no_punch="count_if(span IS NULL)",
                one_punch="count_if(span = INTERVAL 0 SECONDS)",
                complete="count_if(span > INTERVAL 0 SECONDS)",
                span_minutes="coalesce(sum(span div INTERVAL 1 MINUTE), 0)",
            )
        )
    )
