"""Audits for roster data quality issues that the reports would silently ignore."""

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import (
    IS_WORKING_SHIFT,
    REST_LABELS,
    normalize_shift_code,
)
from punchloom.functions.time import date_of, elapsed
from punchloom.operators.intervals import join_intervals
from punchloom.plans.days import BADGE_DATE_WINDOW


def roster_conflicts(roster: DataFrame) -> DataFrame:
    """Return pairs of overlapping scheduled shifts for the same badge.

    Two shifts overlap when the later one starts inside the earlier one, so each start time is
    joined only to the shifts covering that day, which avoids generating all pairs.
    """
    shifts = (
        roster.filter("employee_id IS NOT NULL AND expected_out > expected_in")
        .filter(IS_WORKING_SHIFT)
        .select("employee_id", "expected_in", "expected_out")
        .distinct()
    )
    pairs = join_intervals(
        shifts.toDF("employee_id", "second_in", "second_out").hint("merge"),
        shifts.toDF("employee_id", "first_in", "first_out"),
        key="employee_id",
        at="second_in",
        start="first_in",
        end="first_out",
    )
    overlap_minutes = elapsed("second_in", "least(first_out, second_out)", "MINUTE")
    return pairs.filter(
        "second_in < first_out AND (first_in < second_in OR first_out < second_out)"
    ).select(
        "employee_id",
        "first_in",
        "first_out",
        "second_in",
        "second_out",
        *named(overlap_minutes=overlap_minutes),
    )


def roster_gaps(roster: DataFrame, punches: DataFrame) -> DataFrame:
    """Return the date ranges missing from each badge's roster, with their punch counts.

    Both tables are aggregated to one row per badge and date. A gap's punch count is the difference
    in a running total between the rostered dates before and after it.
    """
    rostered_dates = roster.selectExpr("employee_id", "shift_date", "true AS rostered")
    punch_dates = punches.selectExpr("employee_id", date_of("punched_at"), "false")
    return (
        rostered_dates.union(punch_dates)
        .dropna()
        .groupBy("employee_id", "shift_date")
        .agg(*named(rostered="bool_or(rostered)", entries="count(*)"))
        .withColumns(
            expr_columns(
                strays=f"sum(if(rostered, 0, entries)) OVER ({BADGE_DATE_WINDOW})"
            )
        )
        .filter("rostered")
        .select(
            "employee_id",
            *named(
                gap_start=f"lag(shift_date) OVER ({BADGE_DATE_WINDOW}) + 1",
                gap_end="shift_date - 1",
                gap_days=f"datediff(shift_date, lag(shift_date) OVER ({BADGE_DATE_WINDOW})) - 1",
                punch_rows=f"strays - lag(strays) OVER ({BADGE_DATE_WINDOW})",
            ),
        )
        .filter("gap_days > 0")
    )


def shift_code_audit(roster: DataFrame, shift_policies: DataFrame) -> DataFrame:
    """Summarize usage, policies, spellings and rest days misclassified as work, per shift code."""
    is_misspelled_rest_day = f"shift_code IN {REST_LABELS} AND shift != shift_code"
    usage_stats = (
        roster.filter("shift IS NOT NULL")
        .groupBy("shift", "employee_id")
        .agg(*named(uses="count(*)"))
        .withColumns(expr_columns(shift_code=normalize_shift_code("shift")))
        .groupBy("shift_code")
        .agg(
            *named(
                roster_rows="sum(uses)",
                badges="count(DISTINCT employee_id)",
                spellings="sort_array(collect_set(shift))",
                misread_rest_rows=f"sum(if({is_misspelled_rest_day}, uses, 0))",
            )
        )
    )
    policy_counts = (
        shift_policies.filter("shift_code IS NOT NULL")
        .withColumns(expr_columns(shift_code=normalize_shift_code("shift_code")))
        .groupBy("shift_code")
        .agg(*named(policy_rows="count(*)"))
    )
    return (
        usage_stats.join(policy_counts, "shift_code", "full")
        .fillna(0)
        .selectExpr(
            "shift_code",
            "roster_rows",
            "policy_rows",
            "badges",
            "coalesce(spellings, array()) AS spellings",
            "misread_rest_rows",
        )
    )
