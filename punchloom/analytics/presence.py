"""On-site presence analytics: night work, peak headcount and planned versus actual staffing."""

from datetime import date

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import IS_WORKING_SHIFT
from punchloom.functions.time import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    elapsed,
    midnight,
)
from punchloom.operators.filters import filter_closed_days
from punchloom.operators.intervals import split_at_midnight, merge_intervals
from punchloom.operators.lookups import build_badge_profiles
from punchloom.operators.matching import compute_punch_stats
from punchloom.sources.tables import Tables

# Longer spans indicate a roster error rather than actual time on site.
MAX_SPAN_HOURS = 36

NIGHT_END_HOUR = 6
NIGHT_START_HOUR = 22


def _is_valid_span(start: str, end: str) -> str:
    return f"({end} > {start} AND {end} <= {start} + INTERVAL {MAX_SPAN_HOURS} HOURS)"


def _split_at_midnight(spans: DataFrame, start: str, end: str) -> DataFrame:
    """Split spans at midnight and add ``arrives`` and ``leaves`` as microseconds since midnight."""
    return split_at_midnight(spans, start, end).withColumns(
        expr_columns(
            arrives=elapsed(midnight("work_date"), start, "MICROSECOND"),
            leaves=elapsed(midnight("work_date"), end, "MICROSECOND"),
        )
    )


def _presence_intervals(days: DataFrame) -> DataFrame:
    """Return each badge's time on site as non-overlapping intervals split at midnight."""
    span_columns = ("first_punch", "last_punch")
    merged_spans = merge_intervals(
        days.filter(_is_valid_span(*span_columns)), ["employee_id"], *span_columns
    )
    return _split_at_midnight(merged_spans, *span_columns)


def night_hours(days: DataFrame) -> DataFrame:
    """Compute total and night-time presence per badge and calendar date."""
    morning_overlap = (
        f"greatest(least(leaves, {NIGHT_END_HOUR * MICROS_PER_HOUR}) - arrives, 0)"
    )
    evening_overlap = (
        f"greatest(leaves - greatest(arrives, {NIGHT_START_HOUR * MICROS_PER_HOUR}), 0)"
    )
    return (
        _presence_intervals(days)
        .groupBy("employee_id", "work_date")
        .agg(
            *named(
                present_seconds=f"sum(leaves - arrives) div {MICROS_PER_SECOND}",
                night_seconds=f"sum({morning_overlap} + {evening_overlap}) div {MICROS_PER_SECOND}",
            )
        )
    )


def peak_presence(days: DataFrame) -> DataFrame:
    """Compute each date's peak concurrent badge count and the time it was first reached.

    Uses a sweep line over arrivals and departures. Each minute is swept separately and reduced
    to its net change and local peak, leaving at most 1440 rows to combine per date.
    """
    running_delta = "sum(step) OVER (PARTITION BY work_date, minute ORDER BY instant)"
    minute_start_count = "sum(net) OVER (PARTITION BY work_date ORDER BY minute) - net"
    return (
        _presence_intervals(days)
        .selectExpr("work_date", "stack(2, arrives, 1, leaves, -1) AS (instant, step)")
        .groupBy("work_date", "instant")
        .agg(*named(step="sum(step)"))
        .withColumns(expr_columns(minute=f"instant div {MICROS_PER_MINUTE}"))
        .withColumns(expr_columns(level=running_delta))
        .groupBy("work_date", "minute")
        .agg(*named(net="sum(step)", top="max(struct(level, -instant AS earliness))"))
        .withColumns(expr_columns(level=f"{minute_start_count} + top.level"))
        .groupBy("work_date")
        .agg(*named(peak="max(struct(level, top.earliness))"))
        .select(
            "work_date",
            *named(
                peak_badges="peak.level",
                peak_at=f"{midnight('work_date')} - INTERVAL 1 MICROSECOND * peak.earliness",
            ),
        )
    )


def hourly_coverage(tables: Tables, as_of: date | None = None) -> DataFrame:
    """Compare planned and actual staffing per department at the start of each hour.

    A badge's hours on a date are encoded as two 24-bit masks, planned and present. Badges are
    grouped by mask first, so only the aggregated counts are exploded into hours.
    """
    spans = (
        compute_punch_stats(filter_closed_days(tables.roster, as_of), tables.punches)
        .selectExpr(
            "employee_id",
            f"""stack(2,
                true, if({IS_WORKING_SHIFT}, expected_in, NULL), expected_out,
                false, first_punch, last_punch) AS (is_plan, span_start, span_end)""",
        )
        .filter(_is_valid_span("span_start", "span_end"))
    )

    def next_hour_bit(micros: str) -> str:
        return f"shiftleft(1, int(({micros} + {MICROS_PER_HOUR - 1}) div {MICROS_PER_HOUR}))"

    def count_badges(mask: str) -> str:
        return f"sum(badges * getbit({mask}, hour))"

    hour_mask = f"{next_hour_bit('leaves')} - {next_hour_bit('arrives')}"
    return (
        _split_at_midnight(spans, "span_start", "span_end")
        .groupBy("employee_id", "work_date")
        .agg(
            *named(
                due=f"bit_or(if(is_plan, {hour_mask}, 0))",
                there=f"bit_or(if(is_plan, 0, {hour_mask}))",
            )
        )
        .join(build_badge_profiles(tables.employees), "employee_id")
        .groupBy("department", "work_date", "due", "there")
        .agg(*named(badges="count(*)"))
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .filter("getbit(due | there, hour) = 1")
        .groupBy(
            "department",
            *named(hour_at=f"{midnight('work_date')} + INTERVAL 1 HOUR * hour"),
        )
        .agg(
            *named(
                planned=count_badges("due"),
                present=count_badges("there"),
                missing=count_badges("due & ~there"),
                unplanned=count_badges("there & ~due"),
            )
        )
    )
