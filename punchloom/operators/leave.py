"""Join leave periods to rostered days.

Leave periods can overlap and contain duplicates. Only the daily report shows every covering period,
so other consumers first consolidate the periods until each day matches at most one row. Each
consolidation starts by grouping on a date, so the number of dates bounds the rows per person.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.operators.intervals import MONTH_BUCKETS, join_intervals
from punchloom.operators.lookups import get_badge_holders
from punchloom.operators.skew import join_summary

_COVERS_DATE_LAMBDA = "p -> p.leave_start <= shift_date AND shift_date <= p.leave_end"
IN_BADGE_LEAVE = f"exists(periods, {_COVERS_DATE_LAMBDA})"


def filter_valid_periods(leave_periods: DataFrame) -> DataFrame:
    """Keep periods that have a ``person_id`` and cover at least one day."""
    return leave_periods.filter("person_id IS NOT NULL AND leave_start <= leave_end")


def match_leave(
    df: DataFrame,
    leave_periods: DataFrame,
    how: str = "left",
    days_of: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join each day to every period that covers its ``shift_date`` and add ``on_leave``.

    ``df`` contains days or, if ``days_of`` is given, people that it joins to their days. In that
    case the periods are attached to the people before the join, avoiding a shuffle of the days.
    """
    if days_of is None:
        matches = join_intervals(
            df,
            leave_periods,
            key="person_id",
            at="shift_date",
            start="leave_start",
            end="leave_end",
            blocks=MONTH_BUCKETS,
            how=how,
        )
    else:
        people_with_leave = join_summary(
            df, _collect_periods(leave_periods), ["person_id"], how
        )
        matches = _explode_covering_periods(days_of(people_with_leave), how)
    return matches.withColumns(expr_columns(on_leave="leave_start IS NOT NULL"))


def _collect_periods(leave_periods: DataFrame) -> DataFrame:
    """Collect each person's distinct ``periods`` into an array, with ``period_copies`` counts."""
    period_counts = filter_valid_periods(leave_periods).groupBy(leave_periods.columns)
    period_counts = period_counts.agg(*named(period_copies="count(*)"))
    fields = ", ".join(name for name in period_counts.columns if name != "person_id")
    return period_counts.groupBy("person_id").agg(
        *named(periods=f"collect_list(struct({fields}))")
    )


def _explode_covering_periods(days: DataFrame, how: str) -> DataFrame:
    inline_fn = "inline_outer" if how == "left" else "inline"
    return (
        days.selectExpr("*", f"{inline_fn}(filter(periods, {_COVERS_DATE_LAMBDA}))")
        .withColumns(
            expr_columns(period_copy="explode(sequence(1, nvl(period_copies, 1)))")
        )
        .drop("periods", "period_copies", "period_copy")
    )


def join_leave_type(df: DataFrame, leave_types: DataFrame) -> DataFrame:
    """Add ``leave_name``, which is null for an unknown type."""
    return df.join(leave_types, "leave_type_id", "left")


def deduplicate_leave_types(leave_types: DataFrame) -> DataFrame:
    """Return one row per leave type, keeping the minimum ``leave_name``."""
    return leave_types.groupBy("leave_type_id").agg(
        *named(leave_name="min(leave_name)")
    )


def resolve_leave_overlaps(leave_periods: DataFrame) -> DataFrame:
    """Make periods disjoint, giving precedence to the earliest start, then the lowest type ID."""
    prev_max_end = """max(leave_end) OVER (
        PARTITION BY person_id ORDER BY leave_start, leave_type_id NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        filter_valid_periods(leave_periods)
        .groupBy("person_id", "leave_start", "leave_type_id")
        .agg(*named(leave_end="max(leave_end)"))
        .withColumns(
            expr_columns(leave_start=f"greatest(leave_start, {prev_max_end} + 1)")
        )
        .filter("leave_start <= leave_end")
    )


def count_leave_overlaps(leave_periods: DataFrame) -> DataFrame:
    """Split leave into disjoint intervals, each with its count of ``covering_periods``."""
    window_spec = "PARTITION BY person_id ORDER BY leave_start"
    return (
        filter_valid_periods(leave_periods)
        .selectExpr(
            "person_id", "stack(2, leave_start, 1, leave_end + 1, -1) AS (day, step)"
        )
        .groupBy("person_id", *named(leave_start="day"))
        .agg(*named(step="sum(step)"))
        .select(
            "person_id",
            "leave_start",
            *named(
                leave_end=f"lead(leave_start) OVER ({window_spec}) - 1",
                covering_periods=f"sum(step) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
            ),
        )
        .filter("covering_periods > 0")
    )


def collect_badge_leave(leave_periods: DataFrame, employees: DataFrame) -> DataFrame:
    """Collect all holders' leave into a ``periods`` array per badge, one entry per start date."""
    max_end_agg = named(leave_end="max(leave_end)")
    return (
        filter_valid_periods(leave_periods)
        .groupBy("person_id", "leave_start")
        .agg(*max_end_agg)
        .join(get_badge_holders(employees), "person_id")
        .groupBy("employee_id", "leave_start")
        .agg(*max_end_agg)
        .groupBy("employee_id")
        .agg(*named(periods="collect_list(struct(leave_start, leave_end))"))
    )


def flag_badge_leave(
    days: DataFrame, leave_periods: DataFrame, employees: DataFrame
) -> DataFrame:
    """Add ``on_leave``, which is true if any holder of the badge is on leave on ``shift_date``.

    The badge is the only join key and matches at most one row, so the join preserves the
    partitioning of ``days`` and Spark eliminates it when the flag is unused.
    """
    joined = days.join(
        collect_badge_leave(leave_periods, employees), "employee_id", "left"
    )
    return joined.select(*days.columns, *named(on_leave=f"{IN_BADGE_LEAVE} IS TRUE"))
