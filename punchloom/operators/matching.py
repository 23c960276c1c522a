"""Match clock punches to rostered shifts.

Each roster row has a time window, and a punch matches every window of its badge that contains it.
Both tables are large, and one shared gate card can produce a third of all punches, so:

* The join key is the badge and calendar day, which distributes a hot badge across its days and
  compares each punch only with the windows of the same day.
* The join is inner, the only type for which adaptive query execution (AQE) can split skewed
  partitions on both sides. Shifts without punches bypass it and are unioned in for aggregation.
* Duplicate roster rows are counted first and joined once.
* Matches are aggregated to a count, first punch and last punch before the next shuffle.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import Rows, expr_columns, add_columns, named
from punchloom.functions.shifts import IS_REST_DAY
from punchloom.functions.time import date_of, midnight
from punchloom.operators.intervals import DAY_BUCKETS, join_on_buckets, join_intervals
from punchloom.operators.sieve import BloomFilter
from punchloom.operators.skew import join_summary
from punchloom.sources.schemas import PUNCH_DATE

MARGIN_HOURS = 5

WINDOW_COLUMNS = ("window_start", "window_end")

WindowBuilder = Callable[[DataFrame], DataFrame]

PUNCH_AGGREGATES = {
    "punch_count": "sum(copies)",
    "first_punch": "min(punched_at)",
    "last_punch": "max(punched_at)",
}


def punch_window(
    roster: Rows, match_null_shift: bool = True, margin_hours: int = MARGIN_HOURS
) -> Rows:
    """Add ``window_start`` and ``window_end``, the bounds for matching punches to each row.

    A rest day covers its own date up to 23:59:59. A working shift covers its planned times, padded
    by the margin. A null bound never matches; a null shift matches only with ``match_null_shift``.
    """
    margin = f"INTERVAL {margin_hours:d} HOURS"
    is_matchable = "true" if match_null_shift else "shift IS NOT NULL"
    return add_columns(
        roster,
        window_start=f"""
            CASE WHEN {IS_REST_DAY} THEN {midnight("shift_date")}
                 WHEN {is_matchable} THEN expected_in - {margin} END""",
        window_end=f"""
            CASE WHEN {IS_REST_DAY} THEN {midnight("shift_date + 1")} - INTERVAL 1 SECOND
                 WHEN {is_matchable} THEN expected_out + {margin} END""",
    )


def prune_punches_by_range(punches: DataFrame, roster: DataFrame) -> DataFrame:
    """Drop punches outside the overall range of the ``roster`` windows before any shuffle.

    The extra roster scan pays off when the roster has been filtered to a date range. The bounds
    come from the windows because planned times are not guaranteed to fall on the roster date.
    """
    bounds_sql = "struct(min(window_start) AS earliest, max(window_end) AS latest)"
    bounds = punch_window(roster).selectExpr(bounds_sql).scalar()
    earliest = bounds["earliest"]
    latest = bounds["latest"]
    if PUNCH_DATE in punches.columns:
        partition_filter = F.col(PUNCH_DATE).between(
            earliest.cast("date"), latest.cast("date")
        )
        punches = punches.filter(partition_filter)
    return punches.filter(F.col("punched_at").between(earliest, latest))


def prune_punches_by_keys(punches: DataFrame, roster: DataFrame) -> DataFrame:
    """Prune punches before any shuffle, using a Bloom filter of the roster's (badge, day) keys.

    Intended for a small, sparse subset of the roster that a date range cannot describe. A few false
    positives may remain.
    """
    badge_day = expr_columns(badge_day="struct(employee_id, block)")
    bucketed_shifts = DAY_BUCKETS.spread(
        punch_window(roster), *WINDOW_COLUMNS
    ).withColumns(badge_day)
    bucketed_punches = DAY_BUCKETS.place(
        prune_punches_by_range(punches, roster), "punched_at"
    ).withColumns(badge_day)
    return (
        BloomFilter(bucketed_shifts, "badge_day")
        .passing(bucketed_punches)
        .select(punches.columns)
    )


def prune_shifts_by_dates(roster: DataFrame, punches: DataFrame) -> DataFrame:
    """Drop shifts that are far from every date in ``punches`` before any shuffle.

    Intended for a batch of punches. Uses an IN list of dates, since a single bad timestamp could
    widen a range to the whole roster.
    """
    punch_day, start_day, end_day = (
        f"unix_date({date_of(name)})" for name in ("punched_at", *WINDOW_COLUMNS)
    )
    punch_days = punches.selectExpr(punch_day).dropna().distinct().collect()
    days_sql = ", ".join(str(epoch_day) for (epoch_day,) in punch_days) or "NULL"
    may_overlap = f"{start_day} IN ({days_sql}) OR {end_day} IN ({days_sql}) OR {end_day} - {start_day} > 1"
    return punch_window(roster).filter(may_overlap).select(roster.columns)


def prune_shifts_by_keys(roster: DataFrame, punches: DataFrame) -> DataFrame:
    """Return the distinct shifts that pass a Bloom filter of the (badge, day) keys in ``punches``.

    Intended for a small, sparse set of punches, where pruning by date alone would keep every
    employee's shifts. A few false positives may remain.
    """
    badge_day = expr_columns(badge_day="struct(employee_id, block)")
    bucketed_punches = DAY_BUCKETS.place(punches, "punched_at").withColumns(badge_day)
    bucketed_shifts = DAY_BUCKETS.spread(
        punch_window(prune_shifts_by_dates(roster, punches)), *WINDOW_COLUMNS
    ).withColumns(badge_day)
    return (
        BloomFilter(bucketed_punches, "badge_day")
        .passing(bucketed_shifts)
        .select(roster.columns)
        .distinct()
    )


def join_punches_to_windows(
    punches: DataFrame, windows: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each punch to the windows of its badge that contain it."""
    # Hint a sort-merge join: rosters compress so well in Parquet that Spark would wrongly broadcast.
    return join_intervals(
        punches.hint("merge"),
        windows,
        key="employee_id",
        at="punched_at",
        start="window_start",
        end="window_end",
        how=how,
    )


def deduplicate_with_counts(roster: DataFrame) -> DataFrame:
    """Deduplicate rows, with the row count in ``copies``. No-op if that column already exists."""
    if "copies" in roster.columns:
        return roster
    return roster.groupBy(roster.columns).agg(*named(copies="count(*)"))


def match_punches(roster: DataFrame, punches: DataFrame) -> DataFrame:
    """Join each distinct roster row, with its ``copies`` and window, to every matching punch.

    Unmatched rows are kept with a null ``punched_at``.
    """
    windows = punch_window(deduplicate_with_counts(roster))
    join_keys = ["employee_id", *WINDOW_COLUMNS]
    matches = join_punches_to_windows(
        punches.select("employee_id", "punched_at"), windows
    )
    unmatched = join_summary(
        windows, matches.select(join_keys).distinct(), join_keys, "left_anti"
    )
    combined = matches.unionByName(unmatched, allowMissingColumns=True)
    return combined.select(*windows.columns, "punched_at")


def summarize_punches(
    roster: DataFrame,
    punches: DataFrame,
    aggregates: Mapping[str, str],
    window_builder: WindowBuilder = punch_window,
    keep_idle: bool = True,
) -> DataFrame:
    """Compute ``aggregates`` over ``punched_at`` for each distinct roster row with a badge.

    ``window_builder`` adds the window bounds, and ``copies`` is each row's occurrence count. Rows
    without punches are kept with null aggregates if ``keep_idle`` is set, and dropped otherwise.
    """
    shifts = deduplicate_with_counts(roster.filter("employee_id IS NOT NULL"))
    group_keys = [name for name in roster.columns if name != "copies"]
    # Both uses of `shifts` share one scan and shuffle as long as they need the same rows and
    # columns. Hence IS TRUE, which prevents filter inference, and the filter on `copies` below.
    in_window = "(punched_at >= window_start AND punched_at <= window_end) IS TRUE"
    time_col, join_condition = "punched_at", "true"
    if PUNCH_DATE in punches.columns:
        # A separate join key on the partition column enables dynamic partition pruning.
        time_col = PUNCH_DATE
        join_condition = "block = interval_block"
    bucketed_punches = (
        DAY_BUCKETS.place(punches, time_col)
        .select("employee_id", "punched_at", "block")
        .hint("merge")
    )
    # Recompute the window bounds after the join, which is cheaper than shuffling them.
    bucketed_shifts = DAY_BUCKETS.spread(window_builder(shifts), *WINDOW_COLUMNS).drop(
        *WINDOW_COLUMNS
    )
    matches = window_builder(
        join_on_buckets(
            bucketed_punches, bucketed_shifts, "employee_id", join_condition
        )
    ).filter(in_window)
    punch_stats = matches.groupBy(group_keys).agg(*named(**aggregates))
    if not keep_idle:
        return punch_stats
    # Both inputs are already partitioned by the roster columns, so this groupBy needs no shuffle.
    grouped = punch_stats.unionByName(shifts, allowMissingColumns=True).groupBy(
        group_keys
    )
    merged = grouped.agg(
        *named(**{name: f"max({name})" for name in (*aggregates, "copies")})
    )
    return merged.filter("copies > 0").drop("copies")


def compute_punch_stats(
    roster: DataFrame,
    punches: DataFrame,
    window_builder: WindowBuilder = punch_window,
    keep_idle: bool = True,
) -> DataFrame:
    """Compute ``punch_count``, ``first_punch`` and ``last_punch`` for each distinct roster row.

    Punches are counted once per occurrence of a duplicated roster row.
    """
    punch_stats = summarize_punches(
        roster, punches, PUNCH_AGGREGATES, window_builder, keep_idle
    )
    return punch_stats.withColumns(expr_columns(punch_count="coalesce(punch_count, 0)"))
