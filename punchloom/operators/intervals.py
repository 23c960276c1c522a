"""Point-in-interval range joins and interval merging that avoid a per-key cross join."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import date_of, midnight


@dataclass(frozen=True)
class DateBuckets:
    """Fixed-width date buckets that turn a range predicate into an equi-join key.

    Bucket IDs wrap modulo ``cycle``, so an open-ended interval expands to at most that many
    buckets. The exact range predicate removes false matches caused by the wraparound.
    """

    days: int
    cycle: int

    def block(self, at: str) -> str:
        """Return SQL for the bucket ID of the date or timestamp ``at``."""
        return f"pmod({self._number(at)}, {self.cycle})"

    def numbers(self, start: str, end: str) -> str:
        """Return SQL for an interval's bucket IDs before wraparound; null for an empty interval."""
        first_bucket = self._number(start)
        last_bucket = self._number(end)
        bucket_ids = f"sequence({first_bucket}, least({last_bucket}, {first_bucket} + {self.cycle - 1}))"
        return f"if({start} <= {end}, {bucket_ids}, NULL)"

    def place(self, points: DataFrame, at: str) -> DataFrame:
        """Add each point's bucket ID as ``block``."""
        return points.withColumns(expr_columns(block=self.block(at)))

    def spread(self, intervals: DataFrame, start: str, end: str) -> DataFrame:
        """Explode each interval into one row per bucket (``block``), dropping empty intervals."""
        exploded = intervals.withColumns(
            expr_columns(block=f"explode({self.numbers(start, end)})")
        )
        return exploded.withColumns(expr_columns(block=f"pmod(block, {self.cycle})"))

    def _number(self, point: str) -> str:
        epoch_day = f"unix_date({date_of(point)})"
        return epoch_day if self.days == 1 else f"floor({epoch_day} / {self.days})"


DAY_BUCKETS = DateBuckets(days=1, cycle=1024)
MONTH_BUCKETS = DateBuckets(days=32, cycle=32)


def join_on_buckets(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    condition: str,
    how: str = "inner",
) -> DataFrame:
    """Join bucketed points to bucketed intervals on ``key``, bucket ID and ``condition``."""
    # Including the key's hash lets the first join key resolve nearly all sort comparisons.
    # The bucket is in the high bits, so output clusters by date and later shuffles compress well.
    equi_condition = f"""
        shiftleft(bigint(block), 32) + hash({key})
            = shiftleft(bigint(interval_block), 32) + hash(interval_key)
        AND {key} = interval_key"""
    intervals = intervals.withColumnsRenamed(
        {key: "interval_key", "block": "interval_block"}
    )
    joined = points.join(intervals, F.expr(f"{equi_condition} AND ({condition})"), how)
    return joined.drop("block", "interval_key", "interval_block")


def join_intervals(
    points: DataFrame,
    intervals: DataFrame,
    *,
    key: str,
    at: str,
    start: str,
    end: str,
    blocks: DateBuckets = DAY_BUCKETS,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the intervals with the same ``key`` that contain it, bounds inclusive.

    Joining on ``key`` and a date bucket compares each point only with nearby intervals and
    distributes a hot key over as many tasks as it has buckets. Each point is in one bucket, so no
    pair is duplicated. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; all of these
    let adaptive query execution (AQE) split the points of a bucket that is still skewed.
    """
    range_condition = f"{at} >= {start} AND {at} <= {end}"
    bucketed_intervals = blocks.spread(intervals, start, end)
    return join_on_buckets(
        blocks.place(points, at), bucketed_intervals, key, range_condition, how
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    *,
    gap: str | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge each key's intervals that overlap, touch, or are at most ``gap`` apart.

    ``gap`` is a SQL expression that can be added to ``end``, and ``totals`` are aggregates over the
    merged intervals. A single task sorts all intervals of a key, so callers should pre-aggregate
    them to a calendar grain, such as one per date.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {start}, {end}"
    merge_cutoff = f"max({end}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    if gap is not None:
        merge_cutoff = f"{merge_cutoff} + {gap}"
    return (
        intervals.withColumns(
            expr_columns(opens_run=f"if({start} <= {merge_cutoff}, 0, 1)")
        )
        .withColumns(
            expr_columns(
                run=f"sum(opens_run) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
            )
        )
        .groupBy(*keys, "run")
        .agg(*named(**{start: f"min({start})", end: f"max({end})"}, **(totals or {})))
        .drop("run")
    )


def split_at_midnight(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Split non-empty, end-exclusive intervals into one row per calendar date (``work_date``)."""
    dates_sql = (
        f"sequence({date_of(start)}, {date_of(f'{end} - INTERVAL 1 MICROSECOND')})"
    )
    clipped_bounds = {
        start: f"greatest({start}, {midnight('work_date')})",
        end: f"least({end}, {midnight('work_date + 1')})",
    }
    return intervals.selectExpr("*", f"explode({dates_sql}) AS work_date").withColumns(
        expr_columns(**clipped_bounds)
    )
