"""Approximate aggregations using mergeable sketches, which are shuffled instead of raw rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import date_of, elapsed, month_start
from punchloom.operators.sessions import filter_complete_punches
from punchloom.plans.days import HAS_WORKED

# 2^14 registers take 8 KB and have a standard error of 0.8 percent.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# With this many counters, the error in a badge's count is below 0.05 percent of all rows.
_MAX_TRACKED_BADGES = 10_000


def daily_badge_sketches(punches: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of badges and a row count for each date."""
    # Hash badge ids first: the sketch ignores empty strings, which are valid badge ids.
    sketch = f"hll_sketch_agg(xxhash64(employee_id), {_HLL_PRECISION})"
    punches_by_date = filter_complete_punches(punches).groupBy(
        *named(punch_date=date_of("punched_at"))
    )
    return punches_by_date.agg(*named(punch_rows="count(*)", sketch=sketch))


def active_badges(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Merge daily sketches to estimate distinct badges over trailing windows of ``window_days``."""
    estimates = {
        f"badges_{days}d": f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days}))"
        for days in window_days
    }
    return (
        sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_days) - 1:d})) AS age"
        )
        .withColumns(expr_columns(punch_date="punch_date + age"))
        .groupBy("punch_date")
        .agg(*named(punch_rows="sum(punch_rows) FILTER (WHERE age = 0)", **estimates))
        .filter("punch_rows IS NOT NULL")
    )


def _quantile_aggregates(column: str, quantiles: Mapping[str, float]) -> dict[str, str]:
    """Build one aggregate per quantile. All share a single sketch, which Spark computes once."""
    probabilities = ", ".join(str(quantile) for quantile in quantiles.values())
    percentiles_expr = (
        f"percentile_approx({column}, array({probabilities}), {_QUANTILE_ACCURACY})"
    )
    return {
        name: f"{percentiles_expr}[{index}]" for index, name in enumerate(quantiles)
    }


def worked_time_quantiles(days: DataFrame) -> DataFrame:
    """Estimate quantiles of daily worked minutes by department and month."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        days.filter(HAS_WORKED)
        .groupBy("department", *named(month_start=month_start("shift_date")))
        .agg(
            *named(
                worked_days="count(*)",
                **_quantile_aggregates("worked_minutes", quantiles),
            )
        )
    )


def upload_delay_quantiles(punches: DataFrame) -> DataFrame:
    """Estimate quantiles of punch upload delay per terminal, in seconds."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        punches.filter("punched_at <= received_at")
        .withColumns(expr_columns(delay=elapsed("punched_at", "received_at", "SECOND")))
        .groupBy("terminal_id")
        .agg(
            *named(
                punch_rows="count(*)",
                **_quantile_aggregates("delay", quantiles),
                max_seconds="max(delay)",
            )
        )
    )


def heavy_hitter_badges(punches: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find badges with approximately ``min_share`` or more of the punches received in a month.

    The threshold is set 25% below ``min_share`` so estimation error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    k = int(1 / threshold) + 1
    top_k_expr = f"approx_top_k(employee_id, {k}, {max(_MAX_TRACKED_BADGES, 50 * k)})"
    return (
        punches.filter("employee_id IS NOT NULL")
        .groupBy(*named(month_start=month_start("received_at")))
        .agg(*named(leaders=top_k_expr, month_rows="count(*)"))
        .selectExpr(
            "month_start",
            "inline(leaders) AS (employee_id, estimated_rows)",
            "month_rows",
        )
        .filter(f"estimated_rows >= {threshold}D * month_rows")
    )
