"""Score anomalies in each employee's punch patterns to prioritize audits."""

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import elapsed
from punchloom.operators.rules import OVERTIME_MINUTES
from punchloom.operators.sessions import filter_complete_punches
from punchloom.plans.days import HAS_WORKED
from punchloom.sources.workspace import materialize

# Maps each signal to the smallest difference worth auditing. This is the signal's minimum scale,
# used when nearly all employees have the same value.
SIGNALS = {
    "punches_per_day": 0.5,
    "hand_entry_share": 0.01,
    "other_terminal_share": 0.05,
    "arrival_gap_minutes": 5,
    "missing_punch_share": 0.02,
    "off_duty_share": 0.02,
    "overtime_minutes_per_day": 10,
}

# Small samples are unreliable, so scores shrink toward zero: by half at this many observed days.
_SHRINKAGE_PRIOR_DAYS = 10

# A scaled excess contributes linearly up to about this value and logarithmically above it.
_LINEAR_SCORE_LIMIT = 10


def compute_punch_signals(days: DataFrame, punches: DataFrame) -> DataFrame:
    """Compute ``SIGNALS`` for every employee with a punch on a rostered day."""
    arrival_gap = f"abs({elapsed('planned_in', 'first_punch', 'MINUTE')})"
    day_stats = (
        days.filter("first_punch IS NOT NULL")
        .groupBy("employee_id", "department")
        .agg(
            *named(
                days_seen="count(*)",
                arrival_gap_minutes=f"coalesce(median(if({HAS_WORKED}, {arrival_gap}, NULL)), 0)",
                missing_punch_share="avg(int(state = 'missing_punch'))",
                off_duty_share=f"avg(int({HAS_WORKED} AND (on_leave OR NOT working)))",
                overtime_minutes_per_day=f"avg({OVERTIME_MINUTES})",
            )
        )
    )
    punch_stats = (
        filter_complete_punches(punches)
        .groupBy("employee_id", "terminal_id")
        .agg(*named(made="count(*)", at_clock="count(terminal_id)"))
        .groupBy("employee_id")
        .agg(
            *named(
                punch_rows="sum(made)",
                hand_entry_share="1 - sum(at_clock) / sum(made)",
                other_terminal_share="(sum(at_clock) - max(at_clock)) / sum(made)",
            )
        )
    )
    return (
        day_stats.join(punch_stats, "employee_id")
        .withColumns(expr_columns(punches_per_day="punch_rows / days_seen"))
        .select("employee_id", "department", "days_seen", *SIGNALS)
    )


def score_anomalies(signals: DataFrame) -> DataFrame:
    """Add the anomaly ``score`` and its largest contributor, ``main_signal``.

    Each signal's excess over the median is scaled by the distance from the median to the 90th
    percentile; unlike mean and variance, these are robust to the outliers being detected. The score
    is the L2 norm of the scaled excesses, each damped so that one extreme value, such as overtime
    from a mistyped shift, does not dominate.
    """
    signals = materialize(signals)
    stack_args = ", ".join(
        f"'{name}', {name}, {min_scale}D" for name, min_scale in SIGNALS.items()
    )
    unpivoted = signals.selectExpr(
        "employee_id",
        f"stack({len(SIGNALS)}, {stack_args}) AS (signal, value, least_unit)",
    )
    percentiles = unpivoted.groupBy("signal").agg(
        *named(norm="percentile_approx(value, array(0.5, 0.9))")
    )
    excess = "greatest(value - norm[0], 0) / greatest(norm[1] - norm[0], least_unit)"
    scores = (
        unpivoted.join(percentiles, "signal")
        .withColumns(
            expr_columns(
                excess=f"{_LINEAR_SCORE_LIMIT} * asinh({excess} / {_LINEAR_SCORE_LIMIT})"
            )
        )
        .groupBy("employee_id")
        .agg(
            *named(
                score="sqrt(sum(excess * excess))",
                main_signal="if(max(excess) > 0, max(struct(excess, signal)).signal, NULL)",
            )
        )
    )
    shrunk_score = f"score * days_seen / (days_seen + {_SHRINKAGE_PRIOR_DAYS})"
    return signals.join(scores, "employee_id").withColumns(
        expr_columns(score=shrunk_score)
    )
