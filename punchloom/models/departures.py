"""Impute departure times for days with a missing punch-out.

Employees tend to leave consistently early or late, largely regardless of arrival time. The model
is each employee's median offset from the planned shift end, which minimizes absolute error and is
robust to outliers such as an occasional double shift.
"""

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import elapsed
from punchloom.plans.days import HAS_WORKED

# Employees with fewer complete days fall back to their department's median offset.
_MINIMUM_DAYS = 3


def select_departure_days(days: DataFrame) -> DataFrame:
    """Select days with a valid planned shift and an arrival. ``actual_out`` is null if missing."""
    has_arrival_only = """state = 'missing_punch'
        AND abs(first_punch - planned_in) <= abs(first_punch - planned_out)"""
    return (
        days.filter(
            "planned_out > planned_in AND planned_out <= planned_in + INTERVAL 24 HOURS"
        )
        .filter(f"{HAS_WORKED} OR ({has_arrival_only})")
        .select(
            "employee_id",
            "department",
            "shift_date",
            "first_punch",
            "planned_out",
            *named(actual_out=f"if({HAS_WORKED}, last_punch, NULL)"),
        )
    )


def fit_departure_model(days: DataFrame) -> DataFrame:
    """Compute median offsets in seconds per employee and per department (null ``employee_id``)."""
    offset_seconds = elapsed("planned_out", "actual_out", "SECOND")
    return (
        days.filter("actual_out IS NOT NULL")
        .withColumns(expr_columns(employee_id="explode(array(employee_id, NULL))"))
        .groupBy("department", "employee_id")
        .agg(
            *named(
                habit_seconds=f"percentile_approx({offset_seconds}, 0.5, 1000)",
                days="count(*)",
            )
        )
        .filter(f"days >= {_MINIMUM_DAYS}")
    )


def estimate_departures(model: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``estimated_out``, clamped to be no earlier than the arrival."""
    employee_offsets = model.selectExpr("employee_id", "habit_seconds AS own")
    department_offsets = model.filter("employee_id IS NULL").selectExpr(
        "department", "habit_seconds AS usual"
    )
    estimate = "greatest(first_punch, planned_out + INTERVAL 1 SECOND * coalesce(own, usual, 0))"
    return (
        days.join(employee_offsets, "employee_id", "left")
        .join(department_offsets, "department", "left")
        .withColumns(expr_columns(estimated_out=estimate))
        .drop("department", "own", "usual")
    )
