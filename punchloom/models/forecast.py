"""Forecast each department's worked time from its roster and booked leave.

The forecast for a rostered day is its planned minutes, times the historical worked-to-planned ratio
for its day category, times an adjustment factor for the employee's actual versus expected time.
"""

from datetime import date

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import elapsed, timestamp_ntz_literal

# Each employee's factor is smoothed with a prior of this many days worked exactly as expected.
_PRIOR_DAYS = 10

_DAY_CATEGORY_COLUMNS = ["working", "on_leave", "plan_hours"]


def build_forecast_features(days: DataFrame, as_of: date) -> DataFrame:
    """Derive each day's category and ``exposure`` (planned minutes, or 1 without a valid plan).

    Planned durations are bucketed by hour up to 24 hours, and by powers of two above that.
    Exposure excludes minutes planned after the ``as_of`` date, since no punch can cover them yet.
    """
    minutes = elapsed("planned_in", "least(planned_out, horizon)", "MINUTE")
    hours = elapsed("planned_in", "planned_out", "HOUR")
    hours = f"if({hours} <= 24, {hours}, bigint(pow(2, ceil(log2({hours})))))"
    return (
        days.withColumn("horizon", timestamp_ntz_literal(as_of))
        .withColumns(expr_columns(horizon="horizon + INTERVAL 1 DAY"))
        .select(
            "employee_id",
            "department",
            "shift_date",
            "working",
            "on_leave",
            "worked_minutes",
            *named(
                plan_hours=f"if(planned_out > planned_in, {hours}, -1)",
                exposure=f"if(planned_out > planned_in, greatest({minutes}, 0), 1)",
            ),
        )
    )


def forecast_worked_minutes(history: DataFrame, forecast_days: DataFrame) -> DataFrame:
    """Return forecast and actual worked minutes for ``forecast_days`` by department and date.

    Both inputs come from :func:`build_forecast_features`. Only ``history`` is used for training.
    """
    category_rates = history.groupBy(_DAY_CATEGORY_COLUMNS).agg(
        *named(rate="try_divide(sum(worked_minutes), sum(exposure))")
    )

    def add_expected_minutes(days: DataFrame) -> DataFrame:
        default_rate = "if(plan_hours >= 0 AND NOT on_leave, 1, 0)"
        expected = f"exposure * coalesce(rate, {default_rate})"
        return days.join(category_rates, _DAY_CATEGORY_COLUMNS, "left").withColumns(
            expr_columns(expected=expected)
        )

    # Normalize each day by its exposure so one mistyped shift cannot dominate an employee's factor.
    factor_sql = f"""(sum(worked_minutes / exposure) + {_PRIOR_DAYS})
        / (sum(expected / exposure) + {_PRIOR_DAYS})"""
    is_planned = "plan_hours >= 0 AND exposure > 0"
    by_employee = add_expected_minutes(history.filter(is_planned)).groupBy(
        "employee_id"
    )
    employee_factors = by_employee.agg(*named(record=factor_sql))
    return (
        add_expected_minutes(forecast_days)
        .join(employee_factors, "employee_id", "left")
        .groupBy("department", "shift_date")
        .agg(
            *named(
                actual_minutes="sum(worked_minutes)",
                forecast_minutes=f"sum(expected * if({is_planned}, coalesce(record, 1), 1))",
            )
        )
    )
