"""Test that model jobs, whose values are inexact, score exactly the right edge-case rows."""

import math

import pytest

from punchloom.catalog import get_all_jobs
from punchloom.definitions import build_definition_sql
from punchloom.models import habits
from tests.support import assert_same_rows, run_sql, collect_tuples

DAYS_SUBQUERY = f"({build_definition_sql('attendance_days')})"
IN_JUNE = "shift_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-24'"
SHIFT_CODE_EXPR = "trim(upper(shift), ' ')"

# Reference SQL for each job's leading columns, which do not depend on the model.
FIXED_COLUMNS = {
    "absence_risk_model": f"""
        SELECT employee_id, shift_date, state = 'absent' FROM {DAYS_SUBQUERY}
        WHERE working AND NOT on_leave AND {IN_JUNE}""",
    "missing_punch_out_estimates": f"""
        SELECT employee_id, shift_date, first_punch, planned_out, nullif(last_punch, first_punch)
        FROM {DAYS_SUBQUERY}
        WHERE {IN_JUNE} AND planned_out > planned_in AND planned_out <= planned_in + to_hours(24)
            AND (state = 'worked' OR first_punch - planned_in <= planned_out - first_punch)""",
    "shift_code_from_punches": f"""
        SELECT DISTINCT employee_id, shift_date, {SHIFT_CODE_EXPR}, first_punch, last_punch
        FROM ({build_definition_sql("shift_facts")})
        WHERE {IN_JUNE} AND last_punch > first_punch AND {SHIFT_CODE_EXPR} NOT IN ('HOLIDAY', 'WEEKLY OFF')""",
    "worked_hours_forecast": f"""
        SELECT department, shift_date, sum(worked_minutes)::BIGINT FROM {DAYS_SUBQUERY}
        WHERE {IN_JUNE} GROUP BY ALL""",
    "attendance_anomaly_scores": f"""
        SELECT employee_id, department, count(*) FROM {DAYS_SUBQUERY}
        WHERE first_punch IS NOT NULL GROUP BY ALL""",
}


@pytest.mark.together
@pytest.mark.parametrize("name", FIXED_COLUMNS)
def test_every_eligible_row_has_valid_prediction(spark, odd_dir, name):
    expected = collect_tuples(run_sql(odd_dir, FIXED_COLUMNS[name]))
    num_fixed_columns = len(expected[0])
    predictions = collect_tuples(
        get_all_jobs()[name](spark, odd_dir).drop("main_signal")
    )
    assert_same_rows((row[:num_fixed_columns] for row in predictions), expected)
    for value in (value for row in predictions for value in row[num_fixed_columns:]):
        assert value is not None
        assert not isinstance(value, float) or 0 <= value < math.inf


def test_habit_features_are_exact_medians_of_floored_minutes(odd_dir, odd_days):
    expected_sql = f"""
        SELECT employee_id,
            median(floor((epoch_us(first_punch) - epoch_us(planned_in)) / 60000000)),
            median(floor((epoch_us(last_punch) - epoch_us(planned_out)) / 60000000)),
            avg((regular_ot_minutes > 0)::INT)
        FROM {DAYS_SUBQUERY}
        WHERE state = 'worked' AND planned_in IS NOT NULL AND planned_out IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 10"""
    habits_df = habits.compute_work_habits(odd_days, minimum_days=10)
    clustered = collect_tuples(
        habits.assign_clusters(habits.fit_clusters(habits_df, starts=1), habits_df)
    )
    assert_same_rows(
        (row[:-1] for row in clustered), collect_tuples(run_sql(odd_dir, expected_sql))
    )
    assert {row[-1] for row in clustered} == {0, 1, 2, 3}
