"""Shift rotation patterns."""

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import normalize_shift_code
from punchloom.plans.days import BADGE_DATE_WINDOW


def shift_rotation_matrix(roster: DataFrame) -> DataFrame:
    """Build the transition matrix between shifts on consecutive dates.

    A date with several shifts is labelled with all its shift codes, joined by ``+``.
    """
    shift_label = (
        f"array_join(sort_array(collect_set({normalize_shift_code('shift')})), '+')"
    )
    return (
        roster.dropna(subset=["employee_id", "shift_date", "shift"])
        .groupBy("employee_id", "shift_date")
        .agg(*named(from_shift=shift_label))
        .withColumns(
            expr_columns(
                to_shift=f"lead(from_shift) OVER ({BADGE_DATE_WINDOW})",
                next_date=f"lead(shift_date) OVER ({BADGE_DATE_WINDOW})",
            )
        )
        .filter("next_date = shift_date + 1")
        .groupBy("from_shift", "to_shift")
        .agg(*named(transitions="count(*)", badges="count(DISTINCT employee_id)"))
        .withColumns(
            expr_columns(
                share="transitions / sum(transitions) OVER (PARTITION BY from_shift)"
            )
        )
    )
