from punchloom.operators.matching import prune_shifts_by_keys
from punchloom.plans.days import attendance_days
from tests.costs.meters import DAY_SHIFT, NO_BROADCAST, STAFF_TABLES, make_punches_at
from tests.support import (
    assert_same_table,
    make_table_df,
    count_shuffled_rows,
    collect_tuples,
)
from tests.worked_example import TODAY


def test_late_punch_selects_only_shifts_with_matching_badge(spark):
    late_punches_df = make_table_df(
        spark, "punches", make_punches_at("06-02 17:00", "7")
    )
    roster_df = make_table_df(spark, "roster", STAFF_TABLES["roster"] * 2)
    assert collect_tuples(prune_shifts_by_keys(roster_df, late_punches_df)) == [
        ("7", *DAY_SHIFT)
    ]


def test_leave_join_does_not_shuffle_days_when_by_badge_is_false(configure, example):
    configure(NO_BROADCAST)
    days_df = attendance_days(example, TODAY, by_badge=False)
    assert count_shuffled_rows(days_df, "worked_minutes") == 0
    assert_same_table(days_df.toArrow(), attendance_days(example, TODAY).toArrow())
