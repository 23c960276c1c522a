from punchloom.plans.daily import DailyPlan
from tests.costs.meters import NO_BROADCAST, STAFF_TABLES
from tests.support import day, make_tables, count_shuffled_rows, collect_tuples
from tests.worked_example import TODAY


def test_leave_join_adds_no_extra_shuffle_of_shifts(spark, configure):
    configure(NO_BROADCAST)
    leave_periods = [
        *[(7, day("06-01"), day("06-02"), 1)] * 2,
        (8, day("06-03"), day("06-04"), 1),
    ]
    tables = make_tables(
        spark, **STAFF_TABLES, leave_periods=leave_periods, leave_types=[(1, "Sick")]
    )
    report_df = DailyPlan(TODAY).rows(tables)
    assert dict(collect_tuples(report_df.groupBy("status").count())) == {
        "Absent": 299,
        "Leave - Sick": 2,
    }
    # One shuffle each for the employee and policy joins, since broadcast joins are disabled.
    assert count_shuffled_rows(report_df, "punch_count") == 2 * 300
