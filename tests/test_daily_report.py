from datetime import date, timedelta

import pytest

from punchloom import ALL_ROWS, daily_report, shift_facts
from tests.support import at, day, make_tables, collect_tuples
from tests.worked_example import CASES, NAMES, TODAY, Case, moment, roster_row


def _make_report_row(case: Case) -> tuple:
    overtime_index = {"HOLIDAY": 1, "WEEKLY OFF": 2}.get(case.shift, 0)
    overtime = [
        case.overtime if index == overtime_index else "00:00" for index in range(3)
    ]
    punch_times = moment(case, case.arrival), moment(case, case.departure)
    report_values = (
        *punch_times,
        case.count,
        case.duration,
        case.status,
        *overtime,
        case.overtime,
    )
    return case.badge, NAMES[case.badge], *roster_row(case)[1:], *report_values


# Two leave periods overlap on 1 June, so that shift appears twice.
_SECOND_LEAVE = Case("2", "06-01", "GEN", "", "Leave - Sick", "Leave", "L")
EXPECTED_REPORT = [
    _make_report_row(case)
    for case in sorted([*CASES, _SECOND_LEAVE], key=lambda c: (c.day, c.badge))
]


def _with_total_count(rows: list[tuple], total: int | None = None) -> list[tuple]:
    return [(*row, len(rows) if total is None else total) for row in rows]


@pytest.mark.together
@pytest.mark.parametrize("limit", [None, ALL_ROWS])
def test_returns_all_example_cases_in_order(example, limit):
    assert collect_tuples(
        daily_report(example, limit=limit, as_of=TODAY)
    ) == _with_total_count(EXPECTED_REPORT)


@pytest.mark.together
@pytest.mark.parametrize(("limit", "offset"), [(4, 2), (5, 27), (5, 29), (0, 0)])
def test_pagination_returns_slice_with_total_count(example, limit, offset):
    page_df = daily_report(example, limit=limit, offset=offset, as_of=TODAY)
    assert collect_tuples(page_df) == _with_total_count(
        EXPECTED_REPORT[offset : offset + limit], len(EXPECTED_REPORT)
    )


@pytest.mark.together
@pytest.mark.parametrize(
    ("arguments", "keep"),
    [
        ({"employee_id": "2"}, lambda row: row[0] == "2" and row[8] > 0),
        ({"employee_id": "2", "keep_unpunched_days": True}, lambda row: row[0] == "2"),
        ({"start_date": day("06-08")}, lambda row: row[2] >= day("06-08")),
        ({"end_date": day("06-07")}, lambda row: row[2] <= day("06-07")),
        ({"search_term": "OKO", "filter_by": "name"}, lambda row: row[0] == "2"),
        ({"search_term": "0", "filter_by": "employee_id"}, lambda row: row[0] == "10"),
        ({"search_term": "n_ght", "filter_by": "shift"}, lambda row: row[3] == "NIGHT"),
        ({"search_term": "zzz", "filter_by": "all"}, lambda row: True),
        ({"search_term": "absent", "filter_by": "status"}, lambda row: False),
        (
            {
                "search_term": "absent",
                "filter_by": "status",
                "enable_status_search": True,
            },
            lambda row: row[10] == "Absent",
        ),
        ({"dedupe_leave": True}, lambda row: row[10] != "Leave - Sick"),
    ],
    ids=lambda value: (
        "-".join(map(str, value.values())) if isinstance(value, dict) else ""
    ),
)
def test_arguments_filter_rows(example, arguments, keep):
    report_df = daily_report(example, as_of=TODAY, **arguments)
    assert collect_tuples(report_df) == _with_total_count(
        [row for row in EXPECTED_REPORT if keep(row)]
    )


def test_excess_hours_rule_replaces_regular_overtime(example):
    report_df = daily_report(
        example, limit=ALL_ROWS, as_of=TODAY, overtime_rule="excess_hours"
    )
    actual = set(
        collect_tuples(report_df.select("employee_id", "shift_date", "regular_ot"))
    )
    assert actual == {(case.badge, day(case.day), case.excess) for case in CASES}


def test_duration_hours_truncate_to_two_digits_and_null_dates_sort_last(spark):
    start, end = at("06-01 09:00"), at("06-06 12:30")
    tables = make_tables(
        spark,
        employees=[(1, "7", "Ada")],
        roster=[("7", None, "DAY", start, end), ("7", day("06-01"), "DAY", start, end)],
        punches=[("7", start), ("7", end)],
    )
    report_df = daily_report(tables, as_of=TODAY).select(
        "shift_date", "duration", "status"
    )
    assert collect_tuples(report_df) == [
        (day("06-01"), "12:30", "Very long session"),
        (None, None, "Absent"),
    ]


def test_punch_count_exceeding_int32_is_exact_or_raises(spark):
    start, end = at("06-02 09:00"), at("06-02 17:00")
    tables = make_tables(
        spark,
        employees=[(1, "7", "Gate")] * 1300,
        roster=[("7", day("06-02"), "DAY", start, end)] * 1300,
        punches=[("7", start), ("7", end)] * 650,
    )
    assert collect_tuples(shift_facts(tables).select("punch_count")) == [(1300**3,)]
    report_df = daily_report(tables, limit=ALL_ROWS, as_of=TODAY, wide_counts=True)
    assert collect_tuples(report_df.select("punch_count", "duration")) == [
        (1300**3, "08:00")
    ]
    with pytest.raises(Exception, match=f"Badge 7 has a punch_count of {1300**3}"):
        daily_report(tables, as_of=TODAY).collect()


def test_as_of_defaults_to_current_date(spark):
    shift = ("DAY", at("06-01 09:00"), at("06-01 17:00"))
    dates = [date.today() + timedelta(days=days) for days in (-2, 2)]
    tables = make_tables(
        spark,
        employees=[(1, "7", "Ada")],
        roster=[("7", shift_date, *shift) for shift_date in dates],
        punches=[("7", at("06-01 09:00"))],
    )
    assert collect_tuples(daily_report(tables).select("punch_count")) == [(1,), (0,)]


@pytest.mark.parametrize(
    "arguments", [{"limit": -1}, {"offset": -1}, {"overtime_rule": "double"}]
)
def test_rejects_invalid_arguments(example, arguments):
    with pytest.raises(ValueError):
        daily_report(example, **arguments)
