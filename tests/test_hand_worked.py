"""Test jobs on small edge-case inputs against manually computed results."""

import pytest

from punchloom.catalog import get_all_jobs
from punchloom.plans.jobs import attendance_calendar
from tests.support import assert_same_rows, at, day, collect_tuples, write_tables

STAFF = [(1, "1", "Ada", "Ops"), (2, "2", "Ben", "Ops"), (3, "3", "Cy", None)]


def shift(badge: str, start: str, end: str, code: str | None = "DAY") -> tuple:
    return badge, at(start).date(), code, at(start), at(end)


def make_office_shift(badge: str, shift_date: str) -> tuple:
    return shift(badge, f"{shift_date} 09:00", f"{shift_date} 17:00")


def taps(badge: str | None, *times: str) -> list[tuple]:
    return [(badge, at(time), None, None) for time in times]


def worked(*spans: tuple[str, str, str]) -> dict[str, list[tuple]]:
    """Build roster and punch rows for shifts punched exactly as scheduled."""
    return {
        "roster": [shift(*span) for span in spans],
        "punches": [punch for span in spans for punch in taps(*span)],
    }


# Maps each job name to its input tables (other than employees) and expected rows.
CASES = {
    "payroll_timesheet": (
        {
            "roster": [
                shift("1", "05-31 22:00", "06-01 06:00"),
                *(
                    make_office_shift("1", date)
                    for date in ("06-03", "06-04", "06-05", "06-25")
                ),
                ("1", day("06-07"), "WEEKLY OFF"),
                ("1", day("06-08"), "HOLIDAY"),
                make_office_shift("3", "06-24"),
            ],
            "punches": taps(
                "1",
                "05-31 22:00",
                "06-01 06:45:59",
                "06-03 09:00",
                "06-08 10:00",
                "06-08 12:00",
            ),
            "leave_periods": [(1, day("06-05"), day("06-05"))],
        },
        [
            ("1", day("05-01"), "Ops", 1, 0, 0, 0, 0, 525, 45, 0, 0),
            ("1", day("06-01"), "Ops", 1, 1, 1, 1, 1, 120, 0, 120, 0),
            ("3", day("06-01"), "Unassigned", 0, 0, 1, 0, 0, 0, 0, 0, 0),
        ],
    ),
    # A gap of exactly 60 seconds is a double tap, even after another one; 61 seconds is not.
    "paired_work_time": (
        {
            "roster": [
                make_office_shift("9", "06-02"),
                make_office_shift("9", "06-04"),
            ],
            "punches": taps(
                "9",
                *(
                    f"06-02 {time}"
                    for time in "09:00 09:01 09:02 12:00 12:01:01 13:01:01".split()
                ),
                *["06-02 22:00"] * 2,
                "06-02 22:00:01",
            ),
        },
        [(*make_office_shift("9", "06-02"), 5, 4 * 3600, 9 * 3600, True)],
    ),
    "collapse_double_taps": (
        {
            "punches": taps(
                "1", "06-02 23:59", "06-03 00:00", "06-03 00:01", "06-03 00:02:00.001"
            )
        },
        [
            ("1", at("06-02 23:59"), at("06-03 00:01"), 3),
            ("1", at("06-03 00:02:00.001"), at("06-03 00:02:00.001"), 1),
        ],
    ),
    # Exactly eleven hours is enough rest.
    "short_rest_periods": (
        worked(
            ("1", "06-02 14:00", "06-02 22:00"),
            ("1", "06-03 09:00", "06-03 20:00:01"),
            ("1", "06-04 07:00", "06-04 15:00"),
        ),
        [
            (
                "1",
                day("06-04"),
                day("06-03"),
                at("06-03 20:00:01"),
                at("06-04 07:00"),
                659,
            )
        ],
    ),
    # A handover does not raise the headcount. Spans of up to 36 hours (inclusive) are counted.
    "peak_presence": (
        worked(
            ("1", "06-02 04:00", "06-02 12:00"),
            ("2", "06-02 12:00", "06-04 00:00"),
            ("3", "06-02 10:00", "06-03 22:00:01"),
        ),
        [(day("06-02"), 1, at("06-02 04:00")), (day("06-03"), 1, at("06-03 00:00"))],
    ),
    "hourly_coverage": (
        {
            "roster": [shift(badge, "06-02 23:00", "06-03 01:00") for badge in "12"],
            "punches": taps("1", "06-02 23:00:01", "06-03 02:00"),
        },
        [
            ("Ops", at("06-02 23:00"), 2, 0, 2, 0),
            ("Ops", at("06-03 00:00"), 2, 1, 1, 0),
            ("Ops", at("06-03 01:00"), 0, 1, 0, 1),
        ],
    ),
    # Overlapping leave is resolved by earliest start, then lowest type, with null types last.
    "leave_usage": (
        {
            "roster": [
                ("1", day("05-31"), None),
                ("1", day("06-01"), "WEEKLY OFF"),
                *(("1", day("06-02"), code) for code in ("HOLIDAY", "DAY")),
                ("1", day("06-03"), "holiday"),
            ],
            "leave_periods": [
                (1, day("05-31"), day("06-01"), 9),
                (1, day("06-01"), day("06-02"), 2),
                (1, day("06-01"), day("06-09"), None),
            ],
            "leave_types": [(2, "Sick"), (2, "Ill")],
        },
        [
            (day("05-01"), 9, None, 1, 1, 0),
            (day("06-01"), 9, None, 1, 0, 1),
            (day("06-01"), 2, "Ill", 1, 1, 0),
            (day("06-01"), None, None, 1, 1, 0),
        ],
    ),
    "unmatched_punches": (
        {
            "roster": [
                make_office_shift("1", "06-02"),
                ("1", day("06-03"), "HOLIDAY"),
                make_office_shift("01", "06-02"),
            ],
            "punches": [
                *taps(
                    "1",
                    "06-02 03:59:59",
                    "06-02 04:00",
                    "06-02 22:00",
                    "06-03 23:59:59",
                ),
                *taps("1", "06-03 23:59:59.5", "06-04 00:00", "06-04 00:00"),
                *taps("01", "06-02 09:00"),
                *taps(None, "06-02 09:00"),
            ],
        },
        [
            ("1", at("06-02 03:59:59"), None, None, "outside_window"),
            ("1", at("06-03 23:59:59.5"), None, None, "outside_window"),
            *[("1", at("06-04 00:00"), None, None, "not_rostered")] * 2,
            ("01", at("06-02 09:00"), None, None, "unknown_badge"),
            (None, at("06-02 09:00"), None, None, "incomplete"),
        ],
    ),
    # A gap of exactly 24 hours is not an outage. Punches on an outage boundary are not buffered.
    "terminal_outages": (
        {
            "punches": [
                (badge, at(punched_at), 5, at(arrived_at))
                for badge, punched_at, arrived_at in (
                    ("1", "06-01 08:00", "06-01 08:00"),
                    ("1", "06-02 08:00", "06-02 08:00"),
                    ("2", "06-02 08:00", "06-03 08:01:59"),
                    ("1", "06-02 12:00", "06-03 08:01:59"),
                    (None, "06-02 13:00", "06-03 09:00"),
                    ("3", "06-03 08:01:59", "06-03 08:01:59"),
                )
            ]
        },
        [(5, at("06-02 08:00"), at("06-03 08:01:59"), 1441, 2, 1)],
    ),
    # The higher change ID breaks timestamp ties, and a delete closes the current version.
    "roster_version_history": (
        {
            "roster_changes": [
                (change_id, at(changed_at), operation, "1", day("06-09"), code)
                for change_id, changed_at, operation, code in (
                    (1, "06-01 23:00", "upsert", "LOST"),
                    *[(2, "06-01 23:00", "upsert", "A")] * 2,
                    (3, "06-04 00:00", "upsert", "B"),
                    (4, "06-02 00:00", "delete", None),
                    (5, "06-05 00:00", None, "C"),
                )
            ]
        },
        [
            (
                2,
                "1",
                day("06-09"),
                "A",
                None,
                None,
                1,
                at("06-01 23:00"),
                at("06-02 00:00"),
            ),
            (3, "1", day("06-09"), "B", None, None, 2, at("06-04 00:00"), None),
        ],
    ),
    # Changing only the shift code has no impact. Today is excluded because it is not closed yet.
    "roster_change_impact": (
        {
            "roster": [
                make_office_shift("1", date) for date in ("06-02", "06-04", "06-06")
            ],
            "punches": taps("1", "06-02 09:00", "06-02 17:00", "06-08 09:00"),
            "roster_changes": [
                (
                    1,
                    at("06-10 00:00"),
                    "upsert",
                    *shift("1", "06-02 08:00", "06-02 16:00"),
                ),
                (2, at("06-10 00:00"), "delete", "1", day("06-04")),
                (
                    3,
                    at("06-10 00:00"),
                    "upsert",
                    *shift("1", "06-06 09:00", "06-06 17:00", "X"),
                ),
                (4, at("06-10 00:00"), "upsert", *make_office_shift("1", "06-08")),
                (5, at("06-10 00:00"), "upsert", *make_office_shift("1", "06-25")),
            ],
        },
        [
            ("1", day("06-02"), "changed", "worked", "worked", 480, 480, 0, 60),
            ("1", day("06-04"), "removed", "absent", None, 0, None, 0, None),
            ("1", day("06-08"), "added", None, "missing_punch", None, 0, None, 0),
        ],
    ),
    # The grids merge policies that differ only in grace period, so the single punch counts twice.
    "grid_status_code": (
        {
            "roster": [make_office_shift("1", "06-02")],
            "punches": taps("1", "06-02 09:00"),
            "shift_policies": [("DAY", True, 30, grace) for grace in (0, 15)],
        },
        [("1", 1, "Ada", *make_office_shift("1", "06-02")[1:], 2, "P")],
    ),
}


@pytest.mark.together
@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, tmp_path_factory, name):
    tables, expected = CASES[name]
    data_dir = write_tables(
        tmp_path_factory.mktemp(name), {"employees": STAFF, **tables}
    )
    assert_same_rows(collect_tuples(get_all_jobs()[name](spark, data_dir)), expected)


def test_calendar_end_date_defaults_to_month_end(spark, tmp_path):
    roster = [make_office_shift("1", date) for date in ("06-19", "06-30", "07-01")]
    data_dir = write_tables(tmp_path, {"employees": STAFF, "roster": roster})
    calendar_df = attendance_calendar(spark, data_dir, start_date=day("06-20"))
    assert collect_tuples(calendar_df.select("daily_attendance")) == [
        ('{"2025-06-30":"A"}',)
    ]
