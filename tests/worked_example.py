"""A small synthetic attendance dataset with manually calculated expected report values."""

from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from tests.support import day

TODAY = day("06-25")

PLANNED_TIMES = {
    "GEN": ("09:00", "18:00"),
    " gen ": ("09:00", "18:00"),
    None: ("09:00", "18:00"),
    "NIGHT": ("22:00", "+06:00"),
    "FLEX": ("10:00", "16:00"),
    "TEMP": ("08:00", "17:00"),
}


class Case(NamedTuple):
    """A roster day with its punches and expected report values. ``+`` marks a next-day time."""

    badge: str
    day: str
    shift: str | None
    punches: str
    status: str | None
    grid: str
    calendar: str
    count: int = 0
    arrival: str | None = None
    departure: str | None = None
    duration: str | None = None
    overtime: str = "00:00"
    excess: str = "00:00"


def _make_worked_case(
    badge, shift_date, shift, punches, status, duration, **overrides
) -> Case:
    times = punches.split()
    base_case = Case(
        badge, shift_date, shift, punches, status, duration, duration, len(times)
    )
    return base_case._replace(
        arrival=times[0], departure=times[-1], duration=duration, **overrides
    )


SHORT = "Very short session"
LONG = "Very long session"

CASES = [
    _make_worked_case(
        "10", "06-01", "GEN", "08:55 13:00 19:15", "OK", "09:20"
    )._replace(overtime="00:45", excess="00:20"),
    Case("10", "06-02", "GEN", "", "Absent", "Absent", "A"),
    Case(
        "10",
        "06-03",
        "GEN",
        "13:30",
        "Missing punch-out",
        "Missing punch",
        "MP",
        1,
        "13:30",
    ),
    Case(
        "10", "06-04", "GEN", "17:50", "Missing punch-in", "Missing punch", "MP", 1
    )._replace(departure="17:50"),
    _make_worked_case(
        "10", "06-05", "GEN", "09:00 09:30", SHORT, "00:00", calendar="-"
    ),
    _make_worked_case("10", "06-06", "GEN", "04:00 23:00", LONG, "18:00")._replace(
        punches="03:59:59 04:00 23:00 23:00:01", overtime="04:30", excess="09:00"
    ),
    _make_worked_case("10", "06-07", "NIGHT", "21:50 +06:30", "OK", "07:55")._replace(
        overtime="00:15", excess="00:40"
    ),
    Case("10", "06-08", "WEEKLY OFF", "", "Weekly Off", "Weekly off", "-", 1),
    _make_worked_case(
        "10", "06-09", "HOLIDAY", "10:00 14:30", "Public Holiday", "04:30"
    )._replace(punches="10:00 14:30 23:59:59.5", overtime="04:30", grid="Holiday"),
    _make_worked_case(
        "10", "06-10", "WEEKLY OFF", "08:00 10:00", "Weekly Off", "02:00"
    )._replace(overtime="02:00", grid="Weekly off"),
    Case("10", "06-11", "GEN", "", "Leave - Annual", "Leave", "L"),
    _make_worked_case(
        "10", "06-12", "GEN", "09:00 18:00", "OK", "08:00", grid="Leave", calendar="L"
    ),
    Case("10", "06-13", "HOLIDAY", "", "Public Holiday", "Leave", "L"),
    _make_worked_case("10", "06-14", "FLEX", "10:00 10:11:41", SHORT, "00:11"),
    _make_worked_case("10", "06-15", "FLEX", "10:00 10:11:42", "OK", "00:11"),
    _make_worked_case("10", "06-16", "TEMP", "04:00 20:00:17", "OK", "16:00")._replace(
        overtime="03:00", excess="07:00"
    ),
    _make_worked_case("10", "06-17", "TEMP", "04:00 20:00:18", LONG, "16:00")._replace(
        overtime="03:00", excess="07:00"
    ),
    _make_worked_case("10", "06-18", " gen ", "09:00 18:30", "OK", "08:30"),
    _make_worked_case("10", "06-19", None, "09:00 20:00", "OK", "11:00", calendar="A"),
    Case("10", "06-20", "UNPLANNED", "09:00 18:00", "Absent", "Absent", "A"),
    Case("10", "06-21", "WEEKLY OFF", "", "Weekly Off", "Weekly off", "W"),
    Case("10", "06-22", "HOLIDAY", "", "Public Holiday", "Holiday", "H"),
    Case("10", "06-25", "GEN", "09:00 18:00", "Absent", "08:00", "08:00"),
    Case("2", "06-01", "GEN", "", "Leave - Annual", "Leave", "L"),
    Case("2", "06-02", "GEN", "", None, "Leave", "L"),
    # This roster row is duplicated, so its single punch is counted twice.
    _make_worked_case(
        "2", "06-03", "GEN", "09:00", SHORT, "00:00", count=2, calendar="-"
    ),
    _make_worked_case("2", "06-04", "GEN", "09:00 18:00", "OK", "08:00"),
    Case("2", "07-04", "GEN", "", "Absent", "Absent", "A"),
]

NAMES = {"10": "Ada Stone", "2": "Ben Okoro", "30": "Cy Lund"}


def moment(case: Case, time_str: str | None) -> datetime | None:
    if time_str is None:
        return None
    event_date: date = day(case.day) + timedelta(days=time_str.startswith("+"))
    return datetime.combine(event_date, time.fromisoformat(time_str.lstrip("+")))


def roster_row(case: Case) -> tuple:
    start, end = PLANNED_TIMES.get(case.shift, (None, None))
    return case.badge, day(case.day), case.shift, moment(case, start), moment(case, end)


ROWS = {
    "roster": [
        *map(roster_row, CASES),
        roster_row(CASES[-3]),
        roster_row(CASES[0]._replace(badge="99")),
    ],
    "punches": [
        (c.badge, moment(c, time_str)) for c in CASES for time_str in c.punches.split()
    ],
    "employees": [
        (person_id, *employee)
        for person_id, employee in enumerate(NAMES.items(), start=1)
    ],
    "shift_policies": [
        ("GEN", True, 60, 30, True),
        ("NIGHT", True, 45, 15, False),
        ("FLEX", None, None, None, None),
    ],
    "leave_periods": [
        (1, day("06-11"), day("06-13"), 1),
        (2, day("05-30"), day("06-01"), 1),
        (2, day("06-01"), day("06-01"), 2),
        (2, day("06-02"), day("06-02"), 9),
    ],
    "leave_types": [(1, "Annual"), (2, "Sick"), (3, "Unpaid")],
}
