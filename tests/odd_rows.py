"""Synthetic source rows with a high density of edge cases.

Keys have low cardinality and timestamps are coarse-grained, so nulls, duplicates, ties, overlaps
and punches exactly on a boundary all occur frequently.
"""

import random
from datetime import date, datetime, time, timedelta

BADGES = ["1007", "01007", "1007 ", "A1", "a1", "", "0", "5100", "5101", "5102"]
PERSONS = list(range(9001, 9010))
NAMES = ["Mara Ott", "", None, ' "Quoted", name\n2 ', "100% Ar_t\\", "Рело カカ", "\\N"]
SHIFTS = [
    "ODD",
    "odd ",
    "TWICE",
    "SPLIT",
    "ODD\t",
    "NIGHT",
    "HOLIDAY",
    "WEEKLY OFF",
    "holiday",
]

# The test session's time zone has a DST transition on 9 March.
DATES = [date(2025, 3, 8) + timedelta(days=n) for n in range(3)] + [
    date(2025, 5, 12) + timedelta(days=n) for n in range(52)
]

POLICIES = [
    ("ODD", True, 30, 15, True),
    (" odd", True, 30, 60, False),
    ("TWICE", True, -20, 45, True),
    ("twice", True, -20, 45, None),
    ("TWICE", False, 90, -30, True),
    ("SPLIT", None, None, None, None),
    (None, True, 600, 0, True),
]
LEAVE_TYPES = [
    (91, "Missing in action"),
    (91, "Doubled"),
    (92, None),
    (92, "Named"),
    (None, "No"),
]

LOG_LINES = [
    "5100\t2025-06-02 08:00:00\tcard",
    " 5100 \t 2025-06-02 08:00:00 \r",
    "a1\t2025-03-09 02:30:00",
    "A1\t0001-01-01 00:00:00",
    "A1\t2024-02-29 23:59:59\t\t",
    "A1\t0000-01-01 00:00:00",
    "A1\t2025-02-29 08:00:00",
    "A1\t2025-06-02 24:00:00",
    "A1\t2025-06-02 08:00:60",
    "A1\t2025-6-2 08:00:00",
    "A1\t2025-06-02T08:00:00",
    "A1\t2025-06-02 08:00:00.5",
    "A1\t2025-06-02 08:00:00\r\r",
    "A1\t２０２５-06-02 08:00:00",
    " \t2025-06-02 08:00:00",
    "A1\t",
    "no tab here",
    " ",
    "\r",
    "",
]


class _RowGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.05 else value

    def moment(self, day: date) -> datetime:
        return datetime.combine(day, time()) + timedelta(
            minutes=30 * self.randrange(48)
        )

    def plan(self, day: date) -> tuple:
        start = self.moment(day) + timedelta(days=self.choice([0] * 30 + [-7, 1024]))
        hours = self.choice([8] * 40 + [4, 4, 12, 12, 24, 36, 37, 0, -3, -11, 130])
        end = start + timedelta(hours=hours)
        return self.maybe(self.choice(SHIFTS)), self.maybe(start), self.maybe(end)

    def punch(self, badge: str | None, base_time: datetime) -> tuple:
        jitter_seconds = self.choice(
            [0] * 6 + [-1, -0.5, -1e-6, 1e-6, 5, 60, 61, 120, 701, 702]
        )
        punched_at = base_time + timedelta(seconds=jitter_seconds)
        received_at = punched_at + timedelta(
            hours=self.choice([0] * 6 + [-12, 1, 2, 24, 25, 500])
        )
        terminal_id = self.choice([901, 902, None])
        return (
            self.maybe(badge),
            self.maybe(punched_at),
            terminal_id,
            min(received_at, datetime(2025, 7, 9)),
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    rng = _RowGenerator(seed)
    roster = [
        (rng.maybe(badge), rng.maybe(day), *rng.plan(day))
        for badge in [*BADGES, "orphan"]
        for day in DATES
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2]))
    ]
    roster.append(
        ("5102", DATES[-10], "ODD", datetime(2025, 6, 23, 9), datetime(9999, 12, 30))
    )
    punches = [
        rng.punch(
            badge,
            planned_time + timedelta(hours=rng.choice([0, 0, 0, 1, -1, 4, 5, -5, 8])),
        )
        for badge, _, _, *planned_times in roster[:-1]
        if rng.random() < 0.6
        for planned_time in planned_times
        for _ in range(rng.choice([0, 1, 1, 2]) if planned_time else 0)
    ]
    punches += [rng.punch("005100", rng.moment(day)) for day in DATES[:5]]
    employees = [
        (
            rng.maybe(rng.choice(PERSONS)),
            badge,
            rng.choice(NAMES),
            rng.choice(["Odd", "odd", "", None]),
            rng.maybe(rng.choice([*PERSONS, 9999])),
        )
        for badge in [*BADGES, *rng.choices(BADGES, k=4), None]
    ]
    leave_periods = [
        (
            rng.maybe(rng.choice(PERSONS)),
            rng.maybe(start),
            rng.maybe(start + timedelta(days=rng.choice([0, 0, 1, 2, 5, -1]))),
            rng.choice([1, 91, 92, 93, None]),
        )
        for start in rng.choices(DATES, k=70)
    ]
    leave_periods.append((PERSONS[0], DATES[-14], date(2099, 12, 31), 91))
    changes = [
        (
            900_000 + index,
            rng.moment(day + timedelta(days=rng.choice([-1, 0, 0, 1]))).replace(
                hour=12
            ),
            rng.choice(
                ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT", None]
            ),
            rng.maybe(rng.choice(BADGES)),
            rng.maybe(day),
            *rng.plan(day),
        )
        for index, day in enumerate(rng.choices(DATES[:15], k=200))
    ]
    uploads = [
        (900_000 + index, rng.choice([901, None]), rng.moment(DATES[-9]), text)
        for index, text in enumerate([None, "", *["\n".join(LOG_LINES)] * 3])
    ]
    return {
        "roster": rng.with_repeats(roster),
        "punches": rng.with_repeats(punches),
        "employees": rng.with_repeats(employees) + employees[:2],
        "shift_policies": POLICIES,
        "leave_periods": rng.with_repeats(leave_periods),
        "leave_types": LEAVE_TYPES,
        "roster_changes": rng.with_repeats(changes),
        "clock_uploads": uploads,
    }
