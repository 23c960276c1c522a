"""Tests for the month-end close and retention purge, with hand-calculated expected results."""

from datetime import timedelta

import pyarrow.parquet as pq

from punchloom.warehouse import jobs
from punchloom.warehouse.closing import get_roster_for_month
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_tables,
    count_shuffled_rows,
    collect_tuples,
    write_tables,
)


def _make_shift(badge: str, start: str, end: str) -> tuple:
    return badge, at(start).date(), "DAY", at(start), at(end)


def test_month_close_applies_corrections_and_overwrites_only_target_month(
    spark, tmp_path
):
    punch_times = {
        # A double punch; the clock-out is only in a log file. The night shift ends in June.
        "1": ["05-02 09:00", "05-02 09:01", "05-31 22:00", "06-01 06:30"],
        # A burst starting in April, an unpaired double punch, and a punch on a deleted shift.
        "2": [
            "04-30 23:59:30",
            "05-01 00:00:30",
            "05-02 09:00",
            "05-02 09:00:40",
            "05-09 09:00",
        ],
        "": ["05-03 12:00"],
    }
    rows = {
        "employees": [(1, "1"), (2, "2")],
        "roster": [
            _make_shift("1", "05-02 09:00", "05-02 17:00"),
            _make_shift("2", "05-02 09:00", "05-02 17:00"),
            _make_shift("2", "05-09 09:00", "05-09 17:00"),
        ],
        "roster_changes": [
            (
                1,
                at("05-01 00:00"),
                "upsert",
                *_make_shift("1", "05-31 22:00", "06-01 06:00"),
            ),
            (2, at("05-01 00:00"), "delete", "2", day("05-09")),
            (3, at("05-01 00:00"), "rename", "2", day("05-02")),
        ]
        * 2,
        "punches": [
            (badge, at(time), 1, at(time))
            for badge in punch_times
            for time in punch_times[badge]
        ]
        * 2,
        # The malformed line is synthetic test data.
        "clock_uploads": [(1, 1, at("06-02 00:00"), "1\t2025-05-02 17:00:00\njunk")],
    }
    data_dir = write_tables(tmp_path, rows)
    store_dir = tmp_path / "store"

    for month in ("05-01", "04-01", "05-20"):
        totals_df = jobs.close_payroll_month(
            spark, data_dir, day(month), str(store_dir)
        )

    assert sorted(collect_tuples(totals_df)) == [
        (day("05-01"), "", 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, False),
        (day("05-01"), "1", 2, 0, 0, 0, 0, 480 + 510, 30, 0, 0, 0, True),
        (day("05-01"), "2", 0, 1, 0, 0, 0, 0, 0, 0, 0, 1, False),
    ]
    row_counts = {
        table_dir.name: pq.read_table(table_dir).num_rows
        for table_dir in store_dir.glob("[a-z]*")
    }
    assert row_counts == {
        "totals": 3 + 1,
        "review": 3 + 1,
        "days": 3,
        "bad_lines": 1,
        "bad_edits": 1,
    }


def test_purge_removes_all_expired_records_and_retains_others(spark, tmp_path):
    april = at("04-30 23:59:59")
    may = at("05-01 00:00")
    # The log files, including their malformed lines, are synthetic test data.
    retained_lines = ["logged\t2025-01-01 09:00:00\r\n", "\t2025-01-01 09:00:00\n\n"]
    log_text = f"{retained_lines[0]} old \tjunk\r\n{retained_lines[1]}old"
    rows = {
        # Person 2 also has an active badge, and person 3's badge has no dated activity.
        "employees": [
            (1, "old"),
            (2, "old"),
            (2, "logged", "", "", 1),
            (3, "unseen", "", "", 2),
        ],
        "roster": [
            ("old", april.date()),
            ("old", None),
            ("logged", april.date()),
            (None, None),
        ],
        "punches": [
            ("old", may, 1, april),
            ("", april, 1, april),
            *[("new", april, 1, may)] * 2,
        ],
        "leave_periods": [(1,), (2,), (None,)],
        "clock_uploads": [
            (1, 1, may, log_text),
            (2, 1, april, "old\n"),
            (3, 1, may, None),
        ],
    }
    first_run_dir = str(tmp_path / "once")
    second_run_dir = str(tmp_path / "twice")

    counts = collect_tuples(
        jobs.purge_expired_records(
            spark, write_tables(tmp_path, rows), store=first_run_dir
        )
    )

    assert sorted(counts) == [
        ("clock_uploads", 3, 0, 2, 3),
        ("employees", 2, 2, 1, 0),
        ("leave_periods", 2, 1, 0, 0),
        ("punches", 2, 2, 0, 0),
        ("roster", 2, 2, 0, 0),
        ("roster_changes", 0, 0, 0, 0),
    ]
    uploads = pq.read_table(
        f"{first_run_dir}/clock_uploads.parquet", columns=["upload_id", "file_text"]
    )
    assert sorted(collect_tuples(uploads)) == [
        (1, "".join(retained_lines)),
        (2, ""),
        (3, None),
    ]
    rerun_df = jobs.purge_expired_records(spark, first_run_dir, store=second_run_dir)
    assert_same_rows(
        collect_tuples(rerun_df),
        [(table, num_retained, 0, 0, 0) for table, num_retained, *_ in counts],
    )


def test_roster_history_does_not_increase_monthly_shuffle_volume(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    may_shifts = [
        _make_shift(str(badge), "05-02 09:00", "05-02 17:00") for badge in range(20)
    ]
    # Two shifts dated in March have planned times in May. An upsert moves one back to March.
    misdated_shifts = [(badge, day("03-01"), *may_shifts[0][2:]) for badge in "12"]
    correction = (
        1,
        at("04-01 00:00"),
        "upsert",
        *_make_shift("2", "03-01 09:00", "03-01 17:00"),
    )
    start_times = [at("04-01 09:00") - timedelta(days) for days in range(40, 5 * 365)]
    historical_shifts = [
        ("1", start.date(), "DAY", start, start + timedelta(hours=8))
        for start in start_times
    ]

    def build_may_roster(history: list[tuple]):
        changes = [
            correction,
            *((n, at("04-01 00:00"), "upsert", *s) for n, s in enumerate(history, 2)),
        ]
        tables = make_tables(
            spark,
            roster=[*may_shifts, *misdated_shifts, *history],
            roster_changes=changes,
        )
        return get_roster_for_month(tables, day("05-01"))

    assert_same_rows(
        collect_tuples(build_may_roster(historical_shifts)),
        [*may_shifts, misdated_shifts[0]],
    )
    assert count_shuffled_rows(
        build_may_roster(historical_shifts), "employee_id"
    ) == count_shuffled_rows(build_may_roster([]), "employee_id")
