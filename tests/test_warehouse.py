"""Tests that warehouse writes are idempotent and leave unrelated partitions unchanged."""

import json

import pytest

from punchloom import Tables, attendance_calendar, attendance_days
from punchloom.audits.jobs import validate_sources
from punchloom.sources.stored import StoredTable
from punchloom.warehouse import jobs
from punchloom.warehouse.days import StoredDays
from punchloom.warehouse.publishing import (
    CalendarExport,
    GridArchive,
    PublishedDailyReport,
)
from punchloom.warehouse.punches import StoredPunches, UploadedLines
from punchloom.warehouse.roster import StoredRoster
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_table_df,
    collect_tuples,
    write_tables,
)
from tests.worked_example import TODAY


def _make_edit(
    change_id: int, changed_at: str, kind: str | None, shift: str | None = None
) -> tuple:
    return change_id, at(changed_at), kind, "7", day("06-02"), shift


def test_roster_edits_apply_in_event_time_order(spark, tmp_path):
    unaffected_rows = [
        ("7", day("05-01"), "DAY", None, None),
        (None, None, "DAY", None, None),
    ]
    stored_roster = StoredRoster(spark, str(tmp_path))
    stored_roster.start_from(
        make_table_df(
            spark, "roster", [*unaffected_rows, *[("7", day("06-02"), "DAY")] * 2]
        )
    )
    initial_folders = set(stored_roster.table.folders())
    expected_unaffected = [(*row, None) for row in unaffected_rows]

    def apply_edits(*edits: tuple) -> list[tuple]:
        stored_roster.apply(
            make_table_df(
                spark,
                "roster_changes",
                [*edits, _make_edit(9, "06-09 00:00", "rename")],
            )
        )
        return collect_tuples(stored_roster.read())

    assert_same_rows(
        apply_edits(_make_edit(1, "06-01 12:00", "delete")), expected_unaffected
    )
    version = stored_roster.table.version()
    assert_same_rows(
        apply_edits(_make_edit(2, "06-01 11:00", "upsert", "OLDER")),
        expected_unaffected,
    )
    assert stored_roster.table.version() == version
    reinserted_row = ("7", day("06-02"), "TIED", None, None, 3)
    assert_same_rows(
        apply_edits(*[_make_edit(3, "06-01 12:00", "upsert", "TIED")] * 2),
        [*expected_unaffected, reinserted_row],
    )

    assert initial_folders < set(stored_roster.table.folders())
    assert stored_roster.table.read_parts().filter("revision > 1").count() == 2
    assert collect_tuples(
        stored_roster.quarantine.read().select("change_id", "reason")
    ) == [(9, "unknown_kind")]


def test_punch_recovery_is_idempotent(spark, tmp_path):
    existing_punch = ("7", at("06-02 08:00"), None, at("06-02 08:01"))
    log = "7\t2025-06-02 08:00:00\n7\t2025-06-02 17:00:00\n7\t2025-06-02 17:00:00"
    uploads = [(1, None, at("06-04 00:00"), log), (2, None, at("06-03 00:00"), log)]
    stored_punches = StoredPunches(spark, str(tmp_path))
    stored_punches.start_from(
        make_table_df(spark, "punches", [existing_punch, existing_punch])
    )
    for _ in range(2):
        stored_punches.recover(make_table_df(spark, "clock_uploads", uploads))
    recovered_punch = ("7", at("06-02 17:00"), None, at("06-03 00:00"), True)
    actual_rows = collect_tuples(stored_punches.read().drop("punch_date"))
    assert_same_rows(
        actual_rows,
        [(*existing_punch, False), (*existing_punch, False), recovered_punch],
    )
    assert stored_punches.table.version() == 2


def test_malformed_log_lines_are_quarantined_with_raw_text(spark, tmp_path):
    lines = UploadedLines(spark, str(tmp_path))
    # The truncated line is synthetic test data.
    log = "7\t2025-06-02 08:00:00\n7\t2025-06-0"
    lines.load(make_table_df(spark, "clock_uploads", [(1, 5, at("06-03 00:00"), log)]))
    assert lines.punches.partitions() == {day("06-02")}
    rejected_df = lines.quarantine.read().select("line", "verdict")
    assert collect_tuples(rejected_df) == [("7\t2025-06-0", "bad_time")]


def test_refresh_applies_late_punches_to_stored_days(spark, tmp_path, example):
    late_filter = "hour(punched_at) IN (6, 19)"
    stored_days = StoredDays(spark, str(tmp_path))
    stored_days.close(
        example.replace(punches=example.punches.filter(f"NOT {late_filter}")), TODAY
    )
    corrections_df = stored_days.refresh(example, example.punches.filter(late_filter))
    assert sorted(collect_tuples(corrections_df)) == [
        ("10", day("06-01"), "worked", "worked", 185, 560, 0, 45),
        ("10", day("06-07"), "missing_punch", "worked", 0, 475, 0, 15),
        ("10", day("06-08"), "rest", "rest", 0, 0, 0, 0),
    ]
    assert_same_rows(
        collect_tuples(stored_days.read()),
        collect_tuples(attendance_days(example, TODAY)),
    )
    assert stored_days.refresh(example, example.punches.filter(late_filter)).isEmpty()
    assert stored_days.table.version() == 2


def test_later_run_closes_new_month_and_includes_all_late_punches(spark, tmp_path):
    shifts = [
        ("7", day(d), "DAY", at(f"{d} 09:00"), at(f"{d} 17:00"))
        for d in ("04-30", "05-30")
    ]
    arrival_times = {
        "04-30 09:00": "04-30 09:00",
        "04-30 17:00": "05-28 00:00",
        "05-30 09:00": "05-30 09:00",
        "05-30 16:00": "06-02 00:00",
    }
    store_dir = str(tmp_path / "store")
    for as_of in (day("05-25"), day("06-25")):
        punches = [
            ("7", at(punched_at), 1, at(received_at))
            for punched_at, received_at in arrival_times.items()
        ]
        rows = {"punches": [punch for punch in punches if punch[3].date() <= as_of]}
        (folder := tmp_path / str(as_of)).mkdir()
        data_dir = write_tables(
            folder, rows | {"roster": shifts, "employees": [(1, "7")]}
        )
        corrections_df = jobs.refresh_late_punches(
            spark, data_dir, as_of, store_dir, verify=False
        )
    assert sorted(collect_tuples(corrections_df)) == [
        ("7", day("04-30"), "missing_punch", "worked", 0, 480, 0, 0),
        ("7", day("05-30"), "missing_punch", "worked", 0, 420, 0, 0),
    ]
    recomputed_df = attendance_days(Tables.from_parquet(spark, data_dir), day("06-01"))
    assert_same_rows(
        collect_tuples(StoredDays(spark, store_dir).read()),
        collect_tuples(recomputed_df),
    )


def test_parquet_reader_sees_no_duplicates_after_replace_month(
    spark, tmp_path, example
):
    report = PublishedDailyReport(spark, str(tmp_path))
    report.publish(example, TODAY)
    filtered_tables = example.replace(
        roster=example.roster.filter("employee_id = '10'")
    )
    report.replace_month(filtered_tables, day("06-15"), TODAY)
    monthly_counts_df = (
        spark.read.parquet(str(tmp_path / "daily_report"))
        .groupBy("month_start")
        .count()
    )
    assert dict(collect_tuples(monthly_counts_df)) == {
        day("06-01"): 23,
        day("07-01"): 1,
    }


def test_backfill_skips_complete_months_and_rewrites_partial_month(
    spark, tmp_path, example
):
    archive = GridArchive(spark, str(tmp_path))
    assert len(archive.backfill(example, day("05-01"), day("07-01"), stop_after=2)) == 2
    # Simulate a partial write for July. May has no rows but still counts as complete.
    july_dir = tmp_path / "grids" / "month_start=2025-07-01"
    july_dir.mkdir()
    (july_dir / "part-0.csv").write_text("employee_id,na")
    assert archive.backfill(example, day("05-01"), day("07-01")) == [day("07-01")]
    assert sorted(collect_tuples(archive.summary())) == [
        (day("06-01"), "10", "Ada Stone", 23, "109:38", 2, 3),
        (day("06-01"), "2", "Ben Okoro", 4, "8:00", 0, 3),
        (day("07-01"), "2", "Ben Okoro", 1, "0:00", 1, 0),
    ]
    (file,) = july_dir.glob("*.csv")
    assert file.read_text().startswith("employee_id,name,01,02,")


def test_calendar_export_overwrites_previous_export_with_nested_json(
    spark, tmp_path, example
):
    export = CalendarExport(spark, str(tmp_path))
    export.export(attendance_calendar(example, day("06-01"), day("06-30"), limit=None))
    export.export(attendance_calendar(example, day("07-01"), day("07-31"), limit=None))
    with pytest.raises(Exception, match="made up"):
        export.export(
            spark.sql("SELECT string(raise_error('failure made up for the test'))")
        )
    (line,) = [
        line for file in tmp_path.glob("calendar/**/*.json") for line in file.open()
    ]
    assert json.loads(line)["daily_attendance"] == {"2025-07-04": "A"}
    assert collect_tuples(export.read_days()) == [("2", "Ben Okoro", day("07-04"), "A")]


def test_validation_quarantines_each_invalid_row(spark, tmp_path, example_dir):
    summary_df = validate_sources(spark, example_dir, str(tmp_path))
    assert summary_df.count() == 13
    quarantine_df = StoredTable(spark, str(tmp_path)).read()
    row_by_rule = {
        rule: json.loads(row) for _, rule, row in collect_tuples(quarantine_df)
    }
    assert row_by_rule.keys() == {
        "unknown_badge",
        "bad_plan",
        "no_policy",
        "unknown_type",
    }
    assert row_by_rule["unknown_badge"]["employee_id"] == "99"
    assert row_by_rule["bad_plan"]["expected_in"] is None
