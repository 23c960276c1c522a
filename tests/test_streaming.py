"""Tests that live tables produce correct results despite out-of-order data and mid-batch crashes."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from punchloom.sources import stored
from punchloom.sources.stored import StoredTable
from punchloom.sources.tables import Tables
from punchloom.streaming.activity import PresenceBoard, PunchSessions, TerminalTraffic
from punchloom.streaming.edits import BackdatedEdits, LiveRoster
from punchloom.streaming.feeds import read_feed, replay
from punchloom.streaming.landing import CleanPunches
from punchloom.streaming.live import LiveTable
from punchloom.streaming.shifts import LiveAlerts, LiveShiftFacts, MonthToDate
from tests.odd_rows import generate_edge_case_rows
from tests.support import (
    make_arrow_table,
    assert_matches_definition,
    at,
    inject_commit_failure,
    day,
    make_table_df,
    make_tables,
    collect_tuples,
)
from tests.worked_example import TODAY

ROWS = generate_edge_case_rows(seed=1)

# Maps the name of each reference definition to a factory for its live table.
LIVE_TABLES = {
    "stream_punch_ingest": lambda *args, tables: CleanPunches(*args),
    "stream_shift_facts": lambda *args, tables: LiveShiftFacts(*args, tables),
    "stream_attendance_alerts": lambda *args, tables: LiveAlerts(*args, tables, TODAY),
    "stream_month_to_date": lambda *args, tables: MonthToDate(*args, tables, TODAY),
    "stream_presence_board": lambda *args, tables: PresenceBoard(*args),
    "stream_terminal_traffic": lambda *args, tables: TerminalTraffic(*args),
    "stream_punch_sessions": lambda *args, tables: PunchSessions(*args),
    "stream_roster_changes": lambda *args, tables: LiveRoster(*args, tables.roster),
    "stream_backdated_edits": lambda *args, tables: BackdatedEdits(*args),
}
FEEDS = {
    "stream_roster_changes": ["roster_changes"],
    "stream_backdated_edits": ["roster_changes", "punches"],
}


@pytest.mark.together
@pytest.mark.parametrize("name", LIVE_TABLES)
def test_recovers_from_crash_with_out_of_order_input(
    spark, tmp_path_factory, odd_dir, name
):
    tmp_path = tmp_path_factory.mktemp(name)
    feed_dirs = {table: str(tmp_path / table) for table in FEEDS.get(name, ["punches"])}

    def write_feed_files(half: int) -> None:
        for table, feed_dir in feed_dirs.items():
            shuffled_rows = random.Random(4).sample(ROWS[table], len(ROWS[table]))
            Path(feed_dir).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, shuffled_rows[half::2]),
                f"{feed_dir}/{half}.parquet",
            )

    def run_stream(crash: bool = False):
        tables = Tables.from_parquet(spark, odd_dir)
        live = LIVE_TABLES[name](spark, str(tmp_path / "store"), tables=tables)
        if crash:
            # The first table commits the batch, then the job fails before the batch is marked done.
            attributes = vars(
                live.roster if isinstance(live, LiveRoster) else live
            ).values()
            stored_tables = [
                attr for attr in attributes if isinstance(attr, StoredTable)
            ]
            inject_commit_failure(stored_tables, number=1, takes_effect=True)
        live.catch_up(read_feed(spark, feed_dirs))
        return live.read().drop("punch_date")

    write_feed_files(half=0)
    run_stream()
    write_feed_files(half=1)
    with pytest.raises(StreamingQueryException, match="made up"):
        run_stream(crash=True)
    assert_matches_definition(run_stream(), name, odd_dir)


def test_alert_is_updated_then_cleared_as_punches_arrive(spark, tmp_path, example):
    single_shift_df = example.roster.filter(
        "employee_id = '10' AND shift_date = '2025-06-02'"
    )
    alerts = LiveAlerts(
        spark, str(tmp_path), example.replace(roster=single_shift_df), TODAY
    )
    alerts.prepare()
    alert_history = [collect_tuples(alerts.read().select("alert"))]
    for batch_id, punch_time in enumerate(["18:00", "09:00", "12:00"]):
        alerts.update(
            make_table_df(spark, "punches", [("10", at(f"06-02 {punch_time}"))]),
            batch_id,
        )
        alert_history.append(collect_tuples(alerts.read().select("alert")))
    assert alert_history == [[("no_show",)], [("missing_in",)], [], []]


@pytest.mark.together
@pytest.mark.parametrize("live_table", [LiveAlerts, MonthToDate])
def test_reopened_store_rolls_over_to_next_month(spark, tmp_path_factory, live_table):
    dates = ("06-24", "06-26", "06-30", "07-01", "07-02")
    shifts = [("7", day(d), "EARLY", at(f"{d} 00:00"), at(f"{d} 08:00")) for d in dates]
    tables = make_tables(spark, roster=shifts, employees=[(1, "7", "Ada")])
    store_dir = str(tmp_path_factory.mktemp("store"))
    # The punch-in for July's first shift arrives while the as-of date is still in June.
    batches = {
        "06-25": ["06-24 00:00", "06-24 08:00", "06-30 23:50"],
        "07-03": ["07-01 08:00"],
    }
    for batch_id, (as_of, times) in enumerate(batches.items()):
        live = live_table(spark, store_dir, tables, day(as_of))
        live.prepare()
        live.update(
            make_table_df(spark, "punches", [("7", at(time)) for time in times]),
            batch_id,
        )
    no_shows = [(*shifts[n], "no_show", None) for n in (1, 2, 4)]
    expected = no_shows if live_table is LiveAlerts else [("7", "Ada", "8:10", 1, 0)]
    assert sorted(collect_tuples(live.read())) == expected


@pytest.mark.together
@pytest.mark.parametrize(
    ("name", "rows", "differences"),
    [
        ("stream_shift_facts", 1, 2),
        ("stream_month_to_date", 2, 2),
        ("stream_attendance_alerts", 1, 1),
        ("stream_presence_board", 2, 2),
        ("stream_punch_sessions", 1, 2),
    ],
)
def test_late_punch_writes_affected_rows_without_rewriting_week(
    spark, tmp_path_factory, name, rows, differences
):
    def make_punches_df(time: str, *badges: str) -> DataFrame:
        return make_table_df(
            spark, "punches", [(badge, at(time), 1, at(time)) for badge in badges]
        )

    badges = list(map(str, range(300)))
    store_dir = tmp_path_factory.mktemp("store")
    shift = day("06-02"), "DAY", at("06-02 09:00"), at("06-02 17:00")
    roster = [(badge, *shift) for badge in badges]
    tables = make_tables(spark, roster=roster, employees=list(enumerate(badges)))
    live = LIVE_TABLES[name](spark, str(store_dir), tables=tables)
    live.prepare()
    live.update(make_punches_df("06-02 09:00", *badges), 0)
    rows_before = set(collect_tuples(live.read()))
    late_punch_df = make_punches_df("06-02 17:00", "7")

    assert count_rows_written(store_dir, live, late_punch_df, 1) == rows
    assert [row[0] for row in rows_before ^ set(collect_tuples(live.read()))] == [
        "7"
    ] * differences


@pytest.fixture
def early_folding(monkeypatch) -> None:
    monkeypatch.setattr(stored, "FOLD_FOLDERS", 3)


@pytest.mark.together
@pytest.mark.parametrize("name", LIVE_TABLES)
def test_compaction_preserves_results(
    spark, early_folding, tmp_path_factory, odd_dir, name
):
    store_dir = str(tmp_path_factory.mktemp(f"folded_{name}"))
    live = LIVE_TABLES[name](
        spark, store_dir, tables=Tables.from_parquet(spark, odd_dir)
    )
    live.prepare()
    for batch_id in range(4):
        punches, changes = (
            ROWS[table][batch_id::4] for table in ("punches", "roster_changes")
        )
        if isinstance(live, LiveRoster):
            live.update(make_table_df(spark, "roster_changes", changes), batch_id)
        elif name in FEEDS:
            live.update(union_feeds(spark, punches, changes), batch_id)
        else:
            live.update(make_table_df(spark, "punches", punches), batch_id)
    stored_tables = [
        attr for attr in vars(live).values() if isinstance(attr, StoredTable)
    ]
    assert all(
        stored_table.version() > 4
        for stored_table in stored_tables
        if stored_table.partition_by
    )
    assert_matches_definition(live.read().drop("punch_date"), name, odd_dir)


def count_rows_written(
    store_dir: Path, live: LiveTable, batch_df: DataFrame, batch_id: int
) -> int:
    existing_files = set(store_dir.rglob("*.parquet"))
    live.update(batch_df, batch_id)
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(store_dir.rglob("*.parquet")) - existing_files
    )


def union_feeds(spark, punches: list[tuple], changes: list[tuple]) -> DataFrame:
    changes_df = make_table_df(spark, "roster_changes", changes)
    return changes_df.unionByName(
        make_table_df(spark, "punches", punches), allowMissingColumns=True
    )


def test_ingest_appends_new_punches_and_rewrites_only_for_earlier_received_at(
    spark, tmp_path
):
    def ingest_and_count_writes(batch_id: int, *punches: tuple) -> int:
        return count_rows_written(
            tmp_path, clean_punches, make_table_df(spark, "punches", punches), batch_id
        )

    clean_punches = CleanPunches(spark, str(tmp_path))
    late_received_at = at("06-09 09:00")
    monday = at("06-02 09:00")
    tuesday = at("06-03 09:00")
    assert (
        ingest_and_count_writes(
            0, *((str(n), monday, None, late_received_at) for n in range(300))
        )
        == 300
    )
    assert (
        ingest_and_count_writes(
            1, ("7", monday, None, late_received_at), ("7", monday, 1, late_received_at)
        )
        == 1
    )
    assert (
        ingest_and_count_writes(
            2, ("7", monday, None, monday), ("7", tuesday, None, tuesday)
        )
        == 302
    )
    assert clean_punches.read().count() == 302
    on_time_df = (
        clean_punches.read()
        .filter("NOT late")
        .select("punched_at", "terminal_id", "received_at")
    )
    assert sorted(collect_tuples(on_time_df)) == [
        (monday, None, monday),
        (tuesday, None, tuesday),
    ]


def test_traffic_counts_distinct_badges_and_writes_incrementally(spark, tmp_path):
    def ingest_and_count_writes(batch_id: int, *badges: str | None) -> int:
        batch_df = make_table_df(
            spark, "punches", [(badge, punch_time, 1, punch_time) for badge in badges]
        )
        return count_rows_written(tmp_path, traffic, batch_df, batch_id)

    traffic = TerminalTraffic(spark, str(tmp_path))
    punch_time = at("06-02 09:00")
    assert ingest_and_count_writes(0, *map(str, range(300))) == 301
    assert ingest_and_count_writes(1, "7", None) == 1
    assert ingest_and_count_writes(2, "new") == 2
    assert collect_tuples(traffic.read()) == [(1, punch_time, 303, 301, 0)]


def test_late_punch_reevaluates_only_edits_for_same_employee_day(spark, tmp_path):
    edits = BackdatedEdits(spark, str(tmp_path))
    badges = list(map(str, range(300)))
    changes = [
        (int(badge), at("06-02 12:00"), "delete", badge, day("06-02"))
        for badge in badges
    ]
    edits.update(
        union_feeds(spark, [(badge, at("06-02 09:00")) for badge in badges], changes), 0
    )
    late_punch_df = union_feeds(spark, [("7", at("06-02 08:00"))], [])
    assert count_rows_written(tmp_path, edits, late_punch_df, 1) == 2
    actual_counts = Counter(
        collect_tuples(edits.read().select("earlier_punches", "first_punch"))
    )
    assert actual_counts == {(1, at("06-02 09:00")): 299, (2, at("06-02 08:00")): 1}


def test_late_punch_merges_sessions_without_rewriting_other_weeks(spark, tmp_path):
    sessions = PunchSessions(spark, str(tmp_path))
    times = ["03-05 09:00", "06-01 13:00", "06-02 11:00"]
    sessions.update(
        make_table_df(spark, "punches", [("7", at(time)) for time in times]), 0
    )
    march_folder = min(sessions.sessions.folders())
    sessions.update(make_table_df(spark, "punches", [("7", at("06-02 00:00"))]), 1)
    assert sorted(collect_tuples(sessions.read())) == [
        ("7", at("03-05 09:00"), at("03-05 09:00"), 1),
        ("7", at("06-01 13:00"), at("06-02 11:00"), 3),
    ]
    assert march_folder in sessions.sessions.folders()


def test_invalid_punches_are_quarantined_once_with_reason(spark, tmp_path):
    now = at("06-02 08:00")
    invalid_rows = [
        ("", now, 1, now),
        ("7", None, 1, now),
        ("7", at("06-03 08:00"), 1, now),
    ]
    clean_punches = CleanPunches(spark, str(tmp_path))
    for _ in range(2):
        clean_punches.update(
            make_table_df(spark, "punches", [*invalid_rows, ("7", now, 1, now)]),
            batch_id=0,
        )
    reasons = sorted(collect_tuples(clean_punches.quarantine.read().select("reason")))
    assert reasons == [("future_time",), ("no_badge",), ("no_time",)]
    assert clean_punches.punches.partitions() == {day("06-02")}


def test_replay_rejects_store_with_existing_checkpoint(spark, tmp_path, example):
    (tmp_path / "checkpoint").mkdir()
    with pytest.raises(FileExistsError):
        replay(
            CleanPunches(spark, str(tmp_path)), {"punches": example.punches}, batches=2
        )
