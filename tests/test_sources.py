"""Tests for reading tables, dumps and terminal logs. All corrupt input is synthetic."""

from datetime import date, datetime
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from punchloom.sources import workspace
from punchloom.sources.dumps import profile_columns, read_dump, write_dump
from punchloom.sources.folders import Folder
from punchloom.sources.schemas import SCHEMAS, SchemaError, check_schema
from punchloom.sources.tables import Tables
from punchloom.sources.uploads import parse_uploads
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_table_df,
    make_local_df,
    collect_tuples,
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "007",
        "tab\t",
        '"',
        '""',
        'say "hi"',
        "a,b",
        "#note",
        "null",
    ),
    *(
        "\\",
        "ends\\",
        '\\"',
        "\\N",
        "two\nlines",
        "cr\rinside",
        "crlf\r\n",
        "\r",
        "Рело カカ 🙂",
    ),
    *("nul\x00", "\ufeffmark", "\u2028"),
]


@pytest.mark.parametrize(
    ("table", "rows"),
    [
        (
            "employees",
            [(2**62, text, text, text, None) for text in EDGE_CASE_TEXTS] + [(), ()],
        ),
        ("leave_types", [(None, text) for text in EDGE_CASE_TEXTS]),
        ("shift_policies", [(text, True, -5, None, False) for text in EDGE_CASE_TEXTS]),
        (
            "roster",
            [("1", date(1, 1, 1), "", at("03-09 02:30:00.000001"), datetime.max)],
        ),
        ("punches", []),
    ],
)
def test_dump_round_trip_preserves_values(spark, tmp_path, table, rows):
    original_df = make_table_df(spark, table, rows)
    write_dump(original_df, str(tmp_path / "dump"))
    loaded_df = read_dump(spark, str(tmp_path / "dump"), table)
    assert loaded_df.dtypes == original_df.dtypes
    assert_same_rows(collect_tuples(loaded_df), collect_tuples(original_df))


def _read_text_dump(spark, tmp_path, table, text):
    (tmp_path / "dump.csv").write_bytes(text.encode())
    return read_dump(spark, str(tmp_path / "dump.csv"), table)


def test_read_dump_allows_reordered_columns_and_missing_second_break_flag(
    spark, tmp_path
):
    text = "break_minutes,shift_code,note,deduct_break,ot_grace_minutes\r\n30,DAY,x,true,\r\n"
    policies_df = _read_text_dump(spark, tmp_path, "shift_policies", text)
    assert collect_tuples(policies_df) == [("DAY", True, 30, None, None)]


def test_read_dump_rejects_missing_required_column(spark, tmp_path):
    with pytest.raises(SchemaError, match="leave_name"):
        _read_text_dump(spark, tmp_path, "leave_types", "leave_type_id\n1\n")


@pytest.mark.parametrize(
    "line", ["x,2025-06-01,2025-06-02,1", "1,2025-02-30,,1", "1,,"]
)
def test_read_dump_fails_on_malformed_line(spark, tmp_path, line):
    text = f"person_id,leave_start,leave_end,leave_type_id\n{line}\n"
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        _read_text_dump(spark, tmp_path, "leave_periods", text).collect()


def test_profile_distinguishes_null_from_empty_string(spark):
    leave_types_df = make_table_df(
        spark, "leave_types", [(1, ""), (1, None), (None, "a"), (2, "A")]
    )
    assert collect_tuples(profile_columns({"leave_types": leave_types_df})) == [
        ("leave_types", "leave_type_id", 4, 1, 2),
        ("leave_types", "leave_name", 4, 1, 3),
    ]


def test_database_column_names_and_types_are_accepted(spark):
    roster_df = make_local_df(
        spark,
        [("7", at("06-01 00:00"), "DAY", at("06-01 09:00"), None)],
        "EMPID string, PDATE timestamp_ntz, SHIFT string, INPUNCH timestamp_ntz, OUTPUNCH string",
    )
    employees_df = make_local_df(
        spark, [(1, 7, "Ada")], "id int, employee_id int, name string"
    )
    tables = Tables.from_frames(roster=roster_df, employees=employees_df)
    assert collect_tuples(tables.roster) == [
        ("7", day("06-01"), "DAY", at("06-01 09:00"), None)
    ]
    assert collect_tuples(tables.employees) == [(1, "7", "Ada", None, None)]
    check_schema("employees", tables.employees.schema)
    with pytest.raises(SchemaError, match="punches"):
        tables["punches"]


def test_tables_load_from_catalog(spark):
    leave_types_df = make_local_df(spark, [(1, "Sick")], "id int, leave_name string")
    leave_types_df.createOrReplaceTempView("kinds_of_leave")
    catalog_names = {"leave_types": "kinds_of_leave", "roster": "kinds_of_leave"}
    tables = Tables.from_catalog(spark, catalog_names)
    assert collect_tuples(tables.leave_types) == [(1, "Sick")]
    with pytest.raises(SchemaError, match="employee_id is missing"):
        tables["roster"]


def test_open_together_loads_tables_concurrently_and_only_once():
    barrier = Barrier(2, timeout=10)
    opened_tables = []

    def open_table(table: str) -> str:
        barrier.wait()
        opened_tables.append(table)
        return table

    tables = Tables(open_table)
    tables.open_together("roster", "punches")
    assert (tables.roster, tables.punches) == ("roster", "punches")
    assert sorted(opened_tables) == ["punches", "roster"]
    with pytest.raises(SchemaError, match="roster"):
        Tables.from_frames().open_together("roster", "punches")


def test_schema_error_reports_column_and_expected_type():
    with pytest.raises(SchemaError, match="person_id is missing, not bigint"):
        check_schema("employees", SCHEMAS["roster"])


def test_parse_uploads_assigns_line_numbers_and_verdicts(spark):
    text = (
        " 07 \t2025-03-09 02:30:00\tface\r\n\r\njunk\n"
        "\t2025-06-01 08:00:00\n7\t2025-02-29 08:00:00"
    )
    uploads_df = make_table_df(
        spark, "clock_uploads", [(1, 5, at("06-01 12:00"), text), (2, 5, None, None)]
    )
    lines_df = parse_uploads(uploads_df).select(
        "line_no", "verdict", "employee_id", "punched_at"
    )
    assert collect_tuples(lines_df) == [
        (1, "ok", "07", at("03-09 02:30")),
        (3, "too_few_fields", None, None),
        (4, "no_badge", None, None),
        (5, "bad_time", None, None),
    ]


def _make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_checkpoint_dir():
    configured_session = _make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_checkpoint_path(configured_session, "stage").startswith(
        "hdfs:///shared/punchloom/stage-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(_make_fake_session("yarn", {}))
    assert workspace.get_checkpoint_dir(_make_fake_session("local[2]", {}))


def test_cleanup_removes_only_stages_created_inside_context(spark, tmp_path):
    def stage_exists(stage_df) -> bool:
        return Path(urlparse(stage_df.inputFiles()[0]).path).exists()

    outer_df = workspace.materialize(spark.range(3))
    with workspace.short_lived_stages():
        inner_df = workspace.materialize(outer_df)
        assert stage_exists(inner_df)
    assert stage_exists(outer_df) and not stage_exists(inner_df)
    Folder(spark, str(tmp_path)).remove_early()
    assert tmp_path.exists()
