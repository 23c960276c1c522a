import json
from datetime import date
from pathlib import Path

import pytest

from punchloom.catalog import JOB_MODULES, get_all_jobs, get_group_jobs
from punchloom.cli import build_parser, main


def test_every_job_has_docstring_and_unique_subcommand():
    parser = build_parser()
    for name, job in get_all_jobs().items():
        assert job.__doc__ and parser.parse_args([name, "--data", "tables"]).job == name
    assert len(get_all_jobs()) == sum(
        len(get_group_jobs(group)) for group in JOB_MODULES
    )


def test_job_docs_are_up_to_date():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name, job in get_all_jobs().items():
        assert f"| `{name}` | {job.__doc__} |" in job_docs


def test_as_of_defaults_to_current_date():
    assert (
        build_parser().parse_args(["monthly_grid", "--data", "tables"]).as_of
        == date.today()
    )


def test_limit_defaults_to_page_size_and_accepts_all():
    command = ["attendance_calendar", "--data", "tables"]
    assert build_parser().parse_args(command).limit == 50
    assert build_parser().parse_args([*command, "--limit", "all"]).limit is None


def test_passes_options_to_job_and_does_not_overwrite_output(
    spark, tmp_path, example_dir
):
    command = "daily_report --as-of 2025-06-25 --employee-id 2 --keep-unpunched-days --limit 1"
    io_args = [
        "--data",
        example_dir,
        "--output",
        str(tmp_path / "card"),
        "--format",
        "json",
    ]
    main([*command.split(), *io_args])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["load_roster", *io_args])
    (row,) = [
        json.loads(file.read_text()) for file in (tmp_path / "card").glob("*.json")
    ]
    assert (row["status"], row["total_records"]) == ("Leave - Annual", 6)
