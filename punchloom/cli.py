"""Command-line interface: ``python -m punchloom <job> --data <folder> [options]``."""

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from punchloom.catalog import Job, get_all_jobs
from punchloom.session import get_session
from punchloom.sources.formats import CSV, JSON_LINES, PARQUET

_FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV, JSON_LINES)}
_OPTION_PARSERS = {date: date.fromisoformat, int: int, str: str}


def limit(text: str) -> int | None:
    """Parse a row limit: an integer, or ``all`` for no limit."""
    return None if text == "all" else int(text)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for option in _get_job_options(job):
        flag = "--" + option.name.replace("_", "-")
        option_type, *_ = typing.get_args(option.annotation) or (option.annotation,)
        default = date.today() if option.name == "as_of" else option.default
        if option_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif option.name == "limit":
            parser.add_argument(
                flag, type=limit, default=default, help="rows or all [%(default)s]"
            )
        else:
            parser.add_argument(
                flag,
                type=_OPTION_PARSERS[option_type],
                default=default,
                help="[%(default)s]",
            )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="punchloom", description="Run a job over Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        help_text = job.__doc__.replace("%", "%%")
        subparser = subparsers.add_parser(name, help=help_text, description=job.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet files"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; else it is previewed"
        )
        subparser.add_argument("--format", choices=_FORMATS, default=PARQUET.name)
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job from ``jobs``, which defaults to the time and attendance jobs."""
    args = build_parser(jobs).parse_args(argv)
    job = (jobs or get_all_jobs())[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result = job(get_session(), args.data, **options)
    if args.output is None:
        result.show(truncate=40)
    else:
        file_format = _FORMATS[args.format]
        result.write.save(args.output, file_format.name, **file_format.write_options)
