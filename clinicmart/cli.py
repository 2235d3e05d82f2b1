"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from clinicmart.functions.dates import Period
from clinicmart.jobs import JOBS, Job
from clinicmart.session import build_session
from clinicmart.sources.exports import CSV
from clinicmart.sources.store import PARQUET
from clinicmart.sources.warehouse import Overlay

_FORMATS = {"parquet": PARQUET, "csv": CSV}

_ARG_PARSERS: dict[object, Callable[[str], object]] = {
    date: date.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Period: Period.parse,
    Period | None: Period.parse,
    int: int,
    float: float,
    tuple[str, ...]: lambda text: tuple(text.split(",")),
    tuple[date, ...]: lambda text: tuple(
        map(date.fromisoformat, filter(None, text.split(",")))
    ),
}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands, options and help from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="clinicmart", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.add_argument(
            "source", help="folder with the Parquet tables, or catalog:DATABASE"
        )
        command.add_argument(
            "--overlay",
            metavar="FOLDER",
            help="prefer the tables that jobs published in this folder",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder instead of showing it",
        )
        command.add_argument(
            "--format",
            choices=_FORMATS,
            default="parquet",
            help="file format for --save",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "output":
        # Required because a temporary directory would lose the load and notification state on exit.
        command.add_argument(
            flag,
            required=True,
            metavar="FOLDER",
            help="where the job keeps what it writes",
        )
    elif parameter.annotation is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        converter = _ARG_PARSERS.get(parameter.annotation, str)
        command.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, source, overlay, save_path, file_format = map(
        options.pop, ("job", "source", "overlay", "save", "format")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clinicmart").setLevel(logging.INFO)

    spark = build_session(f"clinicmart {name}")
    result_df = jobs[name](
        spark, Overlay(source, overlay) if overlay else source, **options
    )
    if save_path:
        result_df.write.save(
            save_path, file_format, **_FORMATS[file_format].write_options
        )
    else:
        result_df.show(truncate=40)
