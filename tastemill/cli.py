"""Command-line interface for running jobs. A job's keyword-only parameters become its CLI options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import UnionType
from typing import get_args, get_origin

from tastemill.catalog import all_jobs
from tastemill.runtime import build_session
from tastemill.sources.outputs import replace_table
from tastemill.sources.schemas import SchemaError

# Commands that run several jobs on the same data.
JOB_GROUPS = {"baselines": ("bias_baseline", "popularity_baseline")}

# Help text for common options. Job-specific options are documented in the job's docstring.
OPTION_HELP = {
    "rank": "numbers per vector",
    "reg": "regularisation strength",
    "k": "length of a list",
    "fraction": "share of the training rows to sample",
    "output": "folder to write to and resume from",
    "user": "column of the user ids",
    "item": "column of the item ids",
    "rating": "column of the ratings",
    "model_dir": "folder of saved models whose current one replaces the model delivered with the data",
    "files_per_batch": "most files to take in one batch",
    "every": "keep running, with a batch at this interval, such as '5 minutes'",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the recommendation commands."""
    run(build_parser(), argv)


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    """Run the selected command, printing each job's summary and the first rows of its result."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tastemill").setLevel(logging.INFO)
    spark = build_session(f"tastemill {args.command}")
    for job in args.jobs:
        try:
            result_df = job(
                spark,
                args.data_dir,
                **{name: getattr(args, name) for name in _get_job_options(job)},
            )
        except SchemaError as error:
            raise SystemExit(f"Refused {error}") from error
        if args.save:
            result_df = replace_table(result_df, args.save, job.__name__)
        print(_summary_of(job))
        result_df.show(args.show, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and per job group."""
    catalog = all_jobs()
    job_names_by_command = JOB_GROUPS | {name: (name,) for name in catalog}
    commands = {
        command: [catalog[name] for name in names]
        for command, names in job_names_by_command.items()
    }
    return build_command_parser(
        commands, "tastemill", "Recommendations from play counts on Spark."
    )


def build_command_parser(
    commands: dict[str, list[Callable]], program: str, description: str
) -> argparse.ArgumentParser:
    """Build a parser from a mapping of subcommand names to the jobs they run."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, jobs in commands.items():
        subparser = subparsers.add_parser(
            name,
            help=" ".join(map(_summary_of, jobs)),
            description=" ".join(map(inspect.getdoc, jobs)),
        )
        subparser.set_defaults(jobs=jobs)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="also store the whole result as Parquet in FOLDER/JOB",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        for parameter in {
            key: value for job in jobs for key, value in _get_job_options(job).items()
        }.values():
            _add_option(subparser, parameter)
    return parser


def _summary_of(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_job_options(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter. Unions use their first type; sequences accept multiple values.

    ``output`` is always required, since the job's results would otherwise be lost among the checkpoint files.
    """
    is_required = parameter.default is parameter.empty or parameter.name == "output"
    option_type = parameter.annotation
    if isinstance(option_type, UnionType):
        option_type = get_args(option_type)[0]
    is_sequence = get_origin(option_type) is not None
    default_help = (
        "" if is_required or parameter.default is None else " (default: %(default)s)"
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=get_args(option_type)[0] if is_sequence else option_type,
        nargs="+" if is_sequence else None,
        required=is_required,
        default=parameter.default,
        help=OPTION_HELP.get(parameter.name, "") + default_help,
    )
