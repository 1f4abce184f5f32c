"""Command-line interface: ``python -m tillgate JOB --input DIR [--output DIR] [options]``.

Each job in ``tillgate.plans`` and ``tillgate.streaming`` is exposed as a subcommand, with its
optional parameters as command-line options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from tillgate import plans, streaming
from tillgate.errors import TillgateError
from tillgate.session import build_session
from tillgate.workspace import Workspace

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name from ``__all__`` in each ``plans`` and ``streaming`` module."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: getattr(m, name) for m in modules for name in getattr(m, "__all__", ())
    }


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    default = option.default
    if isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="*", default=default, help="default: %(default)s"
        )
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered`` (default: ``discover_jobs()``)."""
    parser = argparse.ArgumentParser(
        prog="tillgate", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--output", dest="output_dir", help="folder for all that is stored"
        )
        command.add_argument(
            "--save", action="store_true", help="store the result in the output"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit names it"
        )
        for option in _get_job_options(job):
            if option.name != "output_dir":
                _add_option(command, option)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run a job, print the first rows of its result, and return the exit code."""
    parser = build_parser(offered)
    args = parser.parse_args(argv)
    if args.save and not args.output_dir:
        parser.error("--save needs --output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = args.job
    spark = build_session(f"tillgate {job.__name__}", args.master)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    try:
        result_df = job(spark, args.input, **options)
    except TillgateError as error:
        print(error, *getattr(error, "__notes__", ()), sep="\n", file=sys.stderr)
        return 1
    if args.save:
        result_df = Workspace(spark, args.output_dir).store(
            "results", job.__name__, result_df
        )
    result_df.show()
    return 0
