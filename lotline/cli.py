"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lotline.errors import CheckFailed
from lotline.jobs import JOBS
from lotline.session import start_session
from lotline.streaming.inbox import await_end

# Exit codes. Unhandled exceptions exit with Python's default of 1 and are the only failures worth retrying as is.
EXIT_BAD_REQUEST = 2
EXIT_CHECK_FAILED = 3

MAX_DISPLAY_ROWS = 50


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="lotline", description="Supply-chain KPIs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.set_defaults(job=job)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add required job parameters as positional arguments and the rest as options.

    Non-string values are parsed as JSON.
    """
    type_hints = typing.get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        converter = (
            str if type_hints[parameter.name] in (str, str | None) else json.loads
        )
        if parameter.default is inspect.Parameter.empty:
            subparser.add_argument(parameter.name, type=converter)
        else:
            help_text = (
                None
                if parameter.default is None
                else f"default: {json.dumps(parameter.default)}"
            )
            option = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                option, type=converter, default=parameter.default, help=help_text
            )
    if type_hints["return"] is DataFrame:
        subparser.add_argument(
            "--save",
            metavar="NEW_DIR",
            help="write the whole result as Parquet; do not show it",
        )
        subparser.add_argument(
            "--order-by",
            nargs="+",
            metavar="COLUMN",
            help="sort the result by these columns",
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0, ``EXIT_CHECK_FAILED`` or ``EXIT_BAD_REQUEST``."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    spark_conf = dict(arguments.pop("conf"))
    save_dir = arguments.pop("save", None)
    order_by = arguments.pop("order_by", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lotline").setLevel(logging.INFO)
    spark = start_session(f"lotline {job.__name__}", spark_conf)
    try:
        result = job(spark, **arguments)
        if isinstance(result, DataFrame):
            _save_or_show(result.orderBy(*order_by) if order_by else result, save_dir)
        else:
            await_end(result)
    except (CheckFailed, ValueError, AnalysisException) as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return EXIT_CHECK_FAILED if isinstance(error, CheckFailed) else EXIT_BAD_REQUEST
    return 0


def _save_or_show(result: DataFrame, save_dir: str | None) -> None:
    if save_dir:
        result.write.parquet(save_dir)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
