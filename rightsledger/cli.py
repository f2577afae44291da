"""Command-line interface: ``python -m rightsledger <job> [locations] [options]``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType

from pyspark.sql import SparkSession

from rightsledger.catalog import jobs
from rightsledger.errors import LedgerError
from rightsledger.runtime import get_session, run_scope
from rightsledger.sources.folders import RawFileDataset


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    spark = get_session(options["master"])
    with run_scope(spark):
        return _run(spark, options)


def _run(spark: SparkSession, options: dict) -> int:
    run = options["run"]
    try:
        source = RawFileDataset(
            spark,
            **{name: options[name] for name in _get_job_parameters(RawFileDataset)},
        )
        result = run(
            spark, source, **{name: options[name] for name in _get_job_parameters(run)}
        )
    except (LedgerError, ValueError) as error:
        print(f"{options['job']} stopped: {error}", file=sys.stderr)
        return 1
    if options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show(options["show"], truncate=40)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rightsledger", description="Run a job or report of the rights review."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(jobs().items()):
        subparser = subparsers.add_parser(
            name,
            help=job.summary,
            description=inspect.getdoc(job.run),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=job.run)
        subparser.add_argument(
            "--master", help="Spark master URL, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
        locations = subparser.add_argument_group(
            "locations", inspect.getdoc(RawFileDataset)
        )
        for option, parameter in (
            _get_job_parameters(job.run) | _get_job_parameters(RawFileDataset)
        ).items():
            group = (
                locations
                if option in _get_job_parameters(RawFileDataset)
                else subparser
            )
            group.add_argument(
                f"--{option.replace('_', '-')}", **_get_argparse_kwargs(parameter)
            )
    return parser


def _get_job_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(function).parameters
    return {
        name: p for name, p in parameters.items() if name not in ("spark", "source")
    }


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    kwargs = {
        "default": default,
        "help": None if default is None else "default: %(default)s",
    }
    hint = parameter.annotation
    if isinstance(hint, UnionType):
        hint = next(
            member for member in typing.get_args(hint) if member is not NoneType
        )
    if hint is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(hint) is typing.Literal:
        return kwargs | {"choices": typing.get_args(hint)}
    if typing.get_origin(hint) is Sequence:
        kwargs["nargs"] = "+"
        hint = typing.get_args(hint)[0]
    return kwargs | {
        "type": {date: date.fromisoformat, int: int, str: str}.get(hint, json.loads)
    }
