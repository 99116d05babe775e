"""Command-line interface that exposes each job as a subcommand and its keyword arguments as options."""

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from axlework import jobs
from axlework.errors import DataError, MissingPathError
from axlework.execution import scratch_scope
from axlework.session import build_session
from axlework.sources import filesystem
from axlework.sources.files import read_raw
from axlework.sources.output import job_output
from axlework.sources.tables import SCHEMAS

PREVIEW_ROWS = 20


def _table_and_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of: {', '.join(SCHEMAS)}"
        )
    return table, path


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "source", "output")
    ]


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    if "source" in inspect.signature(job).parameters:
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--tables",
            metavar="FOLDER",
            help="folder that holds the tables as NAME.parquet",
        )
        source_group.add_argument(
            "--input",
            metavar="TABLE=PATH",
            type=_table_and_path,
            action="append",
            help="raw files of one table",
        )
    subparser.add_argument(
        "--output", metavar="FOLDER", help="where to write; without it, nothing is kept"
    )
    subparser.add_argument("--master", help="Spark master URL")
    for param in _get_job_parameters(job):
        flag = f"--{param.name.replace('_', '-')}"
        value_type, *_ = typing.get_args(param.annotation) or [param.annotation]
        if value_type is bool:
            subparser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=param.default
            )
        else:
            subparser.add_argument(
                flag,
                type=value_type,
                default=param.default,
                required=param.default is param.empty,
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="axlework", description="Spark jobs for vehicle data."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it has no ``output`` parameter, ``--output`` saves its result as table ``result``."""
    job = args.job
    job_params = inspect.signature(job).parameters
    kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    if "source" in job_params:
        if args.tables:
            filesystem.require_path(spark, args.tables, "Input folder")
        kwargs["source"] = args.tables or {
            name: read_raw(spark, name, path) for name, path in args.input
        }
    if "output" in job_params:
        return job(spark, output=args.output, **kwargs)
    if args.output is None:
        return job(spark, **kwargs)
    with job_output(spark, args.output) as writer:
        return writer.table("result", job(spark, **kwargs))


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        args.job.__name__, args.master
    )
    try:
        with scratch_scope(spark):
            run(spark, args).show(PREVIEW_ROWS)
    except (DataError, MissingPathError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
