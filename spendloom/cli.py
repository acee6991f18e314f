"""Command-line interface: one subcommand per job, with options generated from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendloom.jobs import JOBS
from spendloom.session import build_session
from spendloom.sources.readers import get_source_locations
from spendloom.sources.sinks import export
from spendloom.sources.tables import Table, publish

_CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_COMMON_PARAMETERS = ("spark", "sources", "target")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spendloom", description="Procurement analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for subject, jobs in JOBS.items():
        for job in jobs:
            description = inspect.getdoc(job)
            summary = f"[{subject}] {description.splitlines()[0]}".replace("%", "%%")
            _add_options(
                subparsers.add_parser(
                    job.__name__, help=summary, description=description
                ),
                job,
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job, write its result to the requested destinations, and return it."""
    parameters = inspect.signature(args.job).parameters
    options = vars(args)
    if "sources" in parameters:
        folder_sources = get_source_locations(args.folder) if args.folder else {}
        options = {**options, "sources": folder_sources | dict(args.source)}
    result = args.job(
        spark, **{name: value for name, value in options.items() if name in parameters}
    )
    if args.target and "target" not in parameters:
        result = publish(result, args.target, args.job.__name__)
    if args.view:
        Table(spark, args.target).expose(args.view)
    if args.export:
        export(result, args.export, args.replace_export)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.view and not args.target:
        parser.error("--view needs a --target")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spendloom").setLevel(logging.INFO)
    with build_session(f"spendloom {args.job.__name__}", dict(args.conf)) as spark:
        result = run(spark, args)
        if args.show:
            result.show(args.show, truncate=40)


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    repeatable = {"type": _assignment, "action": "append", "default": []}
    parser.set_defaults(job=job)
    if "sources" in parameters:
        parser.add_argument(
            "--sources",
            dest="folder",
            help="folder that holds NAME.parquet for each source",
        )
        parser.add_argument(
            "--source",
            metavar="NAME=ADDRESS",
            help="read one source from elsewhere",
            **repeatable,
        )
    parser.add_argument(
        "--target", metavar="LOCATION", help="where the job keeps its table or tables"
    )
    parser.add_argument(
        "--view",
        metavar="DB.NAME",
        help="point a catalog view at the target, if that is one table",
    )
    parser.add_argument(
        "--export",
        metavar="ADDRESS",
        help="also copy the result to table:NAME, csv:PATH and so on",
    )
    parser.add_argument(
        "--replace-export",
        action="store_true",
        help="let --export replace an existing table:NAME",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print (default: 20)",
    )
    parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **repeatable
    )

    for name, parameter in parameters.items():
        if name in _COMMON_PARAMETERS:
            continue
        if parameter.annotation is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": _CONVERTERS.get(parameter.annotation, str)}
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        else:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value
