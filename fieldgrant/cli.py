"""The command line: list jobs, take in files, run jobs and compact tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from fieldgrant.catalog import JOB_MODULES, JOBS, Job
from fieldgrant.plans.staging.intake import ingest_files
from fieldgrant.session import build_session
from fieldgrant.sources.feeds import FEEDS
from fieldgrant.sources.files import read_catalogue_files
from fieldgrant.sources.framing import Framing
from fieldgrant.sources.tables import link_tables
from fieldgrant.sources.warehouse import Warehouse

LINE_ENDINGS = {"crlf": "\r\n", "lf": "\n", "cr": "\r"}


class UsageError(Exception):
    """Raised when the command-line arguments are invalid."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, using the cluster settings from spark-submit if launched through it."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fieldgrant").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except UsageError as exc:
        parser.error(str(exc))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldgrant", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs").set_defaults(action=_list_jobs)

    receive = subparsers.add_parser(
        "receive", help="take in comma-separated files as feed records"
    )
    receive.add_argument("feed", choices=[feed.name for feed in FEEDS])
    receive.add_argument("path", help="a file, a folder or a glob")
    receive.add_argument("--warehouse", required=True)
    receive.add_argument(
        "--split-at", choices=LINE_ENDINGS, help="end records here, despite quotes"
    )
    framing_help = "; ".join(
        f"{framing.name.lower()}: {framing.value}" for framing in Framing
    )
    receive.add_argument(
        "--framing",
        choices=[framing.name.lower() for framing in Framing],
        default="checked",
        help=f"when several lines are one record ({framing_help})",
    )
    receive.set_defaults(action=_ingest_files)

    catalogue = subparsers.add_parser(
        "catalogue", help="replace the crop catalogue from JSON files"
    )
    catalogue.add_argument(
        "paths", nargs="+", metavar="path", help="later files only fill gaps"
    )
    catalogue.add_argument("--warehouse", required=True)
    catalogue.set_defaults(action=_replace_crop_catalog)

    compact = subparsers.add_parser(
        "compact", help="rewrite tables that many appends have scattered"
    )
    compact.add_argument("tables", nargs="+", metavar="table")
    compact.add_argument("--warehouse", required=True)
    compact.set_defaults(action=_compact_tables)

    run = subparsers.add_parser("run", help="run jobs in the given order")
    run.add_argument("jobs", nargs="+", choices=list(JOBS), metavar="job")
    run.add_argument("--data", help="folder of input tables")
    run.add_argument(
        "--warehouse", help="where jobs write; its tables take the place of --data's"
    )
    run.add_argument(
        "--output", help="write each result to <output>/<job> instead of showing it"
    )
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="job option"
    )
    run.set_defaults(action=_run_jobs)
    return parser


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _list_jobs(_arguments: argparse.Namespace) -> None:
    for module in JOB_MODULES:
        print(f"\n{_get_doc_summary(module)}")
        for name in module.__all__:
            print(f"  {name:38}{_get_doc_summary(JOBS[name])}")


def _ingest_files(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.warehouse)
    separator = LINE_ENDINGS.get(arguments.split_at)
    framing = Framing[arguments.framing.upper()]
    files_df = ingest_files(
        warehouse, arguments.path, arguments.feed, separator, framing
    )
    files_df.orderBy("modified", ascending=False).show(truncate=False)


def _replace_crop_catalog(arguments: argparse.Namespace) -> None:
    with Warehouse(build_session(), arguments.warehouse).update() as txn:
        txn.replace(
            "catalogo_cultivos", read_catalogue_files(txn.spark, arguments.paths)
        )


def _compact_tables(arguments: argparse.Namespace) -> None:
    with Warehouse(build_session(), arguments.warehouse).update() as txn:
        for table in arguments.tables:
            txn.compact(table)


def _run_jobs(arguments: argparse.Namespace) -> None:
    if not (arguments.data or arguments.warehouse):
        raise UsageError("give --data, --warehouse or both")
    try:
        options = _parse_job_options(arguments.jobs, arguments.set)
    except ValueError as exc:
        raise UsageError(exc) from exc

    spark = build_session()
    if arguments.warehouse and arguments.data:
        link_tables(Warehouse(spark, arguments.warehouse), arguments.data)
    for name in arguments.jobs:
        job = JOBS[name]
        base_kwargs = (
            {"warehouse_dir": arguments.warehouse}
            if "warehouse_dir" in _get_parameter_defaults(job)
            else {}
        )
        result = job(
            spark, arguments.warehouse or arguments.data, **base_kwargs | options[name]
        )
        if arguments.output:
            result.write.format(arguments.format).save(
                f"{arguments.output}/{name}", header=True
            )
        else:
            result.show(truncate=40)


def _parse_job_options(jobs: Sequence[str], settings: Sequence[str]) -> dict[str, dict]:
    """Parse NAME=VALUE settings into typed keyword arguments for each job that accepts them."""
    options: dict[str, dict] = {job: {} for job in jobs}
    for name, _, value in (setting.partition("=") for setting in settings):
        matching_jobs = [
            job for job in jobs if name in _get_parameter_defaults(JOBS[job])
        ]
        if not matching_jobs:
            raise ValueError(f"none of the jobs has an option {name}")
        for job in matching_jobs:
            options[job][name] = _cast_to_default_type(
                _get_parameter_defaults(JOBS[job])[name], value
            )
    return options


def _get_parameter_defaults(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _cast_to_default_type(default: object, value: str) -> object:
    match default:
        case bool() if value in ("true", "false"):
            return value == "true"
        case bool():
            raise ValueError(f"{value} is neither true nor false")
        case int():
            return int(value)
        case date():
            return date.fromisoformat(value)
        case str() | None:
            return value
    raise ValueError("options that are tables of values can only be given from Python")
