"""Command-line interface: `python -m holdfast JOB INPUT [--output FOLDER]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from holdfast.session import start_session
from holdfast.sources.versioned import VersionedTable

_JOB_MODULES = {
    "plans": (
        "workflows",
        "ingest",
        "profiling",
        "preparation",
        "training",
        "experiments",
        "scoring",
        "evaluation",
    ),
    "streaming": ("ingest", "scoring", "monitoring", "learning"),
}


def load_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import the job modules and return their job functions, keyed by name."""
    modules = (
        import_module(f"holdfast.{package}.{name}")
        for package, names in _JOB_MODULES.items()
        for name in names
    )
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the job named in `argv`. `offered` is the job registry and defaults to `load_jobs()`."""
    offered = offered or load_jobs()
    args = _build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = start_session(f"holdfast {args.job}")
    job = offered[args.job]
    accepts_output = "output" in inspect.signature(job).parameters
    result = (
        job(spark, args.input, output=args.output)
        if accepts_output
        else job(spark, args.input)
    )
    if args.output:
        result = VersionedTable(spark, f"{args.output}/result").replace(result)
    result.show(args.rows, truncate=False)


def _build_parser(
    offered: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Binary classification on large tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        reads_tables = "tables" in inspect.signature(job).parameters
        subparser.add_argument(
            "input",
            help=(
                "folder of the Parquet tables" if reads_tables else "path of the files"
            ),
        )
        subparser.add_argument(
            "--output",
            help="folder for the result and for whatever else the job stores",
        )
        subparser.add_argument(
            "--rows", type=int, default=60, help="how many rows of the result to print"
        )
    return parser
