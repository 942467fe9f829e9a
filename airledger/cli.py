"""Command-line interface: ``python -m airledger <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from airledger import plans, streaming
from airledger.session import build_session
from airledger.streaming.batches import Pace

JobRegistry = dict[str, Callable[..., DataFrame]]


def get_jobs() -> JobRegistry:
    """Discover the jobs listed in each batch and streaming module's ``JOBS``, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (streaming, plans)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return dict(
        sorted(
            (job.__name__, job)
            for module in modules
            for job in getattr(module, "JOBS", ())
        )
    )


def build_parser(offered: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job (default: :func:`get_jobs`) and options from each job's signature."""
    parser = argparse.ArgumentParser(
        prog="airledger", description="Run one job on a folder of input data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (offered or get_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder with the job's input")
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "pace":
        subparser.add_argument(
            "--every",
            help="keep running with this trigger interval, such as '1 minute'",
        )
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most input files in one micro-batch",
        )
    elif parameter.name == "target":
        subparser.add_argument(
            "--target",
            required=True,
            help="the folder for everything that the job stores",
        )
    else:
        is_required = parameter.default is parameter.empty
        kwargs_by_type = {
            "int": {"type": int},
            "float": {"type": float},
            "bool": {"action": argparse.BooleanOptionalAction},
        }
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=is_required,
            default=None if is_required else parameter.default,
            help=None if is_required else "default: %(default)s",
            **kwargs_by_type.get(parameter.annotation.removesuffix(" | None"), {}),
        )


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    """Run one job, and show or write its result."""
    offered = offered or get_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))
    spark = build_session(f"airledger {job_name}")
    try:
        result_df = offered[job_name](spark, **options)
    except KeyboardInterrupt:
        for query in spark.streams.active:
            query.stop()
        raise
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
