"""Command-line interface: one subcommand per job, with an option for each of the job's keyword arguments."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame

from retentia import plans, streaming
from retentia.errors import RetentiaError
from retentia.options import add_commands, get_keyword_only_parameters, get_job_kwargs
from retentia.session import build_session
from retentia.settings import REPORT_DATE
from retentia.sources.catalog import Inputs, read_table_locations

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions in the job packages that take ``(spark, inputs)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_public = function.__module__ == module.name and not name.startswith(
                    "_"
                )
                if is_public and list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "inputs",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def requires_options(job: Job) -> bool:
    """Return whether the job has a keyword-only parameter without a default."""
    return any(
        option.default is option.empty for option in get_keyword_only_parameters(job)
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print or save its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("retentia").setLevel(logging.INFO)
    tables = read_table_locations(args.tables) if args.tables else {}
    inputs = Inputs(
        args.data,
        args.as_of,
        tables,
        args.model_dir,
        args.model_version,
        args.feature_dir,
    )
    try:
        job_kwargs = get_job_kwargs(args)
        result_df = args.job(build_session(args.master), inputs, **job_kwargs)
    except RetentiaError as error:
        print(f"retentia: {error}", file=sys.stderr)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", help="folder that holds the input tables as <name>.parquet"
    )
    common.add_argument(
        "--tables", help="JSON file with the locations of tables that are elsewhere"
    )
    common.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=REPORT_DATE,
        help="default: %(default)s",
    )
    common.add_argument(
        "--model-dir", help="model registry to use instead of the segment_modes table"
    )
    common.add_argument("--model-version", help="default: the latest")
    common.add_argument(
        "--feature-dir",
        help="folder in which jobs share the joined contracts of an as-of time",
    )
    common.add_argument("--master", help="Spark master, such as local[*]")
    common.add_argument("--save", help="new folder to store the result in, as Parquet")
    common.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows of the result to print (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(
        prog="retentia",
        description="Customer segmentation and churn analytics on Spark.",
    )
    add_commands(parser, discover_jobs(), common)
    return parser
