"""Command-line interface: ``python -m quayside JOB SOURCE [options]``. Keyword-only job parameters become options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.folders import scratch_scope
from quayside.jobs import JOBS
from quayside.session import build_session
from quayside.sinks.reports import save_report
from quayside.sinks.store import Store
from quayside.sources.files import read_sheet
from quayside.sources.maps import with_code_maps
from quayside.sources.tables import SourceTables

# argparse options, keyed by the first type in a parameter's annotation. Other types are parsed as strings.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "Sequence[str]": {"nargs": "+"},
}

_HELP = {
    "source": "the folder of the source tables",
    "store": "the catalog database that keeps tables between runs",
    "sheet": "a .csv, .txt or .parquet file with the columns that the job needs: for an audit, sku and site",
    "load_window": "a start and an end: count only the orders that each unit's load of this window brings",
    "listings": "a .csv, .txt or .parquet file with the column seller_sku",
    "asins": "a .csv, .txt or .parquet file with the column asin",
    "run": "a number to mark the stored rows with",
    "every": "keep running and look for new files at this interval, such as '5 minutes'",
}

# DataFrame parameters that are passed as file paths on the command line.
_LIST_PARAMETERS = ("listings", "asins")


def _is_date_parameter(parameter: inspect.Parameter) -> bool:
    """Return whether a parameter sets the job's date range. These are required, as their defaults are only examples."""
    return parameter.annotation.startswith("Day") or parameter.name in ("month", "year")


def _add_job_subparser(subparsers, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "output"):
            continue
        if parameter.kind is not parameter.KEYWORD_ONLY:
            job_parser.add_argument(name, help=_HELP.get(name))
            if parameter.annotation == "Source":
                job_parser.add_argument(
                    "--maps",
                    help="a YAML file whose code maps are used in place of the table's",
                )
            continue
        required = parameter.default is parameter.empty or _is_date_parameter(parameter)
        job_parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=parameter.default,
            help=_HELP.get(name, None if required else "default: %(default)s"),
            **_ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation.split(" | ")[0], {}),
        )
    job_parser.add_argument(
        "--output",
        help="save the result here, as .csv, .parquet or both; else its start is shown",
    )
    job_parser.set_defaults(job=job)


def parse_arguments(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS
) -> argparse.Namespace:
    """Parse command-line arguments. On invalid input, exit with a usage message before Spark starts."""
    parser = argparse.ArgumentParser(
        prog="quayside", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        _add_job_subparser(subparsers, job)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, save or show its result, and clean up its scratch space."""
    job_kwargs = {**vars(args), "spark": spark}
    if job_kwargs.get("store"):
        job_kwargs["store"] = Store(spark, job_kwargs["store"])
    if job_kwargs.get("maps"):
        job_kwargs["source"] = with_code_maps(
            SourceTables(spark, job_kwargs["source"]), job_kwargs["maps"]
        )
    for name in _LIST_PARAMETERS:
        if job_kwargs.get(name):
            job_kwargs[name] = read_sheet(spark, job_kwargs[name])
    job_parameters = inspect.signature(args.job).parameters
    with scratch_scope():
        result_df = args.job(**{name: job_kwargs[name] for name in job_parameters})
        if args.output is None:
            result_df.show()
        elif "output" not in job_parameters:
            save_report(result_df, args.output)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run one job in its own Spark session. A store must outlive the session, so it uses the Hive metastore."""
    args = parse_arguments(argv, jobs)
    logging.basicConfig()
    logging.getLogger("quayside").setLevel(logging.INFO)
    catalog_conf = {
        "spark.sql.catalogImplementation": (
            "hive" if getattr(args, "store", None) else "in-memory"
        )
    }
    with build_session(f"quayside {args.job.__name__}", settings=catalog_conf) as spark:
        run(spark, args)
