"""Command-line interface: ``python -m rooftally JOB FOLDER [options]``.

Each job function is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rooftally.plans.feeds import jobs as feeds
from rooftally.plans.identity import jobs as identity
from rooftally.plans.inventory import jobs as inventory
from rooftally.plans.loading import jobs as loading
from rooftally.plans.markets import jobs as markets
from rooftally.plans.models import jobs as models
from rooftally.plans.properties import jobs as properties
from rooftally.plans.quality import jobs as quality
from rooftally.plans.repairs import jobs as repairs
from rooftally.plans.sales import jobs as sales
from rooftally.plans.withdrawals import jobs as withdrawals
from rooftally.session import build_session, materialize
from rooftally.sources.exports import write_csv, write_csv_file
from rooftally.streaming import jobs as streams
from rooftally.streaming.runner import Pace

_JOB_MODULES = [
    loading,
    markets,
    feeds,
    withdrawals,
    sales,
    inventory,
    properties,
    quality,
    repairs,
    identity,
    models,
    streams,
]


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by subcommand name."""
    return {
        name.replace("_", "-"): job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*_JOB_MODULES)

# The defaults for these parameters are only examples, so scheduled runs must not fall back on them.
_ALWAYS_REQUIRED = (
    "week text markets first_day last_day train_before train_through".split()
)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("rooftally", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, folder_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument("folder", metavar=folder_param.name.upper())
        for param in option_params:
            _add_option(subparser, param)
        if typing.get_type_hints(job)["return"] is DataFrame:
            subparser.add_argument(
                "--save", metavar="PATH", help="write the whole result there"
            )
            subparser.add_argument(
                "--save-as",
                choices=["csv", "csv-file", "parquet"],
                default="csv",
                help="a new folder of parts, or for a summary one CSV file",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    folder = options.pop("folder")
    output_path = options.pop("save", None)
    output_format = options.pop("save_as", None)
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("files_per_batch"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rooftally").setLevel(logging.INFO)

    try:
        result = job(build_session(), folder, **options)
    except (ValueError, OSError, AnalysisException) as error:
        raise SystemExit(f"rooftally: {error}") from error

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not output_path:
        result.show(50, truncate=40)
    elif output_format == "csv":
        write_csv(result, output_path)
    elif output_format == "csv-file":
        write_csv_file(materialize(result), output_path)
    else:
        result.write.parquet(output_path)


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = param.annotation
    flag = "--" + param.name.replace("_", "-")
    if param_type is Pace:
        parser.add_argument(
            "--interval", help='keep running, such as every "10 minutes"'
        )
        parser.add_argument("--files-per-batch", type=int)
        return
    if param.default is param.empty or param.name in _ALWAYS_REQUIRED:
        kwargs = {"required": True}
    else:
        kwargs = {"default": param.default, "help": "default: %(default)s"}
    if param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif param_type in (int, float):
        kwargs["type"] = param_type
    elif Sequence[str] in (param_type, *typing.get_args(param_type)):
        kwargs["nargs"] = "+"
    parser.add_argument(flag, **kwargs)
